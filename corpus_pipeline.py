"""Pipeline from raw documents to training tokens: filter, deduplicate, redact, mix and encode.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the full output of the previous
stage. ``sf_dir`` is the directory of the corpus tables. All stages but the last return the columns
of ``documents``; other columns are dropped, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from cardmart.llm import bpe
from cardmart.llm.jaccard import jaccard_join, deduplicate_by_group
from cardmart.llm.mixing import mix_sources, assign_cyclic_weights
from cardmart.llm.quality_rules import (
    apply_cutoffs,
    calibrate_cutoffs,
    with_text_counts,
)
from cardmart.llm.queries import BPE_FILE
from cardmart.llm.secret_scan import fit_cutoffs, redact_secrets
from cardmart.llm.tables import (
    DOCUMENT_COLUMNS,
    materialize_and_release_shuffle,
    filter_by_id,
    read_corpus_table,
    tokenizer_path,
)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass the quality rules calibrated on ``labels``. Null texts are dropped."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    labels = read_corpus_table(spark, sf_dir, "labels")
    cutoffs = calibrate_cutoffs(with_text_counts(filter_by_id(docs, labels)), labels)
    return (
        apply_cutoffs(with_text_counts(docs), cutoffs)
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles have a Jaccard similarity of at least 0.8.

    Each connected component keeps one row with its smallest ID. Rows with a null ID or no words
    form singleton groups.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return deduplicate_by_group(
        docs, jaccard_join(docs, width=5, threshold=0.8).groups()
    )


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker. All rows are kept, and null text stays null."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return _recompute_n_chars(redact_secrets(docs, fit_cutoffs(docs)))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights 1, 2, 3, using the input's word count as the budget.

    Each document is sampled zero to three times, and every copy keeps the original ID.
    Duplicate rows count as one document, and texts without words are never sampled.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return _recompute_n_chars(
        mix_sources(docs, assign_cyclic_weights(docs)).documents()
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text, adding ``token_ids`` and ``n_tokens``. Null text yields no tokens."""
    vocabulary = bpe.load_vocabulary(tokenizer_path(BPE_FILE))
    encoded = bpe.encode(docs.select(*DOCUMENT_COLUMNS), vocabulary)
    return encoded.withColumn("n_tokens", size("token_ids").cast("bigint"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", remove_secrets),
    ("source_mix", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, last_stage) = STAGES
    for _, stage in preprocessing_stages:
        docs = materialize_and_release_shuffle(stage(spark, docs, sf_dir))
    return last_stage(spark, docs, sf_dir)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint"))
