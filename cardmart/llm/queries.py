"""Queries that run each corpus operator on a full table with production parameters."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, crc32, sha2, size

from cardmart.llm import bpe, secret_scan
from cardmart.llm.chat_format import format_conversations
from cardmart.llm.embedding_dedup import find_near_duplicates
from cardmart.llm.jaccard import jaccard_join
from cardmart.llm.language_id import fit_language_model, identify_languages, load_pieces
from cardmart.llm.license_scan import train_license_model, with_licenses
from cardmart.llm.mixing import mix_sources, assign_cyclic_weights
from cardmart.llm.perplexity_filter import classify_by_perplexity
from cardmart.llm.quality_rules import (
    apply_cutoffs,
    calibrate_cutoffs,
    with_text_counts,
)
from cardmart.llm.tables import read_corpus_table, tokenizer_path
from cardmart.sources.scratch import materialize

BPE_FILE = "word_bpe_49k.json"
PIECES_FILE = "piece_bpe_32k.model"


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix with cyclic source weights 1, 2, 3."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mix_sources(docs, assign_cyclic_weights(docs)).usage()


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = jaccard_join(docs, width=4, threshold=0.85).groups()
    return groups.select("doc_id", "n_shingles", "component_id")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed license families and paragraphs classified as notices."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return with_licenses(docs, train_license_model(docs)).select(
        "doc_id", "licenses", "findings"
    )


def quality_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and filter result, calibrating cutoffs per language."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts_df = materialize(
        with_text_counts(docs.select("doc_id", "lang", "text")).drop("text")
    )
    cutoffs = calibrate_cutoffs(counts_df, read_corpus_table(spark, data_dir, "labels"))
    return apply_cutoffs(counts_df, cutoffs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_rules",
    )


def token_checksums(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and checksums of its token IDs and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    vocabulary = bpe.load_vocabulary(tokenizer_path(BPE_FILE, tokenizer_dir))
    token_ids = col("token_ids")
    return bpe.encode(docs, vocabulary).select(
        "doc_id",
        size(token_ids).cast("bigint").alias("n_tokens"),
        _ids_sha256(token_ids).alias("ids_sha256"),
        sha2(bpe.decode(token_ids, vocabulary), 256).alias("decoded_sha256"),
    )


def language_predictions(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language, holding a third of the documents out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    pieces = load_pieces(tokenizer_path(PIECES_FILE, tokenizer_dir))
    model = fit_language_model(docs.filter(~is_held_out), pieces)
    return identify_languages(
        docs.select("doc_id", is_held_out.alias("held_out"), "text"), model
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges and group, matching within a label at cosine similarity >= 0.98."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_near_duplicates(embeddings, threshold=0.98).groups()


def perplexity_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify documents by perplexity, using those labelled good and not toxic as the reference."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels")
    is_trusted = (col("quality") == 1) & ~col("toxic").eqNullSafe(1)
    return classify_by_perplexity(docs, labels.filter(is_trusted))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each conversation and render it as ChatML, reporting its turns and edits."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a checksum of its pattern matches."""
    docs = read_corpus_table(spark, data_dir, "documents")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    patterns = secret_scan.PATTERNS
    return secret_scan.with_secrets(docs, secret_scan.fit_cutoffs(docs)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in patterns
        ),
        sha2(secret_scan.format_spans(filter_by_kind(*patterns)), 256).alias(
            "base_sha256"
        ),
        secret_scan.format_spans(col("secrets")).alias("spans"),
    )


def _ids_sha256(token_ids: Column) -> Column:
    """Compute the SHA-256 of token IDs packed as little-endian unsigned 32-bit integers."""

    @arrow_udf("string")
    def sha256_udf(id_lists: pa.Array) -> pa.Array:
        packed = (ids.values.to_numpy().astype("<u4") for ids in id_lists)
        return pa.array(
            [hashlib.sha256(ids).hexdigest() for ids in packed], pa.string()
        )

    return sha256_udf(token_ids)
