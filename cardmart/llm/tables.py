"""Corpus table schemas and readers, tokenizer paths, and helpers that limit shuffle overhead."""

import os
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from cardmart.sources.scratch import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

MAX_BROADCAST_IDS = 2_000_000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)


def filter_by_id(
    docs: DataFrame,
    ids_df: DataFrame,
    how: Literal["left_semi", "left_anti"] = "left_semi",
) -> DataFrame:
    """Keep the documents whose ``doc_id`` is in ``ids_df``, or exclude them with ``left_anti``.

    Texts are much larger than IDs, so up to :data:`MAX_BROADCAST_IDS` IDs are broadcast to avoid
    shuffling the texts. Above that limit, both sides are shuffled.
    """
    ids = materialize(ids_df.select("doc_id"))
    return docs.join(
        broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids, "doc_id", how
    )


def materialize_and_release_shuffle(df: DataFrame) -> DataFrame:
    """Materialize an expensive DataFrame and have Spark clean up its shuffle files.

    Otherwise the files fill the executors' disks until the JVM garbage-collects their handles.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, True)
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)
