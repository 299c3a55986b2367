"""Read the delivery feed as a stream and deduplicate resent lines.

Spark's streaming ``dropDuplicates`` is unsuitable for this feed. Duplicates can arrive arbitrarily
late, so no watermark could expire the state, and it shuffles all duplicates of a line to one task
without partial aggregation. This module aggregates duplicates before the shuffle and tracks
previously seen lines in a warehouse ID column, committed atomically with the results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cardmart import model
from cardmart.sources.warehouse import Version
from cardmart.streaming.runner import create_file_stream_reader


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the feed from a Parquet directory or a single Parquet file."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    reader = create_file_stream_reader(spark, files_per_batch).schema(
        model.to_ddl(model.FEED_COLUMNS)
    )
    # The streaming file source only accepts a single file as a glob pattern.
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def deduplicate_batch(
    batch_df: DataFrame, version: Version, seen_table: str
) -> DataFrame:
    """Deduplicate a batch, adding an ``arrivals`` count and an ``is_new`` flag for unseen lines."""
    deduped_df = batch_df.groupBy(*batch_df.columns).agg(count("*").alias("arrivals"))
    if not version.table(seen_table).folders:
        return deduped_df.withColumn("is_new", lit(True))

    # IDs increase over time, so Parquet min/max statistics let the scan skip nearly all history.
    min_id, max_id = batch_df.agg(F.min("line_id"), F.max("line_id")).first()
    seen_df = version.read(seen_table).filter(col("line_id").between(min_id, max_id))
    duplicates_df = seen_df.join(
        batch_df.select("line_id").distinct(), "line_id", "left_semi"
    )
    flags_df = duplicates_df.select("line_id", lit(False).alias("is_new"))
    return deduped_df.join(flags_df, "line_id", "left").fillna({"is_new": True})
