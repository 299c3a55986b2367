"""Exactly-once commits of file stream micro-batches to a warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from cardmart.sources.warehouse import Version, Warehouse

# Process a backlog in batches of about this size, so an interruption loses only one batch of work.
BYTES_PER_BATCH = 256 * 2**30

# By default Spark silently skips a file that is a week older than the newest one it has seen, such
# as one restored or moved in with its original timestamp.
_UNLIMITED_FILE_AGE = "3650000d"


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that limits micro-batches by file count if given, else by size."""
    reader = spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)


def process_available_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[Version, DataFrame], None],
) -> None:
    """Process all available data in a stream, applying each micro-batch to the warehouse.

    The batch ID is committed together with the batch's changes. This makes replays after a restart
    idempotent: a batch that has already been applied is skipped.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with Warehouse(batch.sparkSession, warehouse.root).change() as version:
            last_batch_ids = version.notes.setdefault("last_batch", {})
            if batch_id > last_batch_ids.get(name, -1):
                apply_batch(version, batch)
                last_batch_ids[name] = batch_id

    query = (
        stream.writeStream.option(
            "checkpointLocation", f"{warehouse.root}/streams/{name}"
        )
        .foreachBatch(commit_batch)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
