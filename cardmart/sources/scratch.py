"""Persist intermediate results on shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from cardmart.sources.files import create_temporary_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_lock = threading.RLock()
_folder_by_application: dict[str, str] = {}


def get_shared_storage_dir(spark: SparkSession) -> str:
    """Return the cluster's configured checkpoint directory.

    Only local mode falls back to the system temp directory, since all its tasks can access it.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _folder_by_application:
            folder = create_temporary_folder(
                spark, get_shared_storage_dir(spark), "cardmart"
            )
            _folder_by_application[app_id] = folder
    return f"{_folder_by_application[app_id]}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly evaluate a DataFrame and truncate its lineage with a reliable checkpoint."""
    spark = df.sparkSession
    with _lock:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(new_scratch_path(spark, "checkpoints"))
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back to truncate its lineage.

    This costs slightly more than :func:`checkpoint`, but gives the optimizer accurate size
    statistics and enables column pruning on later reads.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
