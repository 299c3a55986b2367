"""Spark session setup and concurrent execution of independent jobs."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect results, so the library also runs in externally created sessions.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression multiplies planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A build runs dozens of small jobs, which overflow the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Filings compress to about 15 bytes per row, so 1 MB is enough to justify a separate task.
    "spark.sql.files.openCostInBytes": "1m",
    # Fact tables are partitioned by cut-off date. Listing a few dozen partitions is faster on the
    # driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_MAX_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, use the spark-submit setting."""
    builder = SparkSession.builder.appName("cardmart")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which is tuned to its data volume."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], object]]) -> list:
    """Run callables that submit Spark jobs in a thread pool and return their results.

    Writing a small table uses only a few cores, so running such jobs sequentially would
    underutilize the cluster.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
