"""Control how the rows of a partitioned table are distributed across output files."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, spark_partition_id, xxhash64

from cardmart import model
from cardmart.session import get_shuffle_partitions

# Spark's placeholder for a null value in a partition directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# With a few dozen dates, this yields about one output file per shuffle partition.
PARTITIONS_PER_BUCKET = 64
_MIN_WRITERS = 8


def rebalance_for_write(rows: DataFrame, partition_by: str) -> DataFrame:
    """Rebalance rows by partition value to produce a small number of well-sized files.

    In a session tuned for large tables, each file also holds only one bucket of institutions, so
    restating a filing rewrites few files. Adaptive query execution splits large partitions and
    coalesces small ones. It only considers compressed size, so when there are few buckets, rows
    are salted first to spread partitions that have many rows but few bytes.
    """
    num_buckets = math.ceil(
        get_shuffle_partitions(rows.sparkSession) / PARTITIONS_PER_BUCKET
    )
    institution_cols = [
        name for name in model.INSTITUTION_COLUMNS if name in rows.columns
    ]
    bucket = pmod(xxhash64(lit(0), *institution_cols), lit(num_buckets))
    num_salts = math.ceil(_MIN_WRITERS / num_buckets)
    salted_df = rows.withColumn(
        "_salt", bucket * num_salts + spark_partition_id() % num_salts
    )
    return salted_df.hint("rebalance", partition_by, "_salt").drop("_salt")
