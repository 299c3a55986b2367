"""Shared utilities for model training."""

import math

from pyspark.sql import DataFrame

from cardmart.sources.scratch import checkpoint

ROWS_PER_TRAINING_TASK = 1_000_000


def repartition_for_training(
    df: DataFrame, row_count: int, *key_columns: str
) -> DataFrame:
    """Repartition and sort training data deterministically by ``key_columns``, then checkpoint it.

    MLlib generates random numbers per partition and sums in row order, so a seeded fit is only
    reproducible with the same layout. Checkpointing also truncates the lineage for each iteration.
    """
    num_partitions = max(1, math.ceil(row_count / ROWS_PER_TRAINING_TASK))
    return checkpoint(
        df.repartition(num_partitions, *key_columns).sortWithinPartitions(*key_columns)
    )
