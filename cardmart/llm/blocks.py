"""Pack integer rows into compressed blocks to reduce shuffle size.

An n-gram shuffled as its own row takes about fifteen bytes in a shuffle file. Sorted and packed
with the other n-grams for the same shard, it takes three or four.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from cardmart.llm.arrays import (
    groups,
    limit_arrow_batches,
    find_run_starts,
    splitmix64_hash,
)

BLOCK_SCHEMA = "shard int, block binary"


def assign_shards(keys: np.ndarray, n_shards: int | np.ndarray) -> np.ndarray:
    """Assign each key to a shard by hash."""
    return (splitmix64_hash(keys) >> 1).view(np.int64) % n_shards


def pack_blocks(shards: np.ndarray, *columns: np.ndarray) -> pa.Table:
    """Pack rows into one block per shard, in order. The first column should be sorted ascending."""
    compressor = zstandard.ZstdCompressor(level=1)
    shard_ids, blocks = [], []
    for shard_id, row_indices in groups(shards):
        values = np.stack([column[row_indices] for column in columns]).astype(
            "<i8", copy=False
        )
        values[0, 1:] = np.diff(values[0])
        # Bytes of equal significance are similar, so each byte plane gets its own entropy table.
        byte_planes = (
            values.view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1)
        )
        stream = compressor.compressobj(values.nbytes)
        parts = []
        for plane in byte_planes.reshape(8 * len(columns), -1):
            parts.append(stream.compress(plane.tobytes()))
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        shard_ids.append(shard_id)
        blocks.append(b"".join(parts) + stream.flush())
    schema = pa.schema({"shard": pa.int32(), "block": pa.binary()})
    return pa.table([shard_ids, blocks], schema=schema)


def unpack_blocks(blocks: pa.Table | pa.RecordBatch, n_columns: int) -> np.ndarray:
    """Decompress all blocks into a single array of shape ``(n_columns, n_rows)``."""
    decompressor = zstandard.ZstdDecompressor()
    parts = [np.empty((n_columns, 0), np.int64)]
    for block in blocks["block"].to_pylist():
        byte_planes = np.frombuffer(decompressor.decompress(block), np.uint8).reshape(
            n_columns, 8, -1
        )
        values = byte_planes.transpose(0, 2, 1).copy().view("<i8")[:, :, 0]
        values[0] = np.cumsum(values[0])
        parts.append(values)
    return np.concatenate(parts, axis=1)


def map_shards(blocks_df: DataFrame, func: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Shuffle blocks by shard and apply ``func`` to each shard to produce new blocks."""
    limit_arrow_batches(blocks_df.sparkSession)

    def process_shard(shard: pa.Table) -> pa.Table:
        return func(shard)

    return blocks_df.groupBy("shard").applyInArrow(process_shard, BLOCK_SCHEMA)


def sum_per_shard(
    blocks_df: DataFrame,
    n_columns: int,
    func: Callable[..., pa.Table],
    schema: str = BLOCK_SCHEMA,
) -> DataFrame:
    """Aggregate each shard with :func:`sum_by_key` and apply ``func`` to the resulting columns.

    Blocks are aggregated incrementally, so a task holds one entry per distinct key.
    """
    limit_arrow_batches(blocks_df.sparkSession)

    def aggregate_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.empty((n_columns, 0), np.int64)
        for batch in batches:
            totals = sum_by_key(
                *np.concatenate([totals, unpack_blocks(batch, n_columns)], axis=1)
            )
        yield from func(*totals).to_batches()

    return blocks_df.groupBy("shard").applyInArrow(aggregate_shard, schema)


def sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    """Return the distinct keys in ascending order, followed by each column's per-key sums."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    starts = find_run_starts(sorted_keys)
    return [
        sorted_keys[starts],
        *(np.add.reduceat(column[order], starts) for column in columns),
    ]
