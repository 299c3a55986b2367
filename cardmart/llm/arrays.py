"""Arrow and NumPy helpers for operators that run Python code on executors."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

MEGABYTE = 1 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 2 * MEGABYTE)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema,
    chunk_bytes: int = 4 * MEGABYTE,
) -> DataFrame:
    """Apply ``func`` to each partition in row-aligned chunks of about ``chunk_bytes``."""
    limit_arrow_batches(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, chunk_bytes):
            yield from _split_batches(func(chunk).to_batches())
            # Otherwise Arrow retains its peak memory, even while the worker is idle between tasks.
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slice_rows = max(1, batch.num_rows * 2 * MEGABYTE // max(batch.nbytes, 1))
        yield from (
            batch.slice(start, slice_rows)
            for start in range(0, batch.num_rows, slice_rows)
        )


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.Table]:
    buffered_batches, buffered_bytes = [], 0
    for batch in _split_batches(batches):
        buffered_batches.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= chunk_bytes:
            yield pa.Table.from_batches(buffered_batches)
            buffered_batches, buffered_bytes = [], 0
    if buffered_batches:
        yield pa.Table.from_batches(buffered_batches)


def get_column_array(table: pa.Table, name: str) -> pa.Array:
    """Return a column as a single contiguous array."""
    return table[name].combine_chunks()


def flatten(list_array: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list array, returning its elements in order and the row index of each."""
    lengths = pc.list_value_length(list_array).fill_null(0).to_numpy()
    return list_array.flatten(), np.repeat(
        np.arange(len(list_array), dtype=np.int32), lengths
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the words and the row index of each."""
    words, row_indices = flatten(pc.ascii_split_whitespace(texts))
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_non_empty), row_indices[is_non_empty]


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and their ``len(strings) + 1`` offsets."""
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data_buffer = strings.buffers()
    bounds = np.frombuffer(offset_buffer, np.int64)[strings.offset :][
        : len(strings) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def groups(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with the indices where it occurs, both in ascending order."""
    order = np.argsort(keys, kind="stable")
    starts = find_run_starts(keys[order])
    bounds = [*starts.tolist(), len(keys)]
    for i, key in enumerate(keys[order[starts]].tolist()):
        yield key, order[bounds[i] : bounds[i + 1]]


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer, which is bijective."""
    hashes = values.astype(np.uint64)
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)
