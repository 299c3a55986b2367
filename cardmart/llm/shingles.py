"""Compute word shingles for a batch of texts as sorted sets of 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cardmart.llm.arrays import offsets, splitmix64_hash, split_words


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct hashes of each text's ``width``-word shingles in ascending order.

    ASCII letters are lowercased. A text with fewer than ``width`` words yields a single shingle of
    all its words. A text that is null or has no words yields an empty array.
    """
    words, row_indices = split_words(pc.ascii_lower(texts))
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )

    # Zero-pad between texts so a short text's shingle does not include words from the next one.
    padding = width - 1
    padded = np.zeros(len(words) + padding * (len(texts) + 1), np.uint64)
    padded[np.arange(len(words)) + padding * row_indices] = word_hashes[
        encoded.indices.to_numpy()
    ]
    hashes = np.zeros(len(padded) - padding, np.uint64)
    for shift in range(width):
        hashes = splitmix64_hash(hashes + padded[shift : shift + len(hashes)])

    n_words = np.bincount(row_indices, minlength=len(texts))
    n_shingles = np.where(n_words > 0, np.maximum(n_words - padding, 1), 0)
    starts = offsets(n_words + padding)[:-1]
    return [
        _sorted_unique(hashes[start : start + count].view(np.int64))
        for start, count in zip(starts.tolist(), n_shingles.tolist(), strict=True)
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )
