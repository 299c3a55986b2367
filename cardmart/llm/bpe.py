"""Byte-pair encoding (BPE) and decoding. The encoder uses an inverted index of symbol pairs.

Each task concatenates the distinct words in its partition into a linked list of symbols and maps
each mergeable pair to its positions. It then applies the merges in ascending rank order, each to
all its positions at once, and indexes newly created pairs by rank. Large partitions are indexed in
chunks to bound memory use. No shuffle is required.

Vocabularies are loaded from ``tokenizer.json`` files. Their normalizer and pre-tokenizer run
unchanged, so Unicode is handled exactly as in training; merging and decoding are implemented here.
"""

import heapq
import json
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from tokenizers import Tokenizer

from cardmart.llm.arrays import MEGABYTE, groups, map_chunks, offsets, utf8_bytes

_NONE = -1
# Batch sizes for steps with high memory use per item.
_SEGMENT_BATCH_SIZE = 50_000
_POSITION_BATCH_SIZE = 250_000


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary. ``merges`` has a row (left, right, merged id) per rank."""

    tokens: list[str]
    merges: np.ndarray
    word_end: str
    added_tokens: dict[str, int]
    splitter_json: str
    decodes_to_bytes: bool


def load_vocabulary(path: str) -> Vocabulary:
    """Load a ``tokenizer.json`` file, rejecting configurations that would encode incorrectly."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    added_specs = spec["added_tokens"]
    decoder = (spec["decoder"] or {}).get("type")
    if (
        model["type"] != "BPE"
        or "ByteLevel" not in json.dumps(spec["pre_tokenizer"])
        or decoder not in (None, "ByteLevel")
        or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        or any(
            t[flag]
            for t in added_specs
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    token_to_id = model["vocab"]
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = np.array(
        [(token_to_id[a], token_to_id[b], token_to_id[a + b]) for a, b in pairs],
        np.int32,
    )
    added_tokens = {token["content"]: token["id"] for token in added_specs}
    id_to_token = {
        token_id: token for token, token_id in (token_to_id | added_tokens).items()
    }
    tokens = [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]

    ranks = np.arange(len(merges))
    token_ranks = np.full(len(tokens), _NONE)
    token_ranks[merges[:, 2]] = ranks
    if (token_ranks[merges].max(axis=1) > ranks).any():
        raise ValueError(
            f"{path} does not make each token once, from tokens made before it"
        )
    splitter_spec = spec | {
        "added_tokens": [],
        "model": {"type": "BPE", "vocab": {}, "merges": []},
    }
    word_suffix = model.get("end_of_word_suffix") or ""
    return Vocabulary(
        tokens,
        merges,
        word_suffix,
        added_tokens,
        json.dumps(splitter_spec),
        bool(decoder),
    )


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, index_bytes: int = 12 * MEGABYTE
) -> DataFrame:
    """Tokenize each row, replacing ``text`` with ``token_ids``. Other columns pass through.

    Null and empty texts yield an empty array, and texts are never truncated. Special tokens are
    recognised in the input but never inserted. Each task indexes about ``index_bytes`` of text at
    a time.
    """
    input_df = docs_df.drop("token_ids")
    schema = StructType(
        [
            *input_df.drop("text").schema,
            StructField("token_ids", ArrayType(IntegerType())),
        ]
    )

    def encode_chunk(chunk: pa.Table) -> pa.Table:
        token_ids = encode_texts(
            chunk["text"].combine_chunks().fill_null(""), vocabulary
        )
        return chunk.drop_columns("text").append_column("token_ids", token_ids)

    return map_chunks(input_df, encode_chunk, schema, index_bytes)


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text, including special tokens.

    A vocabulary with a byte-level decoder restores the encoded text; otherwise tokens are joined
    with spaces. Null and unknown ids are skipped, and a null array decodes to an empty string.
    """
    symbols = _build_byte_alphabet() if vocabulary.decodes_to_bytes else []
    symbol_to_byte = {symbol: bytes([value]) for value, symbol in enumerate(symbols)}

    def token_to_bytes(token: str) -> bytes:
        return b"".join(
            symbol_to_byte.get(symbol) or symbol.encode() for symbol in token
        )

    token_bytes = pa.array(
        [t and token_to_bytes(t) for t in [*vocabulary.tokens, None]], pa.binary()
    )
    separator = b"" if vocabulary.decodes_to_bytes else b" "
    unknown_id = len(token_bytes) - 1

    @arrow_udf("string")
    def decoded(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        parts = token_bytes.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        bounds = offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        if parts.null_count:
            bounds = offsets(parts.is_valid().to_numpy(zero_copy_only=False))[bounds]
        joined = pc.binary_join(
            pa.ListArray.from_arrays(bounds, parts.drop_null()), separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    return decoded(token_ids)


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode non-null texts as token ids. Each distinct space-delimited segment is encoded once."""
    segments, segment_offsets = _split_before_spaces(texts)
    symbol_batches = (
        _to_byte_symbols(
            segments.dictionary.slice(start, _SEGMENT_BATCH_SIZE), vocabulary
        )
        for start in range(0, len(segments.dictionary) + 1, _SEGMENT_BATCH_SIZE)
    )
    symbols, is_word_end, lengths = map(
        np.concatenate, zip(*symbol_batches, strict=True)
    )
    _apply_merges(symbols, is_word_end, vocabulary.merges)

    token_positions = np.flatnonzero(symbols != _NONE)
    bounds = np.searchsorted(token_positions, offsets(lengths))
    token_ids = pa.ListArray.from_arrays(bounds, symbols[token_positions]).take(
        segments.indices
    )
    return pa.ListArray.from_arrays(
        token_ids.offsets.take(segment_offsets), token_ids.values
    )


def _build_byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, else the next code point from U+0100."""
    fallback_codes = iter(range(256, 512))
    is_visible = [chr(value).isprintable() and value != 32 for value in range(256)]
    return [
        chr(value if is_visible[value] else next(fallback_codes))
        for value in range(256)
    ]


def _split_before_spaces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return dictionary-encoded text segments and the index of each text's first segment.

    A segment ends where a space follows a non-whitespace character, since no word spans that
    boundary.
    """
    data, text_bounds = utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == 32) & (data[:-1] > 32)
    # Every non-ASCII whitespace character starts with one of these UTF-8 lead bytes.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    is_boundary[text_bounds] = True
    segment_bounds = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(segment_bounds), pa.py_buffer(data)]
    segments = pa.Array.from_buffers(
        pa.large_string(), len(segment_bounds) - 1, buffers
    )
    return segments.dictionary_encode(), np.searchsorted(segment_bounds, text_bounds)


def _to_byte_symbols(
    segments: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte-level symbol ids, an end-of-word mask and the symbol count per segment."""
    tokenizer = Tokenizer.from_str(vocabulary.splitter_json)
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    longest_first = sorted(vocabulary.added_tokens, key=len, reverse=True)
    split_on_added_tokens = re.compile(
        f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
    ).split

    words = []
    added_ids_by_index = {}
    word_bounds = [0]
    for segment in segments.to_numpy(zero_copy_only=False):
        for i, part in enumerate(split_on_added_tokens(segment)):
            if i % 2:
                added_ids_by_index[len(words)] = vocabulary.added_tokens[part]
                words.append("!")
            else:
                words += [word for word, _ in pre_tokenize(normalize(part))]
        word_bounds.append(len(words))

    token_to_id = {token: token_id for token_id, token in enumerate(vocabulary.tokens)}
    non_final_ids, final_ids = (
        np.array(
            [token_to_id.get(chr(code) + suffix, _NONE) for code in range(512)],
            np.int32,
        )
        for suffix in ("", vocabulary.word_end)
    )
    code_points = np.frombuffer("".join(words).encode("utf-16-le"), np.uint16)
    word_starts = offsets(np.fromiter(map(len, words), np.int64, len(words)))
    symbols = non_final_ids[code_points]
    word_ends = word_starts[1:] - 1
    symbols[word_ends] = final_ids[code_points[word_ends]]
    symbols[word_ends[list(added_ids_by_index)]] = list(added_ids_by_index.values())
    is_word_end = np.zeros(len(symbols), bool)
    is_word_end[word_ends] = True
    return symbols, is_word_end, np.diff(word_starts[word_bounds])


def _apply_merges(
    symbols: np.ndarray, is_word_end: np.ndarray, merges: np.ndarray
) -> None:
    """Apply merges in place, setting the left symbol to the merged id and the right to ``_NONE``."""
    next_pos = np.arange(1, len(symbols) + 1, dtype=np.int32)
    prev_pos = next_pos - 2
    next_pos[is_word_end] = _NONE
    prev_pos[1:][is_word_end[:-1]] = _NONE

    pair_keys = merges[:, 0].astype(np.int64) << 32 | merges[:, 1]
    rank_by_key = np.argsort(pair_keys)
    sorted_keys = np.append(pair_keys[rank_by_key], np.iinfo(np.int64).max)
    positions_by_rank: dict[int, list[np.ndarray]] = {}
    rank_heap: list[int] = []

    def index_pairs_at(positions: np.ndarray) -> None:
        keys = symbols[positions].astype(np.int64) << 32 | symbols[next_pos[positions]]
        key_indices = np.searchsorted(sorted_keys, keys)
        is_mergeable = sorted_keys[key_indices] == keys
        positions = positions[is_mergeable]
        for rank, group_indices in groups(rank_by_key[key_indices[is_mergeable]]):
            if rank not in positions_by_rank:
                positions_by_rank[rank] = []
                heapq.heappush(rank_heap, rank)
            positions_by_rank[rank].append(positions[group_indices])

    for start in range(0, len(symbols), _POSITION_BATCH_SIZE):
        has_next = ~is_word_end[start : start + _POSITION_BATCH_SIZE]
        index_pairs_at(start + np.flatnonzero(has_next).astype(np.int32))
    while rank_heap:
        rank = heapq.heappop(rank_heap)
        left_id, right_id, merged_id = merges[rank]
        # Lazily filter out positions invalidated by earlier merges.
        left_pos = np.concatenate(positions_by_rank.pop(rank))
        left_pos = left_pos[
            (symbols[left_pos] == left_id) & (symbols[next_pos[left_pos]] == right_id)
        ]
        if left_id == right_id:
            left_pos = _drop_overlapping_pairs(np.sort(left_pos), next_pos)
        if not len(left_pos):
            continue
        right_pos = next_pos[left_pos]
        successors = next_pos[right_pos]
        symbols[left_pos], symbols[right_pos], next_pos[left_pos] = (
            merged_id,
            _NONE,
            successors,
        )
        has_successor = successors != _NONE
        prev_pos[successors[has_successor]] = left_pos[has_successor]
        predecessors = prev_pos[left_pos]
        predecessors = predecessors[
            (predecessors != _NONE) & (symbols[predecessors] != merged_id)
        ]
        index_pairs_at(np.concatenate([predecessors, left_pos[has_successor]]))


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of identical symbols, starting with the leftmost."""
    indices = np.arange(len(positions))
    overlaps_previous = np.zeros(len(positions), bool)
    overlaps_previous[1:] = next_pos[positions[:-1]] == positions[1:]
    run_start = np.maximum.accumulate(np.where(overlaps_previous, 0, indices))
    return positions[(indices - run_start) % 2 == 0]
