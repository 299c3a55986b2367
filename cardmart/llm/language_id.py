"""Language identification with unigram models over a fixed vocabulary of subword pieces.

Each language assigns a probability to every piece. A word's likelihood is the sum over all its
segmentations, computed in one pass by the forward algorithm, and a text's likelihood is the
product over its words. The probabilities are fitted by expectation maximisation (EM) on the word
counts of all training texts. Every single byte is a piece, so any script can be scored.

Only word counts are shuffled. The model has languages x pieces parameters regardless of corpus
size, and scoring runs map-side.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, explode, isnotnull, lit, lower
from pyspark.sql.types import StructType

from cardmart.llm.arrays import (
    MEGABYTE,
    get_column_array,
    flatten,
    groups,
    map_chunks,
    offsets,
    utf8_bytes,
)
from cardmart.llm.tables import materialize_and_release_shuffle
from cardmart.llm.text import find_all, text_or_empty

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# Longer runs of letters are split into multiple words, which bounds the lattice depth.
_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]{0,63}"
_MAX_LATTICE_CELLS = 1 << 20


@dataclass(frozen=True)
class PieceTrie:
    """A byte trie of pieces. Transition i, encoded as ``256 * node + byte``, leads to node i + 1."""

    steps: np.ndarray
    piece_at: np.ndarray
    n_pieces: int

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> "PieceTrie":
        """Build a trie from the pieces and all single bytes, assigning ids in sorted order."""
        vocabulary = sorted({*pieces, *(bytes([value]) for value in range(256))})
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(vocabulary)}
        prefixes = {
            piece[:end] for piece in vocabulary for end in range(len(piece) + 1)
        }
        # Numbering nodes in breadth-first order keeps the transition codes sorted.
        nodes = {
            p: node
            for node, p in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        transitions = [
            256 * nodes[prefix[:-1]] + prefix[-1] for prefix in nodes if prefix
        ]
        piece_at = [piece_ids.get(prefix, -1) for prefix in nodes]
        return cls(
            np.array([*transitions, 256 * len(nodes)]),
            np.array(piece_at, np.int32),
            len(vocabulary),
        )


class Lattice:
    """A segmentation lattice for a batch of words, with pieces as edges between byte positions.

    Each word is prefixed with a space to match word-initial pieces.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie):
        data, byte_offsets = utf8_bytes(words)
        node_offsets = offsets(np.diff(byte_offsets) + 2)
        self.first = node_offsets[:-1]
        self.last = node_offsets[1:] - 1
        self.n_nodes = node_offsets[-1]
        self.word = np.repeat(np.arange(len(words)), np.diff(node_offsets))
        self.depth = (np.arange(self.n_nodes) - self.first[self.word]).astype(np.int16)
        is_last = np.zeros(self.n_nodes, bool)
        is_last[self.last] = True
        next_byte = np.full(self.n_nodes, ord(" "), np.uint8)
        next_byte[(self.depth > 0) & ~is_last] = data

        start = end = np.flatnonzero(~is_last)
        node, edges = np.zeros(len(start), np.int64), []
        while len(start):
            transition = 256 * node + next_byte[end]
            transition_idx = np.searchsorted(trie.steps, transition)
            is_match = (trie.steps[transition_idx] == transition) & ~is_last[end]
            start = start[is_match]
            end = end[is_match] + 1
            node = transition_idx[is_match] + 1
            piece = trie.piece_at[node]
            edges.append(np.stack([start, end, piece])[:, piece >= 0])
        self.start, self.end, self.piece = np.concatenate(edges, axis=1)

    def forward(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the forward log probability from the start of the word, per node and language."""
        return self._sweep(
            log_probs, self.first, self.start, self.end, self.depth[self.start]
        )

    def expected_uses(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute one language's expected piece counts from word counts by forward-backward."""
        weights = log_probs[:, None]
        log_alpha = self.forward(weights)[:, 0]
        log_beta = self._sweep(
            weights, self.last, self.end, self.start, -self.depth[self.end]
        )[:, 0]
        word_idx = self.word[self.start]
        edge_log_probs = (
            log_alpha[self.start] + log_probs[self.piece] + log_beta[self.end]
        )
        posteriors = np.exp(edge_log_probs - log_alpha[self.last][word_idx])
        return np.bincount(
            self.piece, posteriors * word_counts[word_idx], len(log_probs)
        )

    def _sweep(self, log_probs, start_nodes, source, target, edge_levels) -> np.ndarray:
        log_mass = np.full((self.n_nodes, log_probs.shape[1]), -np.inf)
        log_mass[start_nodes] = 0.0
        for _, edges in groups(edge_levels):
            incoming = log_mass[source[edges]] + log_probs[self.piece[edges]]
            target_nodes = target[edges]
            log_mass[target_nodes] = np.logaddexp(log_mass[target_nodes], incoming)
        return log_mass


@dataclass(frozen=True)
class LanguageModel:
    """``log_probs`` has a row per piece and a column per language, in code point order."""

    languages: list[str]
    trie: PieceTrie
    log_probs: np.ndarray

    def word_log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return the log likelihood per word and language, marginalised over all segmentations."""
        scores = np.empty((len(words), len(self.languages)), np.float32)
        for batch in _iter_word_slices(words, len(self.languages)):
            lattice = Lattice(words[batch], self.trie)
            scores[batch] = lattice.forward(self.log_probs)[lattice.last]
        return scores


def load_pieces(path: str) -> list[bytes]:
    """Load a SentencePiece model's regular pieces, replacing the word-start marker with a space."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [
        model.id_to_piece(piece_id).replace("▁", " ").encode()
        for piece_id in range(model.get_piece_size())
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    ]


def fit_language_model(
    docs: DataFrame,
    pieces: Sequence[bytes],
    *,
    iterations: int = 3,
    smoothing: float = 0.01,
) -> LanguageModel:
    """Fit piece probabilities for each ``lang`` on all the ``text`` labelled with it.

    ``smoothing`` is the fraction of each language's probability mass spread uniformly over all
    pieces. Rows with a null language or no letters are ignored, and duplicate rows count each time.
    Raises ``ValueError`` above :data:`MAX_LANGUAGES` languages, since every task holds the model.
    """
    words = docs.filter(isnotnull("lang")).select(
        "lang", explode(_extract_words()).alias("word")
    )
    word_counts = materialize_and_release_shuffle(words.groupBy("lang", "word").count())
    lang_rows = word_counts.select("lang").distinct().take(MAX_LANGUAGES + 1)
    if len(lang_rows) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    trie = PieceTrie.of(pieces)
    uniform_log_probs = np.full((trie.n_pieces, len(lang_rows)), -np.log(trie.n_pieces))
    model = LanguageModel(
        sorted(row.lang for row in lang_rows), trie, uniform_log_probs
    )
    for _ in range(iterations if lang_rows else 0):
        piece_counts = _compute_expected_counts(word_counts, model)
        probs = (1 - smoothing) * piece_counts / piece_counts.sum(
            axis=0
        ) + smoothing / trie.n_pieces
        model = replace(model, log_probs=np.log(probs).astype(np.float32))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text`` with its predicted language, ``lang_pred``, and its posterior, ``score``.

    Each row is scored independently on its full text, with a uniform prior over languages; ties
    are broken by code point order. A text that is null or has no letters is labelled ``und`` with
    score 0, as is every text if the model has no languages.
    """
    passthrough = docs.drop("text", "lang_pred", "score")
    schema = (
        StructType([*passthrough.schema])
        .add("lang_pred", "string")
        .add("score", "double")
    )
    labels = pa.array([*model.languages, UNDETERMINED])

    def predict_chunk(chunk: pa.Table) -> pa.Table:
        label_indices, scores = _predict_languages(
            get_column_array(chunk, "text"), model
        )
        labelled = chunk.drop_columns("text").append_column(
            "lang_pred", labels.take(label_indices)
        )
        return labelled.append_column("score", pa.array(scores))

    tokenized = docs.drop("lang_pred", "score").withColumn("text", _extract_words())
    chunk_bytes = 24 * MEGABYTE // (1 + len(model.languages) // 32)
    return map_chunks(tokenized, predict_chunk, schema, chunk_bytes)


def _extract_words() -> Column:
    return find_all(lower(text_or_empty()), _WORD_PATTERN)


def _iter_word_slices(words: pa.Array, n_languages: int) -> Iterator[slice]:
    """Yield slices of ``words`` whose lattices have a bounded number of cells."""
    _, byte_offsets = utf8_bytes(words)
    for _, indices in groups(
        byte_offsets[:-1] * max(n_languages, 4) // _MAX_LATTICE_CELLS
    ):
        yield slice(int(indices[0]), int(indices[-1]) + 1)


def _compute_expected_counts(
    word_counts: DataFrame, model: LanguageModel
) -> np.ndarray:
    """Compute the expected count of each piece in each language (the E-step)."""

    def count_pieces(chunk: pa.Table) -> pa.Table:
        piece_counts = np.zeros(model.log_probs.shape)
        for lang_idx, rows in groups(get_column_array(chunk, "language").to_numpy()):
            words = get_column_array(chunk, "word").take(rows)
            weights = get_column_array(chunk, "count").to_numpy()[rows]
            for batch in _iter_word_slices(words, 1):
                lattice = Lattice(words[batch], model.trie)
                piece_counts[:, lang_idx] += lattice.expected_uses(
                    model.log_probs[:, lang_idx], weights[batch]
                )
        cells = np.flatnonzero(piece_counts)
        return pa.table({"cell": cells, "uses": piece_counts.flat[cells]})

    lang_idx = array_position(lit(model.languages), col("lang")) - 1
    indexed_counts = word_counts.select(lang_idx.alias("language"), "word", "count")
    partial_counts = map_chunks(
        indexed_counts, count_pieces, "cell bigint, uses double"
    )
    totals = np.zeros(model.log_probs.shape)
    cell_totals = (
        partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    totals.flat[cell_totals["cell"].to_numpy()] = cell_totals["uses"].to_numpy()
    return totals


def _predict_languages(
    word_lists: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's language index (``len(model.languages)`` if undetermined) and score."""
    n_texts = len(word_lists)
    n_languages = len(model.languages)
    if not n_languages:
        return np.zeros(n_texts, np.int64), np.zeros(n_texts)
    words, rows = flatten(word_lists)
    encoded = words.dictionary_encode()
    word_scores = model.word_log_likelihoods(encoded.dictionary)
    word_ids = encoded.indices.to_numpy()
    text_scores = np.stack(
        [np.bincount(rows, scores[word_ids], n_texts) for scores in word_scores.T]
    )
    posterior = 1 / np.exp(text_scores - text_scores.max(axis=0)).sum(axis=0)
    has_words = np.bincount(rows, minlength=n_texts) > 0
    return (
        np.where(has_words, text_scores.argmax(axis=0), n_languages),
        posterior * has_words,
    )
