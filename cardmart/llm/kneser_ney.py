"""A sharded, interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

With adjusted counts ``a``, discounts ``D`` and ``mass(h)``, the total discount in context ``h``::

    p(w | h) = backoff(h) * (surplus(h w) + p(w | shorter h))
    backoff(h) = mass(h) / a(h .)        surplus(h w) = (a(h w) - D) / mass(h)

In log space the recursion unrolls into a sum with one term for each known n-gram of a text. Each
n-gram therefore gets a single weight, which includes its backoff as a context (as in Heafield et
al., 2012). Scoring joins the texts' n-grams with these weights and sums them per document.

The vocabulary is open. A frequent token is one symbol, and any other uses byte fallback, so distinct
tokens never collide and an out-of-vocabulary token gets the probability of its byte sequence.

N-grams are sharded by their last two symbols, so one lookup finds an n-gram and all its suffixes.
Nothing is pruned: the shard count grows with the training corpus. Every task holds the unigrams,
bounded by ``vocabulary_size``, and a cache of the most frequent n-grams that is no larger than a
shard. Cache hits are summed map-side, and only cache misses are shuffled to their shards.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exp,
    explode,
    from_json,
    isnotnull,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_replace,
    sequence,
    xxhash64,
    zeroifnull,
)

from cardmart.llm.arrays import (
    MEGABYTE,
    get_column_array,
    flatten,
    map_chunks,
    offsets,
    concat_ranges,
    find_run_starts,
    split_words,
    utf8_bytes,
)
from cardmart.llm.blocks import (
    BLOCK_SCHEMA,
    pack_blocks,
    map_shards,
    assign_shards,
    sum_by_key,
    sum_per_shard,
    unpack_blocks,
)
from cardmart.llm.tables import materialize_and_release_shuffle
from cardmart.llm.text import find_all, text_or_empty

# Symbol ids start at 1 so that n-grams of different lengths never have the same key.
# Ids >= END complete a token.
START = 1
FIRST_INNER_BYTE = START + 1
END = FIRST_INNER_BYTE + 256
FIRST_FINAL_BYTE = END + 1
FIRST_WORD = FIRST_FINAL_BYTE + 256

# Used when an order has too few counts to estimate its discounts.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Log values are quantized to integer multiples of this so that their sums are order-independent.
_LOG_UNIT = 2.0**-12
_MAX_LOG_PERPLEXITY = 100.0
_UNIGRAM_SHARD = -1
_LOAD_SAMPLE_FRACTION = 0.02


@dataclass(frozen=True)
class NgramKeyEncoder:
    """Encodes texts as n-gram keys, each a sequence of symbol ids bit-packed into one integer."""

    vocabulary: pa.Array
    order: int
    n_shards: int

    @property
    def n_ids(self) -> int:
        return FIRST_WORD + len(self.vocabulary)

    @property
    def bits(self) -> int:
        return (self.n_ids - 1).bit_length()

    def of_texts(self, pretokenized_texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the key and row of the n-gram ending at each symbol, including START and END."""
        tokens, token_rows = split_words(pretokenized_texts)
        encoded = tokens.dictionary_encode()
        ids, token_indices = flatten(
            self.spell(encoded.dictionary).take(encoded.indices)
        )
        rows = token_rows[token_indices]

        lengths = np.bincount(rows, minlength=len(pretokenized_texts)) + 2
        symbols = np.full(lengths.sum(), START, np.int64)
        symbols[np.arange(len(ids)) + 2 * rows + 1] = ids.to_numpy()
        symbols[offsets(lengths)[1:] - 1] = END
        keys, previous = symbols.copy(), symbols
        for lag in range(1, self.order):
            previous = np.where(previous == START, START, np.roll(previous, 1))
            keys |= previous << (self.bits * lag)
        return keys, np.repeat(np.arange(len(lengths)), lengths)

    def spell(self, tokens: pa.Array) -> pa.ListArray:
        """Encode each token as its vocabulary id, falling back to one id per byte."""
        data, byte_offsets = utf8_bytes(tokens)
        vocab_idx = (
            pc.index_in(tokens, self.vocabulary.cast(tokens.type))
            .fill_null(-1)
            .to_numpy()
        )
        values = data.astype(np.int32)
        last = byte_offsets[1:] - 1
        ids = FIRST_INNER_BYTE + values
        ids[last] = np.where(
            vocab_idx < 0, FIRST_FINAL_BYTE + values[last], FIRST_WORD + vocab_idx
        )
        lengths = np.where(vocab_idx < 0, np.diff(byte_offsets), 1)
        return pa.ListArray.from_arrays(
            offsets(lengths), ids[concat_ranges(last + 1 - lengths, lengths)]
        )

    def suffix(self, keys: np.ndarray, length: int) -> np.ndarray:
        return keys & ((1 << self.bits * length) - 1)

    def suffixes(self, keys: np.ndarray) -> pa.ChunkedArray:
        """Return the suffixes of two or more symbols, with one chunk per length."""
        return pa.chunked_array(
            self.suffix(keys, length) for length in range(2, self.order + 1)
        )

    def length(self, keys: np.ndarray) -> np.ndarray:
        return np.searchsorted(
            1 << self.bits * np.arange(self.order), keys, side="right"
        )

    def home_shard(self, keys: np.ndarray) -> np.ndarray:
        suffix_shards = assign_shards(self.suffix(keys, 2), self.n_shards)
        return np.where(keys >> self.bits, suffix_shards, _UNIGRAM_SHARD)


@dataclass(frozen=True)
class NgramModel:
    """A trained, sharded n-gram model.

    ``shards`` holds blocks of (key, weight), and ``unigram_weights`` one weight per symbol id.
    ``shortlist`` caches the ``weight`` that the shards would return for each frequent ``ngram``.
    """

    keys: NgramKeyEncoder
    unigram_weights: np.ndarray
    shards: DataFrame
    shortlist: pa.Table


def pretokenize_text() -> Column:
    """Lowercase the text and add spaces around every run of punctuation and symbols."""
    return regexp_replace(lower(text_or_empty()), r"[^a-z\s\p{L}\p{M}\p{N}]+", " $0 ")


def train_model(
    training_docs: DataFrame,
    *,
    order: int = 3,
    vocabulary_size: int = 65_000,
    symbols_per_shard: int = 1_000_000,
) -> NgramModel:
    """Train a model on the ``text`` column of ``training_docs``.

    The vocabulary is the most frequent tokens that occur at least twice, with ties broken by code
    point order. Other tokens use byte fallback, so the model learns the byte sequences of rare
    tokens. Null texts are treated as empty, duplicate rows count each time, and an empty corpus
    gives a uniform distribution over symbols.
    """
    if order < 2 or (FIRST_WORD + vocabulary_size - 1).bit_length() * order > 63:
        raise ValueError(
            "the order is at least 2, and an n-gram of ids must fit in 63 bits"
        )
    texts = training_docs.select(pretokenize_text().alias("text"))
    keys = _build_key_encoder(texts, order, vocabulary_size, symbols_per_shard)

    counts = map_chunks(texts, partial(_count_ngrams, keys=keys), BLOCK_SCHEMA)
    adjusted = materialize_and_release_shuffle(
        sum_per_shard(counts, 2, partial(_adjust_counts, keys=keys))
    )
    discounts, unigram_log_probs = _estimate_global_parameters(adjusted, keys)
    discounted = map_shards(
        adjusted, partial(_apply_discounts, keys=keys, discounts=discounts)
    )
    compute_weights = partial(
        _compute_weights, keys=keys, unigram_log_probs=unigram_log_probs
    )
    shards = materialize_and_release_shuffle(map_shards(discounted, compute_weights))

    is_unigram = col("shard") == _UNIGRAM_SHARD
    symbol_ids, backoffs = unpack_blocks(shards.filter(is_unigram).toArrow(), 2)
    unigram_weights = _quantize_logs(unigram_log_probs)
    unigram_weights[symbol_ids] += backoffs
    shards = shards.filter(~is_unigram)
    return NgramModel(
        keys, unigram_weights, shards, _build_hot_ngram_cache(adjusted, shards, keys)
    )


def score_documents(
    docs: DataFrame,
    model: NgramModel,
    *,
    waves: int = 4,
    lookups_per_task: int = 1_500_000,
) -> DataFrame:
    """Return ``n_tokens`` (including the end-of-text token) and ``perplexity`` per ``doc_id``.

    Documents are scored in ``waves`` sequential batches, so only one batch's shuffle files exist
    at a time. Hot shards are replicated so that no task handles many more than
    ``lookups_per_task`` lookups. Neither setting affects the result.

    Perplexity is per token, not per symbol, and is capped at e^100 so that a very long token cannot
    cause an overflow. Null texts are scored as empty. Rows that share a ``doc_id`` are scored
    together as one document, and rows with a null id are dropped.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text").filter(
        isnotnull("doc_id")
    )
    replicas = _estimate_shard_replicas(texts, model, waves * lookups_per_task)
    batch_id = pmod(xxhash64("doc_id"), lit(waves))
    batch_totals = [
        _score_batch(texts.filter(batch_id == i), model, replicas) for i in range(waves)
    ]
    log_perplexity = -col("weight") * _LOG_UNIT / col("n_tokens")
    perplexity = exp(least(log_perplexity, lit(_MAX_LOG_PERPLEXITY)))
    return reduce(DataFrame.union, batch_totals).select(
        "doc_id", "n_tokens", perplexity.alias("perplexity")
    )


def estimate_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts 0, 1, 2 and 3+ from the number of n-grams with counts 1-4."""
    if counts_of_counts.all():
        n1, n2 = counts_of_counts[:2]
        counts = np.arange(1, 4)
        ratios = counts_of_counts[1:] / counts_of_counts[:3]
        discounts = counts - (counts + 1) * n1 / (n1 + 2 * n2) * ratios
        if (discounts > 0).all():
            return np.array([0.0, *discounts])
    return np.array([0.0, *FALLBACK_DISCOUNTS])


def _quantize_logs(log_values: np.ndarray) -> np.ndarray:
    return np.rint(log_values / _LOG_UNIT).astype(np.int64)


def _build_key_encoder(
    texts: DataFrame, order: int, vocabulary_size: int, symbols_per_shard: int
) -> NgramKeyEncoder:
    tokens = texts.select(explode(find_all(col("text"))).alias("token"))
    counts = materialize_and_release_shuffle(tokens.groupBy("token").count())
    top_tokens = (
        counts.filter(col("count") > 1)
        .orderBy(desc("count"), "token")
        .limit(vocabulary_size)
    )
    token_bytes = col("count") * octet_length("token")
    vocabulary = top_tokens.select(
        "token", (token_bytes - col("count")).alias("saved")
    ).toArrow()
    (n_bytes,) = counts.agg(zeroifnull(F.sum(token_bytes))).first()
    n_symbols = n_bytes - sum(vocabulary["saved"].to_pylist())
    return NgramKeyEncoder(
        get_column_array(vocabulary, "token"), order, n_symbols // symbols_per_shard + 1
    )


def _count_ngrams(chunk: pa.Table, keys: NgramKeyEncoder) -> pa.Table:
    """Count a chunk's n-grams and shard the counts by their last two symbols."""
    ngrams, _ = keys.of_texts(get_column_array(chunk, "text"))
    ngrams, counts = np.unique(
        ngrams[keys.suffix(ngrams, 1) != START], return_counts=True
    )
    return pack_blocks(keys.home_shard(ngrams), ngrams, counts)


def _adjust_counts(
    ngrams: np.ndarray, counts: np.ndarray, keys: NgramKeyEncoder
) -> pa.Table:
    """Compute each suffix's continuation count and reshard all counts by context."""
    counts_by_order = [(ngrams, counts)]
    for length in range(keys.order - 1, 1, -1):
        counts_by_order.insert(
            0, np.unique(keys.suffix(counts_by_order[0][0], length), return_counts=True)
        )
    ngrams, counts = np.concatenate(counts_by_order, axis=1)
    return pack_blocks(
        assign_shards(ngrams >> keys.bits, keys.n_shards), ngrams, counts
    )


def _estimate_global_parameters(
    adjusted: DataFrame, keys: NgramKeyEncoder
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the discounts by n-gram length and count, and the unigram log probabilities."""
    n_bins = keys.n_ids + 4 * (keys.order + 1)

    def build_histogram(chunk: pa.Table) -> pa.Table:
        ngrams, counts = unpack_blocks(chunk, 2)
        lengths = keys.length(ngrams)
        last_ids = keys.suffix(ngrams[lengths == 2], 1)
        low_count_bins = (keys.n_ids + 4 * lengths + counts - 1)[counts <= 4]
        totals = np.bincount(np.concatenate([last_ids, low_count_bins]))
        return pa.table({"cell": np.flatnonzero(totals), "n": totals[totals > 0]})

    partial_counts = map_chunks(
        adjusted, build_histogram, "cell bigint, n bigint", 2 * MEGABYTE
    )
    bin_totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    bins = np.zeros(n_bins, np.int64)
    bins[bin_totals["cell"].to_numpy()] = bin_totals["n"].to_numpy()
    counts = bins[START + 1 : keys.n_ids]
    counts_of_counts = bins[keys.n_ids :].reshape(-1, 4)
    counts_of_counts[1] = [np.count_nonzero(counts == count) for count in range(1, 5)]
    discounts = np.array([estimate_discounts(row) for row in counts_of_counts])

    unigram_discounts = discounts[1, np.minimum(counts, 3)]
    smoothed = (
        counts - unigram_discounts + unigram_discounts.mean()
        if counts.any()
        else np.ones(len(counts))
    )
    return discounts, np.concatenate(
        [np.zeros(START + 1), np.log(smoothed / smoothed.sum())]
    )


def _apply_discounts(
    blocks: pa.Table, keys: NgramKeyEncoder, discounts: np.ndarray
) -> pa.Table:
    """Compute log surplus and backoff per n-gram and log backoff per context, sharded by suffix."""
    ngrams, counts = sum_by_key(*unpack_blocks(blocks, 2))
    ngram_discounts = discounts[keys.length(ngrams), np.minimum(counts, 3)]
    starts = find_run_starts(ngrams >> keys.bits)
    n_successors = np.diff(starts, append=len(ngrams))
    mass = np.add.reduceat(ngram_discounts, starts)
    backoffs = _quantize_logs(np.log(mass / np.add.reduceat(counts, starts)))
    surpluses = _quantize_logs(
        np.log((counts - ngram_discounts) / np.repeat(mass, n_successors))
    )

    contexts = ngrams[starts] >> keys.bits
    ngram_cols = (
        ngrams,
        np.zeros_like(ngrams),
        np.repeat(backoffs, n_successors),
        surpluses,
    )
    context_cols = (contexts, np.ones_like(contexts), backoffs, np.zeros_like(contexts))
    return pa.concat_tables(
        pack_blocks(keys.home_shard(columns[0]), *columns)
        for columns in (ngram_cols, context_cols)
    )


def _compute_weights(
    blocks: pa.Table, keys: NgramKeyEncoder, unigram_log_probs: np.ndarray
) -> pa.Table:
    """Interpolate from the lowest order up, and combine the terms into one weight per n-gram."""
    entry_keys, is_context, backoffs, surpluses = unpack_blocks(blocks, 4)
    context_rows = np.flatnonzero(is_context)
    ngram_rows = np.flatnonzero(is_context == 0)
    ngram_rows = ngram_rows[np.argsort(entry_keys[ngram_rows])]
    ngrams = entry_keys[ngram_rows]
    lengths = keys.length(ngrams)
    log_gains = np.zeros(len(ngram_rows))
    log_probs = np.zeros(len(ngram_rows))
    for length in range(2, keys.order + 1):
        mask = lengths == length
        suffixes = keys.suffix(ngrams[mask], length - 1)
        if length == 2:
            suffix_log_probs = unigram_log_probs[suffixes]
        else:
            suffix_log_probs = log_probs[np.searchsorted(ngrams, suffixes)]
        log_gains[mask] = np.logaddexp(
            0, surpluses[ngram_rows[mask]] * _LOG_UNIT - suffix_log_probs
        )
        log_probs[mask] = (
            backoffs[ngram_rows[mask]] * _LOG_UNIT + suffix_log_probs + log_gains[mask]
        )
    entry_keys, weights = sum_by_key(
        np.concatenate([ngrams, entry_keys[context_rows]]),
        np.concatenate([_quantize_logs(log_gains), backoffs[context_rows]]),
    )
    return pack_blocks(keys.home_shard(entry_keys), entry_keys, weights)


def _build_hot_ngram_cache(
    adjusted: DataFrame, shards: DataFrame, keys: NgramKeyEncoder
) -> pa.Table:
    """Cache the weights of full-order n-grams whose count exceeds the number of shards.

    This cutoff keeps the cache no larger than one shard.
    """

    def select_hot_ngrams(chunk: pa.Table) -> pa.Table:
        ngrams, counts = unpack_blocks(chunk, 2)
        ngrams = ngrams[counts > keys.n_shards]
        return pa.table({"ngram": ngrams[keys.length(ngrams) == keys.order]})

    hot_ngrams = map_chunks(
        adjusted, select_hot_ngrams, "ngram bigint", 2 * MEGABYTE
    ).toArrow()
    suffixes = keys.suffixes(hot_ngrams["ngram"].to_numpy())

    def select_suffix_entries(chunk: pa.Table) -> pa.Table:
        entries = pa.table(list(unpack_blocks(chunk, 2)), ["key", "weight"])
        return entries.filter(pc.is_in(entries["key"], suffixes))

    entries = map_chunks(
        shards, select_suffix_entries, "key bigint, weight bigint", 2 * MEGABYTE
    ).toArrow()
    weights = _sum_suffix_weights(
        suffixes, *(values.to_numpy() for values in entries.columns)
    )
    return hot_ngrams.append_column("weight", [weights])


def _sum_suffix_weights(
    suffixes: pa.ChunkedArray, known_keys: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Sum the weights of each n-gram's suffixes, ignoring those not in ``known_keys``."""
    suffix_weights = (
        pc.take(weights, pc.index_in(suffixes, pa.array(known_keys)))
        .fill_null(0)
        .to_numpy()
    )
    return suffix_weights.reshape(suffixes.num_chunks, len(suffixes.chunk(0))).sum(
        axis=0
    )


def _find_cache_indices(ngrams: np.ndarray, cache: pa.Table) -> np.ndarray:
    """Return each n-gram's row index in the cache, or -1 on a miss."""
    return pc.index_in(ngrams, cache["ngram"]).fill_null(-1).to_numpy()


def _estimate_shard_replicas(
    texts: DataFrame, model: NgramModel, lookups_per_replica: int
) -> np.ndarray:
    """Estimate each shard's replica count. A sample suffices, as it only affects load balancing."""
    keys, cache = model.keys, model.shortlist

    def count_lookups(chunk: pa.Table) -> pa.Table:
        ngrams, _ = keys.of_texts(get_column_array(chunk, "text"))
        cache_misses = ngrams[_find_cache_indices(ngrams, cache) < 0]
        shards, lookups = np.unique(keys.home_shard(cache_misses), return_counts=True)
        return pa.table({"shard": shards, "lookups": lookups})

    sample = texts.sample(_LOAD_SAMPLE_FRACTION, seed=0).select(
        pretokenize_text().alias("text")
    )
    lookup_counts = map_chunks(sample, count_lookups, "shard bigint, lookups bigint")
    replicas = np.ones(keys.n_shards, np.int64)
    for shard, lookups in lookup_counts.groupBy("shard").sum("lookups").collect():
        replicas[shard] = math.ceil(
            lookups / _LOAD_SAMPLE_FRACTION / lookups_per_replica
        )
    return replicas


def _score_batch(
    texts: DataFrame, model: NgramModel, replicas: np.ndarray
) -> DataFrame:
    """Join the texts' n-grams with the shards, and sum weights and token counts per document."""
    keys = model.keys
    unigram_weights = model.unigram_weights
    cache = model.shortlist
    replica_offsets = offsets(replicas)

    def compute_partial_sums(
        doc_ids: np.ndarray, ngrams: np.ndarray, weights: np.ndarray
    ) -> pa.Table:
        last_ids = keys.suffix(ngrams, 1)
        n_tokens = (last_ids >= END).astype(np.int64)
        doc_ids, *sums = sum_by_key(
            doc_ids, weights + unigram_weights[last_ids], n_tokens
        )
        return pack_blocks(assign_shards(doc_ids, replica_offsets[-1]), doc_ids, *sums)

    def build_lookups(chunk: pa.Table) -> pa.Table:
        ngrams, rows = keys.of_texts(get_column_array(chunk, "text"))
        doc_ids = get_column_array(chunk, "doc_id").to_numpy()[rows]
        cache_indices = _find_cache_indices(ngrams, cache)
        is_cached = cache_indices >= 0
        weights = cache["weight"].to_numpy()[cache_indices[is_cached]]
        hit_sums = compute_partial_sums(doc_ids[is_cached], ngrams[is_cached], weights)

        doc_ids = doc_ids[~is_cached]
        ngrams = ngrams[~is_cached]
        shards = keys.home_shard(ngrams)
        miss_blocks = pack_blocks(
            replica_offsets[shards] + assign_shards(doc_ids, replicas[shards]),
            doc_ids,
            ngrams,
        )
        blocks = pa.concat_tables([hit_sums, miss_blocks])
        return blocks.append_column(
            "answered", [np.arange(len(blocks)) < len(hit_sums)]
        )

    def resolve_lookups(blocks: pa.Table, shard: pa.Table) -> pa.Table:
        doc_ids, ngrams = unpack_blocks(blocks.filter(pc.invert(blocks["answered"])), 2)
        weights = _sum_suffix_weights(keys.suffixes(ngrams), *unpack_blocks(shard, 2))
        miss_sums = compute_partial_sums(doc_ids, ngrams, weights)
        hit_sums = blocks.filter(blocks["answered"]).select(miss_sums.column_names)
        return pa.concat_tables([miss_sums, hit_sums.cast(miss_sums.schema)])

    def to_table(*sums: np.ndarray) -> pa.Table:
        return pa.table(list(sums), ["doc_id", "weight", "n_tokens"])

    offsets_col = from_json(lit(str(replica_offsets.tolist())), "array<int>")
    replica_ids = sequence(offsets_col[col("shard")], offsets_col[col("shard") + 1] - 1)
    shards = model.shards.select(explode(replica_ids).alias("shard"), "block")
    pretokenized_texts = texts.withColumn("text", pretokenize_text())
    lookups = map_chunks(
        pretokenized_texts, build_lookups, f"{BLOCK_SCHEMA}, answered boolean"
    )
    cogrouped = lookups.groupBy("shard").cogroup(shards.groupBy("shard"))
    partial_sums = cogrouped.applyInArrow(resolve_lookups, BLOCK_SCHEMA)
    totals = sum_per_shard(
        partial_sums, 3, to_table, "doc_id bigint, weight bigint, n_tokens bigint"
    )
    return materialize_and_release_shuffle(totals)
