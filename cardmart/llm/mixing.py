"""Mix sources by target weight into fixed-length blocks distributed across output shards.

1. Each source's documents are concatenated in pseudorandom order and split into blocks.
2. The number of slots per source is sampled for each shard. The counts are multinomial,
   conditioned on the source totals: shard composition varies randomly, but sampling noise never
   makes a source miss its target or exceed its limit.
3. Each source's slots are numbered across shards, and a keyed permutation, reseeded every epoch,
   maps that number to a block index. Within an epoch, blocks are sampled without replacement.
4. Slots are joined to blocks on source and block index.

Planning uses only document sizes; text is shuffled only when an output needs it. Everything uses
built-in Spark functions and is deterministic for a given seed, regardless of input partitioning.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    regexp_count,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from cardmart.llm.text import WHITESPACE_PATTERN, WORD_PATTERN, find_all, let
from cardmart.operators.joins import lookup_join
from cardmart.operators.ranking import assign_surrogate_keys, add_rank_columns
from cardmart.session import get_shuffle_partitions
from cardmart.sources.scratch import materialize

_PERMUTATION_ROUNDS = 64
_TICKETS_PER_ROW = 1024


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for the ``content`` column, with input rows keyed by ``document``.

    ``sizes`` has one row per document and ``targets`` one per source. ``slots`` maps each ``shard``
    and ``slot`` to a source ``block``, and ``pieces`` lists the document word spans that make up
    each slot.
    """

    docs: DataFrame
    content: str
    sizes: DataFrame
    targets: DataFrame
    slots: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's ``size``, sampled words (``taken``), source size and ``target``."""
        sampled_counts = self.pieces.groupBy("document").agg(
            F.sum("n_words").alias("taken")
        )
        return (
            lookup_join(self.sizes, self.targets, "stream")
            .join(sampled_counts, "document", "left")
            .select(
                "document.doc_id",
                "size",
                "source_size",
                "target",
                zeroifnull("taken").alias("taken"),
                "document.source",
            )
        )

    def blocks(self) -> DataFrame:
        """Return the training blocks as ``shard``, ``slot``, ``source`` and a ``tokens`` array."""
        doc_spans = self.pieces.groupBy("document").agg(
            collect_list(
                struct("shard", "slot", "offset", "first_word", "n_words")
            ).alias("at")
        )

        def add_span_tokens(words: Column) -> Column:
            return transform(
                "at", lambda span: span.withField("tokens", _slice_words(words, span))
            )

        content = col("row")[self.content]
        tokens = (
            content if _is_tokenized(self.docs, self.content) else find_all(content)
        )
        token_spans = self._with_rows(doc_spans).select(
            "document.source", inline(let(tokens, add_span_tokens))
        )
        sorted_spans = sort_array(collect_list(struct("offset", "tokens")))
        return token_spans.groupBy("shard", "slot", "source").agg(
            flatten(sorted_spans["tokens"]).alias("tokens")
        )

    def write_shards(self, path: str) -> None:
        """Write :meth:`blocks` to a new directory as one Parquet file per shard, sorted by slot."""
        sorted_blocks = (
            self.blocks().repartition("shard").sortWithinPartitions("shard", "slot")
        )
        sorted_blocks.write.parquet(path, partitionBy="shard")

    def documents(self) -> DataFrame:
        """Return the mixture in the input schema, with one row per sampled document and epoch.

        If a source's final, partial epoch samples only some of a document's blocks, that row
        contains only the words from those blocks.
        """
        epoch_spans = self.pieces.groupBy("document", "epoch").agg(
            (F.sum("n_words") == F.max("size")).alias("whole"),
            sort_array(collect_list(struct("first_word", "n_words"))).alias("at"),
        )
        doc_epochs = epoch_spans.groupBy("document").agg(
            collect_list(struct("whole", "at")).alias("passes")
        )

        def extract_spans(words: Column) -> Column:
            return flatten(transform("at", lambda span: _slice_words(words, span)))

        content = col("row")[self.content]
        if _is_tokenized(self.docs, self.content):
            excerpt = extract_spans(content)
        else:
            excerpt = concat_ws(
                "",
                let(
                    find_all(content, f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"),
                    extract_spans,
                ),
            )
        row = col("row").withField(
            self.content, when(col("whole"), content).otherwise(excerpt)
        )
        sampled = self._with_rows(doc_epochs).select("row", inline("passes"))
        return sampled.select(row.alias("row")).select("row.*")

    def _with_rows(self, doc_plan: DataFrame) -> DataFrame:
        # Cast the join key to the exact stored type so the join reuses the repartition's shuffle.
        join_key = _document_key(self.content).cast(
            doc_plan.schema["document"].dataType
        )
        rows = self.docs.select(join_key.alias("document"), struct("*").alias("row"))
        return (
            rows.repartition("document")
            .dropDuplicates(["document"])
            .join(doc_plan, "document")
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    content: str = "text",
    budget_share: float = 1.0,
    max_epochs: int = 3,
    block_length: int = 2048,
    blocks_per_shard: int = 1024,
    seed: int = 0,
) -> Mixture:
    """Plan a weighted mixture with a budget of ``budget_share`` times the corpus word count.

    ``weights`` has ``source`` and ``weight`` columns. The ``content`` column holds either text or
    an array of token ids, where each token counts as one word.

    Each source is capped at ``max_epochs`` epochs; any shortfall is redistributed to the others by
    weight. Targets are met to the nearest word, so a source's last sampled block and the last block
    of each epoch may be partial.

    Null is treated as a regular source, and sources without a positive weight are not sampled. Null
    and empty texts have size 0 and are never sampled; long texts span multiple blocks. Rows are
    deduplicated on ``doc_id`` (including null), source and content. Empty input produces an empty
    mixture.
    """
    if min(max_epochs, block_length, blocks_per_shard) < 1 or budget_share < 0:
        raise ValueError(
            "lengths and epochs must be positive, and the budget not negative"
        )
    n_words = (
        F.size(content)
        if _is_tokenized(docs, content)
        else regexp_count(content, lit(WORD_PATTERN))
    )
    size = greatest(n_words, lit(0)).cast("bigint")
    # Wrap the source in a struct to get a null-safe join key.
    source_key = struct("source").alias("stream")
    sizes = materialize(
        docs.select(
            _document_key(content).alias("document"), source_key, size.alias("size")
        ).distinct()
    )
    sources = (
        sizes.groupBy("stream")
        .agg(F.sum("size").alias("source_size"))
        .join(
            weights.groupBy(source_key).agg(F.max("weight").alias("weight")),
            "stream",
            "left",
        )
        .withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
    )
    targets = _allocate_budget(materialize(sources), budget_share, max_epochs)
    shard_counts = _draw_shard_counts(targets, block_length, blocks_per_shard, seed)
    slots = _assign_blocks(shard_counts, targets, block_length, seed)
    pieces = _fill_slots(slots, _pack_blocks(sizes, block_length, seed))
    return Mixture(docs, content, sizes, targets, slots, pieces)


def assign_cyclic_weights(
    docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Assign the ``cycle`` weights round-robin to sources in code point order, nulls last."""
    weight = lit([float(value) for value in cycle])[
        (col("place") % len(cycle)).cast("int")
    ]
    return assign_surrogate_keys(docs, "source", "place", 0).select(
        "source", weight.alias("weight")
    )


def permute(index: Column, size: Column, *key: Column) -> Column:
    """Map ``index`` through a keyed pseudorandom permutation of ``0 .. size - 1``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which supports any size.
    """

    def swap_or_not(value: Column, round_num: Column) -> Column:
        partner = pmod(pmod(xxhash64(*key, round_num), size) - value, size)
        should_swap = xxhash64(*key, round_num, greatest(value, partner)) < 0
        return when(should_swap, partner).otherwise(value)

    rounds = sequence(lit(1), lit(_PERMUTATION_ROUNDS))
    return aggregate(rounds, index.cast("bigint"), swap_or_not)


def _document_key(content: str) -> Column:
    return struct("doc_id", "source", xxhash64(content).alias("content_hash"))


def _is_tokenized(docs: DataFrame, content: str) -> bool:
    return isinstance(docs.schema[content].dataType, ArrayType)


def _slice_words(words: Column, span: Column) -> Column:
    return F.slice(
        words, (span["first_word"] + 1).cast("int"), span["n_words"].cast("int")
    )


def _repartition_evenly(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy rows, with an explicit count to prevent AQE coalescing."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _count_blocks(n_words: Column, block_length: int) -> Column:
    return _integer_divide(n_words + (block_length - 1), block_length)


def _allocate_budget(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target`` word count and its rounded value, ``quota``.

    Uses water-filling: words per unit of weight increase until no further source reaches its cap.
    """
    max_words = col("source_size") * max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight > max_words
        remaining_budget = F.sum("source_size") * budget_share - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        (next_words_per_weight,) = sources.agg(
            try_divide(remaining_budget, uncapped_weight)
        ).first()
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    target = least(col("weight") * words_per_weight, max_words.cast("double"))
    return sources.withColumns(
        {"target": target, "quota": F.round(target).cast("bigint")}
    )


def _pack_blocks(sizes: DataFrame, block_length: int, seed: int) -> DataFrame:
    """Pack documents into blocks, returning one row per overlapping document and block."""
    cumulative_sizes = add_rank_columns(
        sizes.filter(col("size") > 0),
        xxhash64("document", lit(seed)),
        within=["stream"],
        then_by=["document"],
        accumulate="size",
    )
    start = col("running_total") - col("size")
    end = col("running_total")
    blocks = sequence(
        _integer_divide(start, block_length), _integer_divide(end - 1, block_length)
    )
    block_start = col("block") * block_length
    span_start = greatest(start, block_start)
    return cumulative_sizes.withColumn("block", explode(blocks)).select(
        "stream",
        "block",
        "document",
        "size",
        (span_start - block_start).alias("offset"),
        (span_start - start).alias("first_word"),
        (least(end, block_start + block_length) - span_start).alias("n_words"),
    )


def _draw_shard_counts(
    targets: DataFrame, block_length: int, blocks_per_shard: int, seed: int
) -> DataFrame:
    """Sample the ``slots`` assigned to each source in each shard, along with their ``count``.

    Each block required from a source gets a global index (``ticket``), and the indices are permuted
    across all slots. This is a multinomial sample conditioned on the source totals.
    """
    quota = col("quota")
    source_size = col("source_size")
    required_blocks = _integer_divide(quota, source_size) * _count_blocks(
        source_size, block_length
    )
    required_blocks += _count_blocks(quota % source_size, block_length)
    source_ranges = add_rank_columns(
        targets.filter(quota > 0).select("stream", required_blocks.alias("owed")),
        col("stream"),
        accumulate="owed",
    )
    # Split each index range into chunks so that large sources are processed in parallel.
    last_index = col("running_total") - 1
    chunk_starts = sequence(
        col("running_total") - col("owed"), last_index, lit(_TICKETS_PER_ROW)
    )
    chunk_indices = sequence(
        "strip", least(col("strip") + (_TICKETS_PER_ROW - 1), last_index)
    )
    chunks = _repartition_evenly(
        source_ranges.withColumn("strip", explode(chunk_starts)), "strip"
    )
    indices = chunks.select("stream", explode(chunk_indices).alias("ticket"))
    (n_slots,) = source_ranges.agg(coalesce(F.sum("owed"), lit(1))).first()
    permuted = indices.withColumn(
        "place", permute(col("ticket"), lit(n_slots), lit(seed))
    )
    return permuted.groupBy(
        _integer_divide(col("place"), blocks_per_shard).alias("shard"), "stream"
    ).agg(
        count("*").alias("count"),
        sort_array(collect_list(col("place") % blocks_per_shard)).alias("slots"),
    )


def _assign_blocks(
    shard_counts: DataFrame, targets: DataFrame, block_length: int, seed: int
) -> DataFrame:
    """Assign each slot a source ``epoch``, a ``block`` index and a ``length`` in words."""
    cumulative_counts = add_rank_columns(
        shard_counts, col("shard"), within=["stream"], accumulate="count"
    )
    slots = _repartition_evenly(
        lookup_join(cumulative_counts, targets, "stream"), "shard", "stream"
    ).select("*", posexplode("slots").alias("nth", "slot"))
    source_size = col("source_size")
    sample_index = col("running_total") - col("count") + col("nth")
    blocks_per_epoch = _count_blocks(source_size, block_length)
    n_full_blocks = _integer_divide(source_size, block_length)
    epoch = _integer_divide(sample_index, blocks_per_epoch)
    index = sample_index % blocks_per_epoch
    slots = slots.withColumns({"epoch": epoch, "index": index})

    # The partial block is last in each epoch, so a slot's index determines the words already read.
    epoch, index = col("epoch"), col("index")
    permuted_index = permute(index, n_full_blocks, lit(seed), col("stream"), epoch)
    remaining_words = (
        least(source_size, col("quota") - epoch * source_size) - index * block_length
    )
    return slots.select(
        "shard",
        "slot",
        "stream",
        "epoch",
        when(index < n_full_blocks, permuted_index).otherwise(index).alias("block"),
        least(remaining_words, lit(block_length)).alias("length"),
    )


def _fill_slots(slots: DataFrame, block_spans: DataFrame) -> DataFrame:
    truncated_length = least("n_words", col("length") - col("offset"))
    spans = slots.join(block_spans, ["stream", "block"]).withColumn(
        "n_words", truncated_length
    )
    return spans.filter(col("n_words") > 0).drop("length")
