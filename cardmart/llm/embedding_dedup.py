"""Find near-duplicate embeddings with random-projection LSH (based on Charikar, STOC 2002).

Each pass builds a signature from the signs of 63 random projections and sorts the vectors by it,
so similar vectors tend to be adjacent. Each vector is compared with a bounded window of subsequent
vectors, and the verified pairs from all passes are merged into connected components.

In dense regions, false candidates fill the windows. Each pass therefore also estimates each
vector's probability of finding a match at the threshold. Vectors below the target recall get extra
passes among themselves, until they reach it or exhaustive comparison becomes cheaper.

In a large cluster of near-duplicates, windows connect the vectors but cannot cover every match.
Links within each component are therefore counted exactly afterwards, in bounded-size tiles that
emit counts instead of pairs. Identical vectors are deduplicated and weighted by their copy count.
Vectors within half the threshold angle of a common centre must match, so they are not compared.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    aggregate,
    array,
    call_function,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    exists,
    explode,
    first,
    forall,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    md5,
    min_by,
    pmod,
    product,
    sequence,
    size,
    sqrt,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from cardmart.llm.arrays import get_column_array, groups, map_chunks
from cardmart.llm.tables import materialize_and_release_shuffle
from cardmart.operators.components import connected_components
from cardmart.operators.joins import join_in_blocks, lookup_join
from cardmart.operators.ranking import add_rank_columns
from cardmart.sources.scratch import materialize

_SIGNATURE_BITS = 63
_ROUNDING_MARGIN = 1e-9
# Number of passes to run at a time; each pass shuffles the vectors once.
_PASSES_PER_BATCH = 3
# Exhaustive comparison shuffles a vector once per tile it is compared with, so use larger tiles.
_BLOCKS_PER_TILE = 4
_PAIR_SCHEMA = "left bigint, right bigint, cosine double"
_Z_SCORES = np.linspace(0, 6, 121)
_NORMAL_CDF = np.array([(1 + math.erf(z / math.sqrt(2))) / 2 for z in _Z_SCORES])


@dataclass(frozen=True)
class NearDuplicates:
    """Result of :func:`find_near_duplicates`.

    ``members`` maps each ``vec_id`` to its ``node``, the smallest id with the same vector and
    label. ``pairs`` holds verified node pairs (``left`` < ``right``) and their ``cosine``
    similarity. A pair may be omitted if its nodes are already connected through other pairs.
    """

    members: DataFrame
    nodes: DataFrame
    pairs: DataFrame
    threshold: float
    block_size: int

    def groups(self) -> DataFrame:
        """Return ``n_links``, ``component_id`` (smallest member id) and ``kept`` per ``vec_id``."""
        roots_df = connected_components(self.pairs, "left", "right")
        node_stats_df = (
            self.nodes.select("node", "copies")
            .join(self._count_links(self._mark_cores(roots_df)), "node", "left")
            .join(roots_df, "node", "left")
            .filter((col("copies") > 1) | isnotnull("others"))
        )
        component_id = coalesce("root", "node", "vec_id")
        return lookup_join(self.members, node_stats_df, "node").select(
            "vec_id",
            (zeroifnull(col("copies") - 1) + zeroifnull("others")).alias("n_links"),
            component_id.alias("component_id"),
            (component_id == col("vec_id")).alias("kept"),
        )

    def _mark_cores(self, roots_df: DataFrame) -> DataFrame:
        """Add ``root`` and ``in_core`` (within half the threshold angle of it) to linked nodes."""
        root_nodes_df = roots_df.select(col("root").alias("node"), "root").distinct()
        centres_df = self.nodes.join(root_nodes_df, "node").select(
            "root", col("vector").alias("centre")
        )
        linked_df = lookup_join(
            self.nodes.join(roots_df.union(root_nodes_df), "node"), centres_df, "root"
        )
        norm_product = sqrt(_dot("vector", "vector")) * sqrt(_dot("centre", "centre"))
        half_angle_cosine = math.sqrt((1 + self.threshold) / 2) + _ROUNDING_MARGIN
        in_core = _dot("vector", "centre") > half_angle_cosine * norm_product
        return materialize(linked_df.withColumn("in_core", in_core).drop("centre"))

    def _count_links(self, linked_df: DataFrame) -> DataFrame:
        """Count each node's links to other nodes in its component, weighted by their copy counts."""
        threshold = self.threshold
        in_core = col("in_core")
        non_core_tiles = col("rim_tiles")
        node_hash = xxhash64("node")
        sizes_df = linked_df.groupBy("root").agg(
            ceil(count_if(~in_core) / self.block_size).alias("rim_tiles"),
            ceil(count_if(in_core) / self.block_size).alias("core_tiles"),
            F.sum(when(in_core, col("copies"))).alias("core_copies"),
        )
        core_tile = non_core_tiles + pmod(node_hash, "core_tiles")
        tiled_df = lookup_join(linked_df, sizes_df, "root").withColumns(
            {
                "tile": when(in_core, core_tile).otherwise(
                    pmod(node_hash, non_core_tiles)
                ),
                "to_visit": non_core_tiles
                + when(in_core, 0).otherwise(col("core_tiles")),
            }
        )
        core_counts_df = tiled_df.filter(in_core).select(
            "node", col("core_copies") - col("copies")
        )
        target_tiles = explode(sequence(lit(0), col("to_visit") - 1))
        replicated_df = tiled_df.filter(col("to_visit") > 0).withColumn(
            "other", target_tiles
        )
        tile_pairs_df = replicated_df.select(
            "root",
            least("tile", "other").alias("low"),
            greatest("tile", "other").alias("high"),
            *("tile", "node", "copies", "vector"),
        )

        def count_tile_links(tile_pair: pa.Table) -> pa.Table:
            node_ids, copies, tile_ids = (
                tile_pair[name].to_numpy() for name in ("node", "copies", "tile")
            )
            is_low = tile_ids == tile_pair["low"].to_numpy()
            is_high = tile_ids == tile_pair["high"].to_numpy()
            unit_vectors = _normalize_vectors(get_column_array(tile_pair, "vector"))
            adjacency = (
                unit_vectors[is_low] @ unit_vectors[is_high].T >= threshold
            ) & (node_ids[is_low, None] != node_ids[is_high])
            link_counts = np.zeros(len(node_ids), np.int64)
            link_counts[is_low], link_counts[is_high] = (
                adjacency @ copies[is_high],
                copies[is_low] @ adjacency,
            )
            return pa.table({"node": node_ids, "others": link_counts})

        counts_df = tile_pairs_df.groupBy("root", "low", "high").applyInArrow(
            count_tile_links, "node bigint, others bigint"
        )
        return (
            counts_df.union(core_counts_df)
            .groupBy("node")
            .agg(F.sum("others").alias("others"))
        )


def find_near_duplicates(
    embeddings: DataFrame,
    *,
    threshold: float = 0.98,
    window: int = 128,
    recall: float = 0.99,
    block_size: int = 1024,
    seed: int = 0,
) -> NearDuplicates:
    """Link (``vec_id``, ``embedding``, ``label``) rows with cosine similarity >= ``threshold``.

    Only vectors with the same label and dimension are compared, in double precision. The search
    runs until a pair at the threshold is found with probability ``recall``, regardless of density.

    Vectors that are null, empty, all zero or unlabelled, or that contain a null or non-finite
    value, are never linked. Rows are deduplicated by ``vec_id``, keeping the greatest valid vector,
    and rows with a null id are dropped. Signature ties are broken by a hash of the id.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and 0 < window <= block_size):
        raise ValueError(
            "threshold and recall lie between 0 and 1, and a window within a block"
        )
    members, nodes = _deduplicate_vectors(embeddings)
    cohort_sizes_df = nodes.groupBy("cohort").count()
    max_cohort_size, n_nodes = cohort_sizes_df.agg(
        zeroifnull(F.max("count")), F.sum("count")
    ).first()
    run_passes = partial(
        _run_passes,
        threshold=threshold,
        window=window,
        block_size=block_size,
        seed=seed,
    )
    n_passes = estimate_required_passes(max_cohort_size, threshold, window, recall)
    pass_batches = [
        range(n_passes)[start:][:_PASSES_PER_BATCH]
        for start in range(0, n_passes, _PASSES_PER_BATCH)
    ]
    results_df = reduce(
        DataFrame.union, [run_passes(nodes, batch) for batch in pass_batches]
    )
    pair_dfs = [_select_pairs(results_df)]

    low_recall_df = _filter_low_recall_nodes(
        nodes.withColumn("miss", lit(1.0)), results_df, recall
    )
    if not low_recall_df.isEmpty():
        with_roots_df = low_recall_df.join(
            connected_components(pair_dfs[0], "left", "right"), "node", "left"
        )
        low_recall_df = materialize_and_release_shuffle(
            with_roots_df.withColumn("root", coalesce("root", "node"))
        )
    while n_remaining := low_recall_df.count():
        build_batch, shuffle_rows = _plan_tile_comparisons(
            low_recall_df, threshold, window, _BLOCKS_PER_TILE * block_size
        )
        # Switch to exhaustive comparison once it shuffles these vectors no more than the passes did.
        if shuffle_rows <= n_passes * n_remaining:
            n_batches = math.ceil(shuffle_rows / (_PASSES_PER_BATCH * n_nodes))
            pair_dfs += [
                _run_tile_comparisons(
                    build_batch(batch_id, n_batches), threshold, window
                )
                for batch_id in range(n_batches)
            ]
            break
        results_df = run_passes(
            low_recall_df, range(n_passes, n_passes + _PASSES_PER_BATCH)
        )
        pair_dfs.append(_select_pairs(results_df))
        low_recall_df, n_passes = (
            _filter_low_recall_nodes(low_recall_df, results_df, recall),
            n_passes + _PASSES_PER_BATCH,
        )

    pairs = reduce(DataFrame.union, pair_dfs).dropDuplicates(["left", "right"])
    return NearDuplicates(members, nodes, pairs, threshold, block_size)


def estimate_required_passes(
    n_vectors: int, threshold: float, window: int, recall: float
) -> int:
    """Estimate the passes over all vectors needed to reach ``recall`` outside dense regions.

    A pair must share a signature prefix long enough to narrow the candidates to one window. Bits
    of real embeddings are correlated, so each is assumed to carry only 2/3 of a bit of information.
    """
    prefix_bits = min(1.5 * math.log2(max(n_vectors / window, 1)), _SIGNATURE_BITS)
    hit_prob = (1 - math.acos(threshold) / math.pi) ** prefix_bits
    return (
        1
        if hit_prob >= recall
        else math.ceil(math.log1p(-recall) / math.log1p(-hit_prob))
    )


def _deduplicate_vectors(embeddings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the id-to-node mapping (null if invalid) and nodes with vectors and copy counts."""
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = isnotnull("label") & is_finite & exists(vector, lambda value: value != 0)
    cohort = concat_ws(":", size(vector), col("label").cast("string"))
    point = when(is_valid, struct(cohort.alias("cohort"), vector.alias("vector")))
    points_df = (
        embeddings.filter(isnotnull("vec_id"))
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.max(point).alias("point"))
        .withColumn("digest", unhex(md5(to_json("point"))))
    )
    points_df = materialize_and_release_shuffle(points_df)
    nodes = materialize_and_release_shuffle(
        points_df.dropna()
        .groupBy("digest", "point.cohort", "point.vector")
        .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    )
    members = lookup_join(
        points_df.drop("point"), nodes.select("digest", "node"), "digest"
    )
    return members.select("vec_id", "node"), nodes.drop("digest")


def _dot(left_col: str, right_col: str) -> Column:
    products = zip_with(left_col, right_col, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _angle(left_col: str, right_col: str) -> Column:
    cosine = _dot(left_col, right_col) / (
        sqrt(_dot(left_col, left_col)) * sqrt(_dot(right_col, right_col))
    )
    return acos(greatest(least(cosine, lit(1.0)), lit(-1.0)))


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _run_passes(
    nodes: DataFrame,
    passes: range,
    threshold: float,
    window: int,
    block_size: int,
    seed: int,
) -> DataFrame:
    """Return verified pairs, plus rows with the ``miss`` probability per ``node`` and ``pass``.

    Only signatures are sorted; vectors are joined back by node id.
    """
    signatures_df = map_chunks(
        nodes.select("node", "cohort", "vector"),
        partial(_sign, passes=passes, seed=seed),
        "node bigint, cohort string, pass bigint, signature bigint",
    )
    sort_key = struct("cohort", "signature", xxhash64("node", "pass"), "node")
    ranked_df = add_rank_columns(materialize(signatures_df), sort_key, within=["pass"])

    # Replicate each block's first vectors into the previous block, whose last windows overlap them.
    position = col("row_number") - 1
    block_id = call_function("div", position, lit(block_size))
    in_overlap = (position % block_size < window) & (block_id > 0)
    block_ids = explode(
        when(in_overlap, array(block_id - 1, block_id)).otherwise(array(block_id))
    )
    blocks_df = ranked_df.join(nodes.select("node", "vector"), "node").select(
        "pass",
        block_ids.alias("block"),
        position.alias("place"),
        "node",
        "cohort",
        "signature",
        "vector",
    )

    def compare_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        pairs = _compare_windows(block, threshold, window, block_size)
        miss_probs = _estimate_miss_probabilities(block, threshold, window, seed)
        return pa.concat_tables([pairs, miss_probs], promote_options="default")

    results_df = blocks_df.groupBy("pass", "block").applyInArrow(
        compare_block, f"{_PAIR_SCHEMA}, node bigint, pass bigint, miss float"
    )
    return materialize_and_release_shuffle(results_df)


def _select_pairs(results_df: DataFrame) -> DataFrame:
    return results_df.filter(isnotnull("left")).select("left", "right", "cosine")


def _filter_low_recall_nodes(
    nodes: DataFrame, results_df: DataFrame, recall: float
) -> DataFrame:
    """Update ``miss``, the probability of a missed match, and keep nodes where it is too high.

    Only these nodes are compared further. The search for a pair stops when either node is filtered
    out, so each node gets half of the ``1 - recall`` error budget.
    """
    # A vector in the overlap of two blocks has one side of its window in each.
    pass_miss_df = (
        results_df.dropna(subset="node")
        .groupBy("node", "pass")
        .agg(F.max("miss").alias("miss"))
    )
    combined_miss_df = pass_miss_df.groupBy("node").agg(product("miss").alias("again"))
    updated_df = nodes.join(combined_miss_df, "node").withColumn(
        "miss", col("miss") * col("again")
    )
    return materialize_and_release_shuffle(
        updated_df.filter(col("miss") > (1 - recall) / 2).drop("again")
    )


def _plan_tile_comparisons(
    low_recall_df: DataFrame, threshold: float, window: int, tile_size: int
) -> tuple[Callable[[int, int], DataFrame], int]:
    """Plan the exhaustive comparison, returning a batch builder and the total rows to shuffle.

    A component larger than the window forms its own cluster, which is not compared with itself or
    with clusters too distant to contain a match. A cohort's other nodes form one residual cluster.
    """
    large_components_df = (
        low_recall_df.groupBy("root").count().filter(col("count") > window)
    )
    cluster_key = struct(
        "cohort", when(isnotnull("count"), col("root")).alias("component")
    )
    clustered_df = lookup_join(low_recall_df, large_components_df, "root").select(
        cluster_key.alias("party"), "node", "root", "vector"
    )
    centres_df = clustered_df.groupBy("party").agg(
        min_by("vector", "node").alias("centre")
    )
    cluster_stats_df = materialize(
        lookup_join(clustered_df, centres_df, "party")
        .groupBy("party")
        .agg(
            first("centre").alias("centre"),
            F.max(_angle("vector", "centre")).alias("radius"),
            count("*").alias("size"),
            ceil(count("*") / tile_size).alias("tiles"),
        )
    )

    def build_join_side(alias: str) -> DataFrame:
        return cluster_stats_df.select(
            "party.cohort", struct(*cluster_stats_df.columns).alias(alias)
        )

    # For angles near zero, the angular error scales as the square root of the cosine error.
    max_pair_angle = math.acos(threshold) + math.sqrt(_ROUNDING_MARGIN)
    max_centre_angle = col("own.radius") + col("host.radius") + max_pair_angle
    cluster_pairs_df = materialize(
        join_in_blocks(build_join_side("own"), build_join_side("host"), "cohort")
        .filter(isnull("own.party.component") | (col("own.party") != col("host.party")))
        .filter(_angle("own.centre", "host.centre") <= max_centre_angle)
        .withColumn("to", col("host").dropFields("centre"))
        .select("own.party", "own.size", "own.tiles", "to")
    )
    (shuffle_rows,) = cluster_pairs_df.agg(
        zeroifnull(F.sum(col("size") * col("to.tiles")))
    ).first()

    def build_batch(batch_id: int, n_batches: int) -> DataFrame:
        source_tile = struct("party", pmod(xxhash64("node"), "tiles").alias("tile"))
        target_tile = struct(col("to.party").alias("party"), "tile")
        tile_pair = array(
            least(source_tile, target_tile), greatest(source_tile, target_tile)
        )
        side_flags = (source_tile <= target_tile).alias("is_low"), (
            source_tile >= target_tile
        ).alias("is_high")
        return (
            lookup_join(clustered_df, cluster_pairs_df, "party", "inner")
            .withColumn("tile", explode(sequence(lit(0), col("to.tiles") - 1)))
            .select(tile_pair.alias("meeting"), *side_flags, "node", "root", "vector")
            .filter(pmod(xxhash64("meeting"), lit(n_batches)) == batch_id)
        )

    return build_batch, shuffle_rows


def _run_tile_comparisons(
    tile_pairs_df: DataFrame, threshold: float, chunk_size: int
) -> DataFrame:
    """Compare each pair of tiles exhaustively, emitting one node pair per component merge."""

    def merge_components(tile_pair: pa.Table) -> pa.Table:
        tile_pair = tile_pair.sort_by("node")
        node_ids = tile_pair["node"].to_numpy()
        roots = tile_pair["root"].to_numpy().copy()
        low_rows, high_rows = (
            np.flatnonzero(tile_pair[name].to_numpy()) for name in ("is_low", "is_high")
        )
        unit_vectors = _normalize_vectors(get_column_array(tile_pair, "vector"))
        high_matrix = unit_vectors[high_rows].T
        pair_tables = [_build_pair_table(node_ids[:0], node_ids[:0], np.zeros(0))]
        for rows in np.split(low_rows, range(chunk_size, len(low_rows), chunk_size)):
            cosines = unit_vectors[rows] @ high_matrix
            for i in np.flatnonzero((cosines >= threshold).any(axis=1)):
                row = rows[i]
                new_matches = np.flatnonzero(
                    (cosines[i] >= threshold) & (roots[high_rows] != roots[row])
                )
                if len(new_matches):
                    merged_roots, first_indices = np.unique(
                        roots[high_rows[new_matches]], return_index=True
                    )
                    roots[np.isin(roots, merged_roots)] = roots[row]
                    targets = new_matches[first_indices]
                    pair_tables.append(
                        _build_pair_table(
                            node_ids[row],
                            node_ids[high_rows[targets]],
                            cosines[i, targets],
                        )
                    )
        return pa.concat_tables(pair_tables).combine_chunks()

    return materialize_and_release_shuffle(
        tile_pairs_df.groupBy("meeting").applyInArrow(merge_components, _PAIR_SCHEMA)
    )


def _build_pair_table(
    source_ids: np.ndarray, target_ids: np.ndarray, cosines: np.ndarray
) -> pa.Table:
    ordered_ids = np.minimum(source_ids, target_ids), np.maximum(source_ids, target_ids)
    return pa.table([*ordered_ids, cosines], ["left", "right", "cosine"])


def _project(unit_vectors: np.ndarray, pass_id: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng([seed, pass_id])
    return unit_vectors @ rng.standard_normal((unit_vectors.shape[1], _SIGNATURE_BITS))


def _sign(chunk: pa.Table, passes: range, seed: int) -> pa.Table:
    """Compute a signature per vector and pass from projection signs, most significant bit first."""
    vectors = get_column_array(chunk, "vector")
    signature_tables = []
    bit_values = 1 << np.arange(_SIGNATURE_BITS)[::-1]
    for _, rows in groups(vectors.value_lengths().to_numpy()):
        unit_vectors = _normalize_vectors(vectors.take(rows))
        keys = chunk.drop_columns("vector").take(rows)
        for pass_id in passes:
            signs = _project(unit_vectors, pass_id, seed) > 0
            pass_keys = keys.append_column("pass", [np.full(len(rows), pass_id)])
            signature_tables.append(
                pass_keys.append_column("signature", [signs @ bit_values])
            )
    return pa.concat_tables(signature_tables)


def _compare_windows(
    block: pa.Table, threshold: float, window: int, block_size: int
) -> pa.Table:
    node_ids = block["node"].to_numpy()
    vectors = get_column_array(block, "vector")
    pair_tables = []
    for _, rows in groups(
        get_column_array(block, "cohort").dictionary_encode().indices.to_numpy()
    ):
        unit_vectors = _normalize_vectors(vectors.take(rows))
        cosines = np.zeros((len(rows), len(rows)))
        for start in range(0, len(rows), window):
            query_slice = slice(start, start + window)
            candidate_slice = slice(start, start + 2 * window)
            cosines[query_slice, candidate_slice] = (
                unit_vectors[query_slice] @ unit_vectors[candidate_slice].T
            )
        adjacency = np.tril(np.triu(cosines >= threshold, 1), window)
        previous_match = len(rows) - 1 - adjacency[::-1].argmax(axis=0)
        sources, targets = np.nonzero(
            adjacency & ~adjacency[:, previous_match] & (rows < block_size)[:, None]
        )
        pair_tables.append(
            _build_pair_table(
                node_ids[rows[sources]],
                node_ids[rows[targets]],
                cosines[sources, targets],
            )
        )
    return pa.concat_tables(pair_tables)


def _estimate_miss_probabilities(
    block: pa.Table, threshold: float, window: int, seed: int
) -> pa.Table:
    """Estimate the probability that a match at the threshold falls outside each vector's window.

    A match is inside if it shares a longer signature prefix than the vectors one window away do.
    The further a vector is from a bit's hyperplane, the more likely the match is to share that bit.
    """
    signatures = block["signature"].to_numpy()
    vectors = get_column_array(block, "vector")
    noise_std = max(math.tan(math.acos(threshold)), _ROUNDING_MARGIN)
    bit_indices = np.arange(_SIGNATURE_BITS)
    miss_probs = np.ones(len(block), np.float32)
    for _, rows in groups(
        get_column_array(block, "cohort").dictionary_encode().indices.to_numpy()
    ):
        differing_bits = signatures[rows[window:]] ^ signatures[rows[:-window]]
        common_prefix_bits = _SIGNATURE_BITS - np.searchsorted(
            1 << bit_indices, differing_bits, side="right"
        )
        required_bits = np.zeros(len(rows), np.int64)
        required_bits[window:] = common_prefix_bits + 1
        required_bits[:-window] = np.maximum(
            required_bits[:-window], common_prefix_bits + 1
        )
        projections = _project(
            _normalize_vectors(vectors.take(rows)), block["pass"][0].as_py(), seed
        )
        bit_match_probs = np.interp(
            np.abs(projections) / noise_std, _Z_SCORES, _NORMAL_CDF
        )
        hit_probs = bit_match_probs.prod(
            axis=1, where=bit_indices < required_bits[:, None]
        )
        miss_probs[rows] = np.where(required_bits > _SIGNATURE_BITS, 1, 1 - hit_probs)
    return block.select(["node", "pass"]).append_column("miss", [miss_probs])
