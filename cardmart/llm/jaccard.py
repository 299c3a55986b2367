"""An exact Jaccard self-join on word shingles, by vertical partitioning (Rong et al., ICDE 2017).

Shingles are globally ordered by hash, and the hash space is split into equal ranges (fragments).
Each document's shingle set therefore has one segment per fragment. The overlap of two documents
is computed separately for each fragment, and the partial overlaps are summed per pair.

Candidate pairs are pruned by filters that introduce no false negatives:

* Identical sets are deduplicated before the join and represented by their smallest id.
* A set whose prefix shingles are mostly unique cannot reach the threshold. This prunes most of a
  corpus at the cost of shuffling about a third of its shingles.
* Two similar sets share one of their rarest shingles, a *probe*, whose position bounds the size of
  the matching set (the prefix and positional filters of Xiao et al., WWW 2008).
* Segments whose parity bitmaps have Hamming distance k differ in at least k shingles.
* When only groups are needed, pairs already known to be connected are skipped. Sets sharing a probe
  are first compared with one leader, so a cluster of near-duplicates takes linear work.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    max_by,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from cardmart.llm.arrays import get_column_array, map_chunks, offsets
from cardmart.llm.shingles import compute_shingle_sets
from cardmart.llm.tables import materialize_and_release_shuffle, filter_by_id
from cardmart.operators.components import connected_components
from cardmart.operators.joins import lookup_join
from cardmart.sources.scratch import materialize


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus prepared for a similarity self-join; see :func:`jaccard_join`.

    ``members`` holds each document's ``n_shingles`` and its ``set_id``, the smallest id with the
    same shingle set. ``segments`` and ``probes`` cover only the candidate sets.
    """

    members: DataFrame
    segments: DataFrame
    probes: DataFrame
    threshold: Fraction
    fragments: int
    tile_size: int

    def pairs(self) -> DataFrame:
        """Return all matching pairs of set ids, ``left`` < ``right``, with their ``similarity``."""
        return self._links_among(
            self._open_pairs(self.probes.withColumn("root", col("set_id")))
        )

    def groups(self) -> DataFrame:
        """Return ``members`` with ``component_id``, the smallest ``doc_id`` in each component."""
        roots = connected_components(
            self._links_among(self._leader_pairs()), "left", "right"
        )
        new_edges = self._links_among(self._open_pairs(_with_root(self.probes, roots)))
        if not new_edges.isEmpty():
            edges = roots.select("node", "root").union(
                new_edges.select("left", "right")
            )
            roots = connected_components(edges, "node", "root")
        component = col("root").alias("component_id")
        return _with_root(self.members, roots).select(*self.members.columns, component)

    def _links_among(self, pairs: DataFrame) -> DataFrame:
        """Sum each pair's per-fragment overlaps and keep the pairs that meet the threshold."""

        def select_segments(side: str) -> DataFrame:
            return self.segments.select(
                col("set_id").alias(side),
                "fragment",
                col("shingles").alias(f"{side}_part"),
            )

        # Both joins read plain shuffles, so Spark can split partitions skewed by a hot set id.
        fragment = explode(sequence(lit(0), lit(self.fragments - 1)))
        partial_overlaps = (
            pairs.withColumn("fragment", fragment)
            .join(select_segments("left"), ["left", "fragment"])
            .join(select_segments("right"), ["right", "fragment"])
            .select(
                "left",
                "right",
                size(array_intersect("left_part", "right_part")).alias("shared"),
                (size("left_part") + size("right_part")).alias("both"),
            )
        )
        overlaps = partial_overlaps.groupBy("left", "right").agg(
            F.sum("shared").alias("shared"),
            (F.sum("both") - F.sum("shared")).alias("union"),
        )
        matches = overlaps.filter(
            _meets_threshold(col("shared"), col("union"), self.threshold)
        )
        similarity = (col("shared") / col("union")).alias("similarity")
        return materialize_and_release_shuffle(
            matches.select("left", "right", similarity)
        )

    def _leader_pairs(self) -> DataFrame:
        """Pair the sets sharing each probe with their leader, the set of highest ``typicality``."""
        leader = F.max(struct("typicality", "set_id", "size", "reach"))
        leaders = materialize(self.probes.groupBy("shingle").agg(leader.alias("a")))
        postings = self.probes.select(
            "shingle", struct("set_id", "size", "reach").alias("b")
        )
        pairs = postings.join(leaders, "shingle")
        return _distinct_pairs(
            pairs.filter(_passes_length_filter() & (col("a.set_id") != col("b.set_id")))
        )

    def _open_pairs(self, probes: DataFrame) -> DataFrame:
        """Return candidate pairs that share a probe, pass the filters and differ in ``root``.

        At least one set in such a pair is outside the probe's largest group. Each probe's postings
        are split into tiles of bounded size, and those outside that group are replicated to every
        tile, as in a salted join.
        """
        parities = self.segments.groupBy("set_id").agg(
            sort_array(collect_list(struct("fragment", "parity")))["parity"].alias(
                "parity"
            )
        )
        postings = materialize(
            probes.join(materialize(_find_shared_probes(probes)), "shingle")
            .filter(
                (col("reach") >= col("min_size")) & (col("size") <= col("max_reach"))
            )
            .join(parities, "set_id")
            .withColumn("outside", col("root") != col("main_root"))
            .select(
                "shingle",
                ceil(col("n_holders") / self.tile_size).alias("tiles"),
                struct("set_id", "root", "outside", "size", "reach", "parity").alias(
                    "holder"
                ),
            )
        )
        all_tiles = explode(sequence(lit(0), col("tiles") - 1)).alias("tile")
        hashed_tile = pmod(xxhash64("holder.set_id"), "tiles").alias("tile")
        replicated = postings.filter("holder.outside").select(
            "shingle", all_tiles, "holder"
        )
        salted = postings.select("shingle", hashed_tile, col("holder").alias("b"))
        pairs = replicated.withColumnRenamed("holder", "a").join(
            salted, ["shingle", "tile"]
        )

        hamming_distance = sum(
            bit_count(col("a.parity")[fragment].bitwiseXOR(col("b.parity")[fragment]))
            for fragment in range(self.fragments)
        )
        size_sum = col("a.size") + col("b.size")
        is_candidate = _passes_length_filter() & _meets_threshold(
            size_sum - hamming_distance, size_sum + hamming_distance, self.threshold
        )
        is_canonical_order = ~col("b.outside") | (col("a.root") < col("b.root"))
        return _distinct_pairs(pairs.filter(is_canonical_order & is_candidate))


def jaccard_join(
    docs: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    fragments: int = 16,
    tile_size: int = 256,
) -> JaccardJoin:
    """Prepare a self-join of documents on the Jaccard similarity of their ``width``-word shingles.

    Words are split on ASCII whitespace, with A-Z lowercased; a text shorter than ``width`` words is
    one shingle. ``threshold`` is inclusive. Null, empty and blank texts never match. Rows that
    share a ``doc_id`` are treated as one document (``n_rows`` counts them), represented by the text
    with the largest hash. Rows with a null id are dropped.
    """
    if not 0 < threshold <= 1 or min(width, fragments, tile_size) < 1:
        raise ValueError(
            "the threshold lies in (0, 1], and the other parameters are positive"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(col("doc_id").cast("bigint"), "text").filter(
        isnotnull("doc_id")
    )

    members = _assign_set_ids(texts, width, ratio)
    candidates = (
        members.filter((col("doc_id") == col("set_id")) & (col("n_shingles") > 0))
        .join(_count_unshared_prefix_shingles(texts, width, ratio), "doc_id", "left")
        .filter(col("n_leading") - zeroifnull("n_private") >= col("must_share"))
    )
    canonical_text = max_by("text", xxhash64("text")).alias("text")
    candidate_texts = (
        filter_by_id(texts, candidates).groupBy("doc_id").agg(canonical_text)
    )
    segments = materialize_and_release_shuffle(
        map_chunks(
            candidate_texts,
            partial(_split_into_segments, width=width, fragments=fragments),
            "set_id bigint, size bigint, fragment int, shingles array<bigint>, parity bigint",
        )
    )
    members = members.select("doc_id", "n_shingles", "n_rows", "set_id")
    return JaccardJoin(
        members, segments, _build_probes(segments, ratio), ratio, fragments, tile_size
    )


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one row per group from :meth:`JaccardJoin.groups`, choosing the smallest ``doc_id``.

    Rows with a null id belong to no group and are all kept.
    """
    is_canonical = col("doc_id") == col("component_id")
    has_duplicate_id = col("n_rows") > 1
    unique_id_docs = filter_by_id(
        docs, groups.filter(~is_canonical | has_duplicate_id), "left_anti"
    )
    duplicate_id_docs = filter_by_id(
        docs, groups.filter(is_canonical & has_duplicate_id)
    )
    rows = duplicate_id_docs.select("doc_id", "text", struct("*").alias("row"))
    canonical_row = max_by("row", struct(xxhash64("text"), to_json("row"))).alias("row")
    return unique_id_docs.unionByName(
        rows.groupBy("doc_id").agg(canonical_row).select("row.*")
    )


def _meets_threshold(
    overlap: Column, union_size: Column, threshold: Fraction
) -> Column:
    return overlap * threshold.denominator >= union_size * threshold.numerator


def _passes_length_filter() -> Column:
    return (col("a.size") <= col("b.reach")) & (col("b.size") <= col("a.reach"))


def _distinct_pairs(pairs: DataFrame) -> DataFrame:
    id_cols = ("a.set_id", "b.set_id")
    return pairs.select(
        least(*id_cols).alias("left"), greatest(*id_cols).alias("right")
    ).distinct()


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = lookup_join(df, roots.withColumnRenamed("node", "set_id"), "set_id")
    return joined.withColumn("root", coalesce("root", "set_id"))


def _assign_set_ids(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return one row per document, with the size and canonical id of its shingle set."""
    profiles = map_chunks(
        texts.withColumn("text_hash", xxhash64("text")),
        partial(_profile_documents, width=width, threshold=threshold),
        "doc_id bigint, text_hash bigint, n_shingles bigint, n_leading bigint,"
        " must_share bigint, fingerprint binary",
    )
    canonical = max_by(struct("n_shingles", "must_share", "fingerprint"), "text_hash")
    documents = materialize(
        profiles.groupBy("doc_id")
        .agg(
            canonical.alias("set"),
            F.sum("n_leading").alias("n_leading"),
            count("*").alias("n"),
        )
        .select("doc_id", "set.*", "n_leading", col("n").alias("n_rows"))
    )
    duplicate_sets = (
        documents.filter(col("n_shingles") > 0)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("set_id"), count("*").alias("n_copies"))
        .filter(col("n_copies") > 1)
    )
    members = lookup_join(documents, duplicate_sets, "fingerprint").drop(
        "fingerprint", "n_copies"
    )
    return materialize(members.withColumn("set_id", coalesce("set_id", "doc_id")))


def _count_unshared_prefix_shingles(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Count each document's prefix shingles that appear in no other row's prefix."""
    prefix_shingles = map_chunks(
        texts,
        partial(_extract_prefix_shingles, width=width, threshold=threshold),
        "shingle bigint, doc_id bigint",
    )
    # Each chunk is already deduplicated, so map-side aggregation would gain nothing.
    shingle_docs = (
        prefix_shingles.repartition("shingle")
        .groupBy("shingle")
        .agg(when(count("*") == 1, F.max("doc_id")).alias("doc_id"))
    )
    return materialize_and_release_shuffle(
        shingle_docs.dropna().groupBy("doc_id").agg(count("*").alias("n_private"))
    )


def _build_probes(segments: DataFrame, threshold: Fraction) -> DataFrame:
    """Select the shingles of each set that could be the rarest one it shares with a similar set.

    The overlap is then limited to the probe and the shingles after it in rarest-first order, which
    bounds the matching set's size by ``reach``. ``typicality`` is high for a set made of frequent
    shingles, such as the original of many near-duplicates.
    """
    postings = segments.select("set_id", "size", explode("shingles").alias("shingle"))
    frequencies = materialize_and_release_shuffle(
        postings.groupBy("shingle").count().filter(col("count") > 1)
    )
    rank_window = Window.partitionBy("set_id").orderBy(desc("count"), "shingle")
    set_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = postings.join(frequencies, "shingle").withColumns(
        {
            "rest": row_number().over(rank_window).cast("bigint"),
            "typicality": (F.sum(log("count")).over(set_window) / col("size")).cast(
                "float"
            ),
        }
    )
    max_size_sum = expr(
        f"rest * {sum(threshold.as_integer_ratio())} div {threshold.numerator}"
    )
    probes = ranked.filter(_meets_threshold(col("rest"), col("size"), threshold))
    max_match_size = (max_size_sum - col("size")).alias("reach")
    return materialize_and_release_shuffle(
        probes.select("shingle", "set_id", "size", max_match_size, "typicality")
    )


def _find_shared_probes(probes: DataFrame) -> DataFrame:
    """Return the probes shared by multiple groups, each with its largest group and size bounds."""
    size_bounds = [
        F.min("min_size").alias("min_size"),
        F.max("max_reach").alias("max_reach"),
    ]
    return (
        probes.withColumnsRenamed({"size": "min_size", "reach": "max_reach"})
        .groupBy("shingle", "root")
        .agg(count("*").alias("n"), *size_bounds)
        .groupBy("shingle")
        .agg(
            count("*").alias("n_groups"),
            F.sum("n").alias("n_holders"),
            max_by("root", "n").alias("main_root"),
            *size_bounds,
        )
        .filter(col("n_groups") > 1)
    )


def _min_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum overlap with any similar set, which is also that set's minimum size."""
    return -(-sizes * threshold.numerator // threshold.denominator)


def _min_prefix_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum number of a set's prefix shingles that occur in any similar set."""
    return -(-_min_overlap(sizes, threshold) // 6)


def _prefix_length(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    return (
        sizes - _min_overlap(sizes, threshold) + _min_prefix_overlap(sizes, threshold)
    )


def _compute_sets_and_sizes(
    chunk: pa.Table, width: int
) -> tuple[list[np.ndarray], np.ndarray]:
    sets = compute_shingle_sets(get_column_array(chunk, "text"), width)
    return sets, np.fromiter(map(len, sets), np.int64, len(sets))


def _profile_documents(chunk: pa.Table, width: int, threshold: Fraction) -> pa.Table:
    sets, sizes = _compute_sets_and_sizes(chunk, width)
    return pa.table(
        {
            "doc_id": chunk["doc_id"],
            "text_hash": chunk["text_hash"],
            "n_shingles": sizes,
            "n_leading": _prefix_length(sizes, threshold),
            # Only the lower of two sets' prefix overlap bounds holds, so assume the smallest match.
            "must_share": _min_prefix_overlap(
                _min_overlap(sizes, threshold), threshold
            ),
            "fingerprint": [
                xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
            ],
        }
    )


def _extract_prefix_shingles(
    chunk: pa.Table, width: int, threshold: Fraction
) -> pa.Table:
    """Return a chunk's distinct prefix shingles, each with its ``doc_id``, or null if shared."""
    sets, sizes = _compute_sets_and_sizes(chunk, width)
    lengths = _prefix_length(sizes, threshold)
    shingles = np.concatenate(
        [hashes[:n] for hashes, n in zip(sets, lengths, strict=True)]
    )
    doc_ids = np.repeat(get_column_array(chunk, "doc_id").to_numpy(), lengths)
    _, first_idx, counts = np.unique(shingles, return_index=True, return_counts=True)
    # Rows in document order compress better.
    order = np.argsort(first_idx)
    first_idx = first_idx[order]
    is_shared = counts[order] > 1
    return pa.table(
        {
            "shingle": shingles[first_idx],
            "doc_id": pa.array(doc_ids[first_idx], mask=is_shared),
        }
    )


def _split_into_segments(chunk: pa.Table, width: int, fragments: int) -> pa.Table:
    """Return one row per set and fragment. Each shingle flips one of its row's 64 parity bits."""
    sets, sizes = _compute_sets_and_sizes(chunk, width)
    shingles = np.concatenate(sets)
    fragment_ids = ((shingles >> 32) + (1 << 31)) * fragments >> 32
    segment_ids = np.repeat(np.arange(len(sets)) * fragments, sizes) + fragment_ids
    parity = np.zeros(len(sets) * fragments, np.int64)
    np.bitwise_xor.at(parity, segment_ids, 1 << (shingles & 63))
    segment_offsets = offsets(np.bincount(segment_ids, minlength=len(parity)))
    return pa.table(
        {
            "set_id": np.repeat(
                get_column_array(chunk, "doc_id").to_numpy(), fragments
            ),
            "size": np.repeat(sizes, fragments),
            "fragment": np.tile(np.arange(fragments, dtype=np.int32), len(sets)),
            "shingles": pa.ListArray.from_arrays(segment_offsets, shingles),
            "parity": parity,
        }
    )
