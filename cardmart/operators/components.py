"""Connected components using the large-star/small-star algorithm of Kiveris et al. (SoCC 2014).

Path lengths shrink geometrically with each iteration, the edge count never grows, and no step
collects a node's full adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from cardmart.operators.joins import lookup_join
from cardmart.sources.scratch import materialize


def connected_components(graph_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` of an edge list to its ``root``, the smallest node in its component.

    Nodes that are their own root are omitted.
    """
    edges_df = materialize(
        graph_df.select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("root"),
        )
        .filter(col("node") != col("root"))
        .distinct()
    )
    while not _has_converged(edges_df):
        edges_df = materialize(_small_star(materialize(_large_star(edges_df))))
    return edges_df


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "root")
    return lookup_join(edges_df, min_neighbours_df, "root").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined_df = lookup_join(edges_df, _min_neighbours(edges_df), "node")
    src_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined_df.select(
        src_node.alias("node"), col("lowest").alias("root")
    ).distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints_df = edges_df.unpivot([], ["node", "root"], "end", "member")
    degrees_df = endpoints_df.groupBy("member").agg(
        count("*").alias("links"), bool_or(col("end") == "node").alias("links_down")
    )
    return degrees_df.filter(col("links_down") & (col("links") > 1)).count() == 0
