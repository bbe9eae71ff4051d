"""Connected components using the large-star/small-star algorithm of Kiveris et al. (SoCC 2014).

Both steps link a node's neighbours to the minimum neighbour, using only a min aggregate and a join.
Adjacency lists are never collected, and a chain of n nodes converges in about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from martloom.operators.joins import lookup_join
from martloom.storage.scratch import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Given an edge list, return each `node` with the minimum node in its component as `root`.

    Root nodes have no row of their own.
    """
    src_col, dst_col = pairs_df.columns
    edges_df = pairs_df.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges_df = materialize(edges_df.distinct())
    while not _has_converged(edges_df):
        edges_df = materialize(_small_star(materialize(_large_star(edges_df))))
    return edges_df


def _with_min_neighbour(edges_df: DataFrame, endpoint_col: str) -> DataFrame:
    """Add the minimum neighbour below `endpoint_col` to each edge. Edges point from high to low."""
    min_neighbours_df = edges_df.groupBy(col("node").alias(endpoint_col)).agg(
        F.min("root").alias("lowest")
    )
    return lookup_join(
        edges_df, min_neighbours_df, [endpoint_col], spread_by=["node", "root"]
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    return _with_min_neighbour(edges_df, "root").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    relinked_df = _with_min_neighbour(edges_df, "node").select(
        source_node.alias("node"), col("lowest").alias("root")
    )
    return relinked_df.distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints_df = edges_df.unpivot([], ["node", "root"], "end", "id")
    degrees_df = endpoints_df.groupBy("id").agg(
        count("*").alias("edges"), bool_or(col("end") == "node").alias("points_down")
    )
    return degrees_df.filter(col("points_down") & (col("edges") > 1)).isEmpty()
