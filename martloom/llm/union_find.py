"""Union-find over an edge table, using DataFrame operations only.

Each iteration attaches every root to its smallest adjacent root, compresses paths, and rewrites the
remaining edges in terms of roots. Edges within a component are dropped, so later iterations are
small. Only min aggregations and joins are used, so no task has to hold an entire component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from martloom.llm.staging import join_stored, store, stored_result


@stored_result
def union_find(links: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    `links` holds edges as pairs of longs. Root nodes have no row of their own in the result.
    """
    links = store(_canonicalize_edges(links))
    forest = links.limit(0)
    while links.count():
        parent_edges = links.groupBy("node").agg(F.min("root").alias("root"))
        forest = _compress_paths(store(forest.union(parent_edges)))
        links = store(
            _canonicalize_edges(
                _replace_with_parent(
                    _replace_with_parent(links, forest, "node"), forest, "root"
                )
            )
        )
    return forest


def _canonicalize_edges(links: DataFrame) -> DataFrame:
    src, dst = map(col, links.columns[:2])
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("root")
    return links.filter(src != dst).select(*endpoints).distinct()


def _replace_with_parent(
    edges: DataFrame, forest: DataFrame, endpoint_col: str
) -> DataFrame:
    """Replace one endpoint of each edge with its parent, if any, and flag changed rows as `moved`."""
    joined = join_stored(
        edges,
        forest.toDF(endpoint_col, "parent"),
        [endpoint_col],
        ["node", "root"],
        "left",
    )
    updated = joined.withColumn(endpoint_col, coalesce("parent", endpoint_col))
    return updated.select("node", "root", col("parent").isNotNull().alias("moved"))


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Apply pointer jumping until every node points directly to its root."""
    while (
        (updated := _replace_with_parent(forest, forest, "root"))
        .filter("moved")
        .count()
    ):
        forest = store(updated.drop("moved"))
    return forest
