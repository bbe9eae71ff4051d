"""Fuzzy matching to detect duplicate products listed under different catalog codes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    left,
    length,
    lit,
    lower,
    nullif,
    sequence,
    struct,
    substr,
    xxhash64,
)

from martloom.functions.aggregates import total
from martloom.functions.text import normalize_whitespace
from martloom.operators.components import connected_components
from martloom.operators.joins import lookup_join
from martloom.storage.scratch import materialize

# Number of characters of a product name processed per chunk.
_CHUNK_SIZE = 256


def duplicate_clusters(products: DataFrame) -> DataFrame:
    """Assign each product with a non-null code to a cluster, and sum revenue per cluster.

    Two products from the same supplier are linked if their names are within edit distance 1 after
    normalizing case and whitespace. Each cluster is a connected component, identified by its
    lowest product code.
    """
    normalized_name = nullif(normalize_whitespace(lower("product_name")), lit(""))
    products = materialize(
        products.filter(col("product_code").isNotNull()).select(
            "product_code",
            "supplier",
            normalized_name.alias("name"),
            "total_net_revenue",
        )
    )
    # Deduplicate first, so products with the same supplier and name share a single node.
    names = (
        products.dropna(subset=["supplier", "name"])
        .groupBy("supplier", "name")
        .agg(F.min("product_code").alias("node"))
    )
    clustered_names = names.join(
        connected_components(_build_one_edit_edges(names)), "node", "left"
    )
    members = lookup_join(
        products,
        materialize(clustered_names),
        ["supplier", "name"],
        spread_by=["product_code"],
    ).select(
        "product_code",
        coalesce("root", "node", "product_code").alias("cluster_code"),
        "total_net_revenue",
    )
    members = materialize(members)
    clusters = members.groupBy("cluster_code").agg(
        count("*").alias("cluster_size"),
        total("total_net_revenue").alias("cluster_revenue"),
    )
    return lookup_join(
        members.drop("total_net_revenue"),
        clusters,
        ["cluster_code"],
        spread_by=["product_code"],
    )


def _build_one_edit_edges(names: DataFrame) -> DataFrame:
    """Build edges connecting names at edit distance 1, without pairwise comparisons.

    A pattern is a name with a wildcard that either replaces a character or is inserted between
    two. Two names are one edit apart if and only if they share a pattern, so each name is linked
    to the lowest node for each of its patterns. Patterns are shuffled as 128-bit hashes, so their
    size is independent of name length.
    """
    name, gap, start, chunk, offset = map(
        col, ("name", "gap", "start", "stretch", "at")
    )
    # Hash the text around a chunk once for all its wildcard positions, to keep long names cheap.
    context = (
        col("supplier"),
        left(name, start),
        substr(name, start + _CHUNK_SIZE + gap + 1),
    )
    pattern_parts = (
        col("around"),
        left(chunk, offset),
        substr(chunk, offset + gap + 1),
    )
    max_offset = least(length(chunk) - gap, lit(_CHUNK_SIZE - 1))
    patterns = (
        names.withColumn("gap", explode(lit([0, 1])))
        .withColumn(
            "start", explode(sequence(lit(0), length(name) - gap, lit(_CHUNK_SIZE)))
        )
        .select(
            "node",
            gap,
            substr(name, start + 1, _CHUNK_SIZE + gap).alias("stretch"),
            _wide_hash(context).alias("around"),
        )
        .withColumn("at", explode(sequence(lit(0), max_offset)))
        .select("node", _wide_hash(pattern_parts).alias("pattern"))
    )
    # Names are distinct, so the number of names per window partition is bounded by alphabet size.
    min_node = F.min("node").over(Window.partitionBy("pattern.high", "pattern.low"))
    return patterns.select("node", min_node.alias("first_node"))


def _wide_hash(cols: Sequence[Column]) -> Column:
    return struct(xxhash64(*cols).alias("high"), xxhash64(lit(1), *cols).alias("low"))
