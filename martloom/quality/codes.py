"""Audits of product codes, the join key shared by the feeds."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, lit, replace

from martloom.functions.text import canonical_code
from martloom.operators.joins import lookup_join
from martloom.operators.stacking import union_with_label
from martloom.quality.counts import code_presence
from martloom.storage.scratch import materialize


def orphan_codes(
    catalog: DataFrame, sales: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Find sales and inventory codes not in the catalog, and suggest matches ignoring hyphens."""
    unhyphenated_code = replace("product_code", lit("-")).alias("bare_code")
    suggestions = (
        catalog.groupBy(unhyphenated_code)
        .agg(F.min("product_code").alias("suggested_code"))
        .filter(col("bare_code") != "")
    )
    return (
        code_presence(catalog, sales, inventory)
        .filter(col("product_code").isNotNull() & (col("catalog_rows") == 0))
        .select("*", unhyphenated_code)
        .join(suggestions, "bare_code", "left")
        .drop("bare_code", "catalog_rows")
    )


def code_crosswalk(raw_feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Map each raw product code variant in each feed to its canonical code."""
    codes = {
        feed: df.select("product_code").toDF("raw_code")
        for feed, df in raw_feeds.items()
    }
    variants = materialize(
        union_with_label("source", codes)
        .filter(col("raw_code").isNotNull())
        .groupBy("source", "raw_code")
        .agg(
            canonical_code(col("raw_code")).alias("product_code"),
            count("*").alias("row_count"),
        )
    )
    code_stats = variants.groupBy("product_code").agg(
        bool_or(col("source") == "catalog").alias("is_listed"),
        count_distinct("raw_code").alias("spellings"),
    )
    return lookup_join(variants, code_stats, ["product_code"], spread_by=["raw_code"])
