"""Resolve single-product lookups in bulk."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martloom.feeds import CATALOG, SOURCE_ORDER_COLUMN
from martloom.operators.first_rows import keep_first
from martloom.operators.joins import lookup_join


def resolve_lookups(lookups: DataFrame, raw_catalog: DataFrame) -> DataFrame:
    """Join each lookup to the first record with that exact product code, as the service would."""
    products = keep_first(raw_catalog, ["product_code"], [SOURCE_ORDER_COLUMN]).select(
        col("product_code").alias("asked_code"), *CATALOG.columns
    )
    requests = lookups.select("lookup_id", "asked_code").distinct()
    joined = lookup_join(
        requests, products, ["asked_code"], spread_by=["lookup_id"], census=lookups
    )
    found = col("product_code").isNotNull()
    return joined.select(
        "lookup_id", "asked_code", found.alias("found"), *CATALOG.columns
    )
