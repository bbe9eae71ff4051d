"""Parse and deduplicate the product catalog."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from martloom.feeds import CATALOG, SOURCE_ORDER_COLUMN, require_columns
from martloom.functions.dates import parse_timestamp
from martloom.functions.numbers import strict_number
from martloom.functions.text import canonical_code, truthy_flag
from martloom.operators.first_rows import keep_first

# Product attributes joined onto each sale.
SALE_ATTRIBUTES = (
    "product_name",
    "category",
    "subcategory",
    "supplier",
    "unit_cost",
    "is_active",
)


def parse_catalog(raw_df: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Normalize the product code and parse the unit cost, launch date and active flag."""
    return CATALOG.conform(raw_df).withColumns(_typed_columns(*date_formats))


@cache
def _typed_columns(*date_formats: str) -> dict[str, Column]:
    return {
        "product_code": canonical_code(col("product_code")),
        "unit_cost": strict_number(col("unit_cost")),
        "launch_date": parse_timestamp(col("launch_date"), date_formats),
        "is_active": truthy_flag(col("is_active")),
    }


def clean_catalog(
    raw_df: DataFrame, within: Sequence[str] = (), date_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse the catalog and keep the first row per normalized code. Extra columns pass through."""
    require_columns(raw_df, [SOURCE_ORDER_COLUMN], CATALOG.name)
    return keep_first(
        parse_catalog(raw_df, date_formats),
        [*within, "product_code"],
        [SOURCE_ORDER_COLUMN],
    )


def select_sale_attributes(catalog: DataFrame) -> DataFrame:
    """Select the product code and the attributes used to enrich sales."""
    return catalog.select("product_code", *SALE_ATTRIBUTES)
