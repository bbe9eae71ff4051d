"""Clean the warehouse inventory feed without dropping rows or shuffling."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit

from martloom.feeds import INVENTORY
from martloom.functions.dates import parse_timestamp
from martloom.functions.numbers import lenient_number
from martloom.functions.text import canonical_code

LOCATION_KEY = ("product_code", "warehouse")
CLEAN_INVENTORY_COLUMNS = (*INVENTORY.columns, "available_stock", "stock_out")


def clean_inventory(raw_df: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Parse inventory rows and derive available stock and stock flags. Supports streaming input."""
    inventory = fill_missing_stock(parse_inventory(raw_df, date_formats))
    return add_stock_flags(add_available_stock(inventory))


def parse_inventory(raw_df: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Normalize the product code and parse the last counted date and numeric columns."""
    return INVENTORY.conform(raw_df).withColumns(_typed_columns(*date_formats))


@cache
def _typed_columns(*date_formats: str) -> dict[str, Column]:
    return {
        "product_code": canonical_code(col("product_code")),
        "last_counted_date": parse_timestamp(col("last_counted_date"), date_formats),
        **{name: lenient_number(col(name)) for name in INVENTORY.quantities},
    }


def fill_missing_stock(inventory: DataFrame) -> DataFrame:
    """Fill null on-hand and reserved stock with zero. Other columns keep their nulls."""
    return inventory.withColumns(
        {name: coalesce(name, lit(0.0)) for name in ("stock_on_hand", "reserved_stock")}
    )


def add_available_stock(inventory: DataFrame) -> DataFrame:
    """Add `available_stock`: on-hand minus reserved stock, floored at zero."""
    unreserved = col("stock_on_hand") - col("reserved_stock")
    return inventory.withColumn("available_stock", greatest(unreserved, lit(0.0)))


def add_stock_flags(inventory: DataFrame) -> DataFrame:
    """Add `stock_out` and recompute `below_reorder`, since the source flag is often stale."""
    on_hand = col("stock_on_hand")
    return inventory.withColumns(
        {
            "below_reorder": coalesce(on_hand < col("reorder_point"), lit(False)),
            "stock_out": on_hand == 0,
        }
    )
