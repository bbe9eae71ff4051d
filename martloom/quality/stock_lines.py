"""Audit of inventory lines whose values or flags are misleading after cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lower, when

from martloom.feeds import SOURCE_ORDER_COLUMN
from martloom.functions.numbers import lenient_number
from martloom.model.inventory import LOCATION_KEY, clean_inventory
from martloom.operators.joins import lookup_join


def stock_line_issues(raw_inventory: DataFrame) -> DataFrame:
    """Return one row for each issue found in each raw inventory line."""
    raw_columns = {
        "sent_stock": col("stock_on_hand"),
        "sent_flag": lower("below_reorder"),
    }
    lines = clean_inventory(raw_inventory.withColumns(raw_columns))
    first_lines = lines.groupBy(*LOCATION_KEY).agg(
        F.min(SOURCE_ORDER_COLUMN).alias("first_line")
    )

    on_hand = col("stock_on_hand")
    reserved = col("reserved_stock")
    checks = {
        "unknown_stock": lenient_number(col("sent_stock")).isNull(),
        "negative_stock": on_hand < 0,
        "over_reserved": (reserved > 0) & (reserved > on_hand),
        "value_without_stock": col("stock_out") & (col("stock_value_usd") > 0),
        "stale_flag": col("sent_flag") == (~col("below_reorder")).cast("string"),
        "repeated_location": col("first_line") < col(SOURCE_ORDER_COLUMN),
    }
    issue = explode(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return (
        lookup_join(lines, first_lines, LOCATION_KEY, spread_by=[SOURCE_ORDER_COLUMN])
        .select(SOURCE_ORDER_COLUMN, issue.alias("issue"), *LOCATION_KEY)
        .filter(col("issue").isNotNull())
    )
