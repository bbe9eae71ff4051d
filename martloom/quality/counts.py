"""Row counts and join coverage metrics for the cleaning and merge steps."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from martloom.functions.aggregates import total, sum_counts
from martloom.functions.text import canonical_code
from martloom.model.sales import is_return
from martloom.operators.stacking import union_with_label

_CLEANING_DESCRIPTIONS = {
    "catalog": "codes made canonical; cost, launch date and flag typed; first record per code kept",
    "sales": (
        "codes made canonical; numbers and dates typed; returns dropped; first line per id kept; "
        "missing regions labelled; missing revenues worked out; calendar labels added"
    ),
    "inventory": (
        "codes made canonical; numbers and dates typed; missing stock set to 0; "
        "available stock and flags derived"
    ),
}


def cleaning_audit(raw_feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count each feed's rows before and after cleaning, dropped rows by reason, and changed codes.

    Output rows are counted as distinct keys, so each feed is scanned once without being cleaned.
    """
    code = col("product_code")

    def audit_feed(
        feed: str, is_return_row: Column, dedup_key: Column | None
    ) -> DataFrame:
        rows_before = count("*")
        return_count = count_if(is_return_row)
        rows_after = rows_before
        if dedup_key is not None:
            # Wrap the key in a struct so that null counts as a distinct value.
            rows_after = count_distinct(when(~is_return_row, struct(dedup_key)))
        return raw_feeds[feed].agg(
            rows_before.alias("rows_before"),
            rows_after.alias("rows_after"),
            return_count.alias("returns_dropped"),
            (rows_before - return_count - rows_after).alias("duplicates_dropped"),
            count_if(canonical_code(code) != code).alias("codes_changed"),
            lit(_CLEANING_DESCRIPTIONS[feed]).alias("notes"),
        )

    audits = {
        "catalog": audit_feed("catalog", lit(False), canonical_code(code)),
        "sales": audit_feed("sales", is_return(), col("transaction_id")),
        "inventory": audit_feed("inventory", lit(False), None),
    }
    return union_with_label("source", audits)


def code_presence(
    catalog: DataFrame, sales: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Aggregate each cleaned feed's row count, net revenue and stock value by canonical code."""
    feeds = {
        "catalog": catalog.select("product_code"),
        "sales": sales.select("product_code", "net_revenue"),
        "inventory": inventory.select("product_code", "stock_value_usd"),
    }
    return (
        union_with_label("source", feeds)
        .groupBy("product_code")
        .agg(
            *(count_if(col("source") == feed).alias(f"{feed}_rows") for feed in feeds),
            total("net_revenue").alias("net_revenue"),
            total("stock_value_usd").alias("stock_value_usd"),
        )
    )


def join_coverage(
    catalog: DataFrame, sales: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Summarize join coverage of the three cleaned feeds in one row. Null codes never match."""
    in_catalog = col("catalog_rows") > 0
    can_match = in_catalog & col("product_code").isNotNull()
    has_sales = can_match & (col("sales_rows") > 0)
    return code_presence(catalog, sales, inventory).agg(
        count_if(in_catalog).alias("products"),
        count_if(has_sales).alias("with_sales"),
        count_if(in_catalog & ~has_sales).alias("catalog_only"),
        count_if(can_match & (col("inventory_rows") > 0)).alias("with_inventory"),
        sum_counts("sales_rows").alias("transactions"),
        sum_counts(when(~can_match, col("sales_rows"))).alias("unmatched_transactions"),
    )


def compute_run_metrics(raw_sales: DataFrame, products: DataFrame) -> dict[str, int]:
    """Count dropped returns and products with sales, without sales and with inventory."""
    return_count = raw_sales.agg(count_if(is_return())).scalar()
    coverage = products.agg(
        count_if("has_sales").alias("with_sales"),
        count_if(~col("has_sales")).alias("catalog_only"),
        count_if("has_inventory").alias("with_inventory"),
    )
    return coverage.select(return_count.alias("returns_dropped"), "*").first().asDict()
