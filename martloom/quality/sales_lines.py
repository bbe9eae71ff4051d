"""Audits of sales lines that cleaning either drops or retains without validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from martloom.feeds import SALES, SOURCE_ORDER_COLUMN
from martloom.functions.aggregates import total
from martloom.functions.text import normalize_currency_code
from martloom.model.merge import flag_listed
from martloom.model.sales import (
    drop_returns,
    implied_gross,
    implied_net,
    is_return,
    parse_sales,
)
from martloom.operators.joins import lookup_join
from martloom.operators.order_statistics import exact_medians
from martloom.operators.stacking import union_by_name
from martloom.storage.scratch import materialize


def rejected_lines(raw_sales: DataFrame) -> DataFrame:
    """Return each raw line that cleaning drops, with its `reason` and any line retained instead.

    A duplicate is a harmless `repeat` if it equals the retained line, and a `conflict` otherwise.
    Duplicate transaction IDs are identified first, so only their lines are compared.
    """
    candidates = materialize(
        _join_kept_source_order(drop_returns(raw_sales), raw_sales, "inner")
    )
    is_retained = col(SOURCE_ORDER_COLUMN) == col("kept_src_order")
    record = struct(*SALES.columns)
    retained = candidates.filter(is_retained).select(
        "kept_src_order", record.alias("kept_text")
    )
    duplicates = lookup_join(
        candidates.filter(~is_retained),
        retained,
        ["kept_src_order"],
        spread_by=[SOURCE_ORDER_COLUMN],
    )
    reason = when(record == col("kept_text"), "repeat").otherwise("conflict")
    return union_by_name(
        [
            raw_sales.filter(is_return()).withColumn("reason", lit("return")),
            duplicates.withColumn("reason", reason).drop("kept_text"),
        ]
    )


def revenue_reconciliation(raw_sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Break down monthly source revenue into returns, duplicates, unmatched codes and products.

    Each line is summed in exactly one bucket, so an extreme value cannot distort other totals.
    """
    lines = parse_sales(raw_sales.withColumn("is_return", is_return()))
    is_duplicate = col(SOURCE_ORDER_COLUMN) != col("kept_src_order")
    drop_reason = when(col("is_return"), "return").when(is_duplicate, "duplicate")
    subtotals = (
        _join_kept_source_order(lines, raw_sales, "left")
        .groupBy("sale_year_month", "product_code", drop_reason.alias("dropped_as"))
        .agg(count("*").alias("row_count"), total("net_revenue").alias("net_revenue"))
    )
    match_status = (
        when(col("product_code").isNull(), "no_code")
        .when(col("is_listed"), "product")
        .otherwise("unlisted")
    )
    return (
        flag_listed(subtotals, catalog)
        .groupBy(
            "sale_year_month", coalesce("dropped_as", match_status).alias("bucket")
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            total("net_revenue").alias("net_revenue"),
        )
    )


def _join_kept_source_order(
    lines: DataFrame, raw_sales: DataFrame, how: str
) -> DataFrame:
    """Join `kept_src_order` to lines whose transaction ID is duplicated in the raw sales."""
    duplicate_ids = (
        drop_returns(raw_sales)
        .groupBy("transaction_id")
        .agg(
            F.min(SOURCE_ORDER_COLUMN).alias("kept_src_order"),
            count("*").alias("lines"),
        )
        .filter(col("lines") > 1)
        .drop("lines")
    )
    return lookup_join(
        lines,
        materialize(duplicate_ids),
        ["transaction_id"],
        spread_by=[SOURCE_ORDER_COLUMN],
        how=how,
        match_nulls=True,
        census=raw_sales.select("transaction_id"),
    )


def revenue_mismatches(sales: DataFrame, tolerance: float = 0.015) -> DataFrame:
    """Find cleaned sales whose reported revenue is inconsistent with units, price and discount."""
    gross_mismatch, net_mismatch = (
        (
            F.abs(col(f"{kind}_revenue") - col(f"expected_{kind}")) > tolerance
        ).eqNullSafe(True)
        for kind in ("gross", "net")
    )
    # Predicate pushdown would move a filter below the parsing and parse each line several times.
    # A generator that emits no rows for valid sales has the same effect but is not pushed down.
    flags = when(
        gross_mismatch | net_mismatch, array(struct(gross_mismatch, net_mismatch))
    )
    return sales.select(
        "transaction_id",
        "product_code",
        "gross_revenue",
        implied_gross().alias("expected_gross"),
        "net_revenue",
        implied_net(col("discount_pct")).alias("expected_net"),
    ).select("*", inline(flags).alias("gross_wrong", "net_wrong"))


def price_outliers(
    sales: DataFrame, factor: float = 3.0, min_sales: int = 5
) -> DataFrame:
    """Find sales priced more than `factor` times above or below their product's exact median."""
    priced_sales = materialize(
        sales.filter(col("product_code").isNotNull() & (col("unit_price") > 0)).select(
            "transaction_id", "product_code", "unit_price"
        )
    )
    medians = (
        exact_medians(priced_sales, ["product_code"], "unit_price")
        .filter(col("value_count") >= min_sales)
        .select(
            "product_code",
            col("median").alias("median_price"),
            col("value_count").alias("priced_sales"),
        )
    )
    return (
        lookup_join(
            priced_sales,
            medians,
            ["product_code"],
            spread_by=["transaction_id"],
            how="inner",
        )
        .withColumn("price_ratio", col("unit_price") / col("median_price"))
        .filter(~col("price_ratio").between(1 / factor, factor))
    )


def currency_exposure(sales: DataFrame, reporting_currency: str = "USD") -> DataFrame:
    """Aggregate monthly revenue by currency. The model sums all currencies without conversion."""
    currency = normalize_currency_code(col("currency"))
    return (
        sales.groupBy("sale_year_month", currency.alias("currency"))
        .agg(count("*").alias("sales_count"), total("net_revenue").alias("net_revenue"))
        .withColumn("is_foreign", col("currency") != reporting_currency)
    )
