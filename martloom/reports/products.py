"""Product performance reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    rint,
    try_divide,
    when,
)

from martloom.functions.aggregates import top_label_by_score, total
from martloom.operators.ordered import (
    sum_preceding,
    sum_overall,
    with_window_aggregates,
)


def abc_classes(
    products: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify products with positive revenue by the revenue share of higher-ranked products."""
    # Use whole cents as decimals so that a product exactly on a threshold is classified correctly.
    revenue_cents = rint(col("total_net_revenue") * 100).try_cast("decimal(34,0)")
    ranked = with_window_aggregates(
        products.filter(col("total_net_revenue") > 0).select(
            "product_code", "total_net_revenue"
        ),
        [],
        [desc("total_net_revenue"), "product_code"],
        {
            "better": sum_preceding(lit(1)),
            "ahead": sum_preceding(revenue_cents),
            "whole": sum_overall(revenue_cents),
        },
    )
    preceding_cents = col("ahead")
    total_cents = col("whole")
    abc_class = (
        when(preceding_cents * 100 < total_cents * a_percent, "A")
        .when(preceding_cents * 100 < total_cents * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_code",
        "total_net_revenue",
        (col("better") + 1).alias("sort_no"),
        try_divide((preceding_cents + revenue_cents).cast("double"), total_cents).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )


def supplier_scorecard(products: DataFrame) -> DataFrame:
    """Summarize products, revenue, revenue-weighted margin, stock and top seller per supplier."""
    revenue = col("total_net_revenue")
    margin = col("gross_margin_usd")
    revenue_with_margin = total(when(margin.isNotNull(), revenue))
    return products.groupBy("supplier").agg(
        count("*").alias("products"),
        count_if("is_active").alias("active_products"),
        count_if("any_stock_out").alias("products_out"),
        total(revenue).alias("net_revenue"),
        total(margin).alias("margin_usd"),
        (try_divide(total(margin), revenue_with_margin) * 100).alias("margin_pct"),
        total("total_stock_value_usd").alias("stock_value_usd"),
        top_label_by_score("product_code", revenue, "product_code").alias(
            "top_product"
        ),
    )
