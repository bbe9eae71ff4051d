"""Aggregate cleaned sales and inventory to one row per product.

Sales are first reduced to subtotals (mergeable partial aggregates). These provide each product's
top region without a second pass, and let a streaming job merge new sales into stored subtotals.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, try_divide

from martloom.feeds import SALES, SOURCE_ORDER_COLUMN
from martloom.functions.aggregates import (
    count_distinct_labels,
    concat_distinct_labels,
    split_fixed_point,
    exact_total,
    combine_fixed_point,
    top_label_by_score,
)
from martloom.functions.numbers import round_scaled

# The two subtotal columns that hold the `split_fixed_point` parts of each quantity.
_QUANTITY_PART_COLUMNS = {
    name: (f"{name}_wholes", f"{name}_millionths") for name in SALES.quantities
}

# The aggregate function used to merge each subtotal column.
_SUBTOTAL_AGGREGATORS = {
    **dict.fromkeys(
        ("lines", "transactions", "priced_lines", "discounted_lines"), F.sum
    ),
    **{part: F.sum for parts in _QUANTITY_PART_COLUMNS.values() for part in parts},
    "first_seen": F.min,
    "first_sale_date": F.min,
    "last_sale_date": F.max,
}


def sales_subtotals(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute sales counts, sums and min/max values by `keys`, excluding null product codes."""
    return (
        sales.filter(col("product_code").isNotNull()).groupBy(*keys).agg(*_subtotals())
    )


def combine_subtotals(subtotals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge subtotals from disjoint sets of sales, grouping by `keys`."""
    return subtotals.groupBy(*keys).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in _SUBTOTAL_AGGREGATORS.items())
    )


def summarize_subtotals(subtotals: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Build the `sales_by_product` output from one subtotal row per product and region."""
    return subtotals.groupBy(*within, "product_code").agg(
        *_sales_aggregates(),
        concat_distinct_labels("region").alias("regions_sold_in"),
        top_label_by_score("region", col("lines"), "first_seen").alias("top_region"),
    )


def sales_by_product(sales: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute totals, unweighted averages, first and last sale dates and regions per product.

    The top region has the most sales rows, regardless of revenue. Ties go to the first one seen.
    """
    return summarize_subtotals(
        sales_subtotals(sales, [*within, "product_code", "region"]), within
    )


def sales_metrics_by_product(sales: DataFrame) -> DataFrame:
    """Compute `sales_by_product` without the two region columns, which saves a shuffle."""
    return (
        sales_subtotals(sales, ["product_code"])
        .groupBy("product_code")
        .agg(*_sales_aggregates())
    )


def inventory_by_product(inventory: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Aggregate each product's stock across warehouses, including rows with no warehouse."""
    valid_df = inventory.filter(col("product_code").isNotNull())
    return valid_df.groupBy(*within, "product_code").agg(*_stock_aggregates())


@cache
def _subtotals() -> tuple[Column, ...]:
    return (
        count("*").alias("lines"),
        count("transaction_id").alias("transactions"),
        count("unit_price").alias("priced_lines"),
        count("discount_pct").alias("discounted_lines"),
        *(
            F.sum(value).alias(part)
            for name, parts in _QUANTITY_PART_COLUMNS.items()
            for value, part in zip(split_fixed_point(name), parts)
        ),
        F.min(SOURCE_ORDER_COLUMN).alias("first_seen"),
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
    )


@cache
def _sales_aggregates() -> tuple[Column, ...]:
    sums = {
        name: combine_fixed_point(*map(F.sum, parts))
        for name, parts in _QUANTITY_PART_COLUMNS.items()
    }
    mean_price = try_divide(sums["unit_price"], F.sum("priced_lines"))
    mean_discount = try_divide(sums["discount_pct"], F.sum("discounted_lines"))
    return (
        F.sum("transactions").alias("total_transactions"),
        sums["units_sold"].alias("total_units_sold"),
        round_scaled(sums["gross_revenue"]).alias("total_gross_revenue"),
        round_scaled(sums["net_revenue"]).alias("total_net_revenue"),
        round_scaled(mean_price).alias("avg_unit_price"),
        round_scaled(mean_discount, 4).alias("avg_discount_pct"),
        F.min("first_sale_date").alias("first_sale_date"),
        F.max("last_sale_date").alias("last_sale_date"),
    )


@cache
def _stock_aggregates() -> tuple[Column, ...]:
    return (
        exact_total("stock_on_hand").alias("total_stock_on_hand"),
        exact_total("reserved_stock").alias("total_reserved_stock"),
        exact_total("available_stock").alias("total_available_stock"),
        round_scaled(exact_total("stock_value_usd")).alias("total_stock_value_usd"),
        count_distinct_labels("warehouse").alias("warehouse_count"),
        concat_distinct_labels("warehouse").alias("warehouses"),
        bool_or("below_reorder").alias("any_below_reorder"),
        bool_or("stock_out").alias("any_stock_out"),
    )
