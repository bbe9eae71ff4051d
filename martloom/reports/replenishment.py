"""Replenishment reports: suggested orders, stock transfers and reorder points."""

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    desc,
    last,
    lead,
    lit,
    rint,
    sqrt,
    var_pop,
    when,
)

from martloom.feeds import SOURCE_ORDER_COLUMN
from martloom.functions.aggregates import MICROS_PER_UNIT, total
from martloom.model.inventory import LOCATION_KEY
from martloom.model.sales import filter_dated_product_sales
from martloom.operators.first_rows import keep_first


def reorder_list(inventory: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one order with cost and weight per active product and warehouse below reorder point."""
    low_stock = keep_first(
        inventory.filter("below_reorder"), LOCATION_KEY, [SOURCE_ORDER_COLUMN]
    )
    active_products = catalog.filter("is_active").select(
        "product_code", "supplier", "unit_cost"
    )
    quantity = col("reorder_qty")
    return low_stock.join(active_products, "product_code").select(
        *LOCATION_KEY,
        "supplier",
        (col("reorder_point") - col("stock_on_hand")).alias("shortfall"),
        quantity,
        (quantity * col("unit_cost")).alias("order_cost"),
        (quantity * col("unit_weight_kg")).alias("order_weight_kg"),
    )


def stock_transfers(inventory: DataFrame) -> DataFrame:
    """Allocate surplus stock to warehouses below their reorder point, largest balances first.

    Running totals of each product's surpluses and shortages are computed separately and sorted
    together. Each interval between consecutive totals maps to one source and one destination
    warehouse and becomes one transfer. Sorting avoids joining every source to every destination.
    """
    has_location_key = col("product_code").isNotNull() & col("warehouse").isNotNull()
    stock_lines = keep_first(
        inventory.filter(has_location_key & (col("reorder_point") >= 0)),
        LOCATION_KEY,
        [SOURCE_ORDER_COLUMN],
    )
    balance = rint((col("available_stock") - col("reorder_point")) * MICROS_PER_UNIT)
    is_surplus = col("gives")
    interval_end = col("end")

    product_window = Window.partitionBy("product_code")
    allocation_window = product_window.orderBy(desc("amount"), "warehouse")
    running_surplus, running_shortage = (
        F.sum(when(condition, col("amount"))).over(allocation_window)
        for condition in (is_surplus, ~is_surplus)
    )
    interval_window = product_window.orderBy(interval_end.desc())
    source_warehouse, destination_warehouse = (
        last(when(condition, col("warehouse")), ignorenulls=True).over(interval_window)
        for condition in (is_surplus, ~is_surplus)
    )
    return (
        stock_lines.select(
            *LOCATION_KEY, (balance > 0).alias("gives"), F.abs(balance).alias("amount")
        )
        .filter(col("amount") > 0)
        .withColumn(
            "end", when(is_surplus, running_surplus).otherwise(running_shortage)
        )
        .select(
            "product_code",
            source_warehouse.alias("from_warehouse"),
            destination_warehouse.alias("to_warehouse"),
            (
                (interval_end - lead(interval_end, default=0.0).over(interval_window))
                / MICROS_PER_UNIT
            ).alias("units"),
        )
        .filter(col("units") > 0)
        .dropna()
    )


def reorder_point_review(
    sales: DataFrame,
    inventory: DataFrame,
    as_of: date,
    lead_days: int = 14,
    safety_factor: float = 1.645,
) -> DataFrame:
    """Compare each product's reorder points with its lead-time demand plus safety stock.

    Demand is measured from the product's first sale day through `as_of`. Days without sales count
    as 0 but are not materialized as rows. The default safety factor gives a 95% service level for
    normally distributed demand.
    """
    day_count = col("day_count")
    selling_mean = col("selling_mean")
    selling_day_ratio = col("selling_days") / day_count
    variance = selling_day_ratio * (
        col("selling_variance") + (1 - selling_day_ratio) * selling_mean * selling_mean
    )
    demand = (
        filter_dated_product_sales(sales)
        .filter(col("sale_day") <= as_of)
        .groupBy("product_code", "sale_day")
        .agg(total("units_sold").alias("units"))
        .groupBy("product_code")
        .agg(
            (datediff(lit(as_of), F.min("sale_day")) + 1)
            .cast("long")
            .alias("day_count"),
            count("*").alias("selling_days"),
            avg("units").alias("selling_mean"),
            var_pop("units").alias("selling_variance"),
        )
        .select(
            "product_code",
            day_count,
            (selling_day_ratio * selling_mean).alias("mean_units"),
            sqrt(variance).alias("stddev_units"),
        )
    )
    safety_stock = col("stddev_units") * (safety_factor * math.sqrt(lead_days))
    current_points = (
        inventory.groupBy(*LOCATION_KEY)
        .agg(F.max("reorder_point").alias("reorder_point"))
        .groupBy("product_code")
        .agg(F.sum("reorder_point").alias("current_point"))
    )
    suggested_point = col("mean_units") * lead_days + safety_stock
    return demand.withColumn("suggested_point", suggested_point).join(
        current_points, "product_code"
    )
