"""Inventory reports: warehouse summary, days of cover and dead stock."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    try_divide,
)

from martloom.functions.aggregates import total
from martloom.model.sales import filter_dated_product_sales


def warehouse_summary(
    inventory: DataFrame, as_of: date, recount_days: int = 60
) -> DataFrame:
    """Summarize products, stock, value, weight, shortages and overdue recounts per warehouse."""
    last_counted = col("last_counted_date").cast("date")
    is_overdue = last_counted.isNull() | (
        last_counted < as_of - timedelta(recount_days)
    )
    return inventory.groupBy("warehouse").agg(
        count("*").alias("stock_lines"),
        count_distinct("product_code").alias("products"),
        total("stock_on_hand").alias("stock_on_hand"),
        total("available_stock").alias("available_stock"),
        total("stock_value_usd").alias("stock_value_usd"),
        total(col("stock_on_hand") * col("unit_weight_kg")).alias("weight_kg"),
        count_if("below_reorder").alias("lines_below_reorder"),
        count_if("stock_out").alias("lines_out"),
        count_if(is_overdue).alias("lines_overdue"),
    )


def days_of_cover(
    products: DataFrame, sales: DataFrame, as_of: date, lookback_days: int = 180
) -> DataFrame:
    """Estimate days of cover per stocked product from sales in the period ending on `as_of`."""
    demand = (
        filter_dated_product_sales(sales)
        .filter(col("sale_day").between(as_of - timedelta(lookback_days - 1), as_of))
        .groupBy("product_code")
        .agg((total("units_sold") / lookback_days).alias("daily_units"))
    )
    return (
        products.filter(col("total_available_stock").isNotNull())
        .select("product_code", "total_available_stock")
        .join(demand, "product_code", "left")
        .fillna({"daily_units": 0.0})
        .withColumn("cover_days", try_divide("total_available_stock", "daily_units"))
    )


def dead_stock(
    products: DataFrame, sales: DataFrame, as_of: date, min_idle_days: int = 180
) -> DataFrame:
    """Return in-stock products that have never sold or have not sold for `min_idle_days` or more."""
    last_sales = (
        filter_dated_product_sales(sales)
        .filter((col("units_sold") > 0) & (col("sale_day") <= as_of))
        .groupBy("product_code")
        .agg(F.max("sale_day").alias("last_sold_day"))
    )
    return (
        products.filter(col("total_stock_on_hand") > 0)
        .select(
            "product_code", "is_active", "total_stock_on_hand", "total_stock_value_usd"
        )
        .join(last_sales, "product_code", "left")
        .withColumn("idle_days", datediff(lit(as_of), "last_sold_day").cast("long"))
        .filter(col("idle_days").isNull() | (col("idle_days") >= min_idle_days))
    )
