"""Stock time series built from duplicated, late-arriving and irregularly spaced counts.

Counts are first deduplicated to one per location and day, so the size of each window partition
is bounded by the number of calendar days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    lag,
    lead,
    row_number,
    when,
)

from martloom.functions.aggregates import total, sum_counts
from martloom.functions.dates import (
    month_label,
    to_epoch_month,
    from_epoch_month,
    parse_timestamp,
)
from martloom.model.inventory import LOCATION_KEY, clean_inventory
from martloom.model.sales import filter_dated_product_sales
from martloom.operators.first_rows import keep_first
from martloom.operators.joins import lookup_join
from martloom.operators.series import explode_periods
from martloom.storage.scratch import materialize

_STOCK_OUT_PERIOD_KEY = (*LOCATION_KEY, "start_day", "end_day")


def is_valid_stock_count(date_formats: Sequence[str] = ()) -> Column:
    """Check whether a raw count has a product code, a warehouse and a parseable date."""
    return (
        col("product_code").isNotNull()
        & col("warehouse").isNotNull()
        & parse_timestamp(col("last_counted_date"), date_formats).isNotNull()
    )


def usable_counts(raw_counts: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Return cleaned counts that have a location and a date, adding the date as `count_day`."""
    counts = clean_inventory(
        raw_counts.filter(is_valid_stock_count(date_formats)), date_formats
    )
    return counts.withColumn("count_day", col("last_counted_date").cast("date"))


def location_window() -> WindowSpec:
    """Return a window partitioned by location and ordered by ascending `count_day`."""
    return Window.partitionBy(*LOCATION_KEY).orderBy("count_day")


def build_stock_readings(raw_counts: DataFrame) -> DataFrame:
    """Keep the latest count per location and day, and add the change since the previous reading."""
    counts = keep_first(
        usable_counts(raw_counts), [*LOCATION_KEY, "count_day"], [desc("count_id")]
    )
    days_between = datediff("count_day", lag("count_day").over(location_window()))
    return counts.select(
        *LOCATION_KEY,
        "count_day",
        "count_id",
        "stock_on_hand",
        "available_stock",
        "reorder_point",
        "stock_value_usd",
        "below_reorder",
        "stock_out",
        (col("stock_on_hand") - lag("stock_on_hand").over(location_window())).alias(
            "stock_change"
        ),
        days_between.cast("long").alias("days_since_previous"),
    )


def stock_out_spells(readings: DataFrame) -> DataFrame:
    """Group consecutive out-of-stock readings into periods.

    Each period ends at the next in-stock reading, or has a null `end_day` if there is none.
    """
    is_stock_out = col("stock_out")
    unbounded_window = location_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    transitions = readings.select(
        *LOCATION_KEY,
        "count_day",
        is_stock_out,
        row_number().over(location_window()).alias("place"),
        (count("*").over(unbounded_window) + 1).alias("past_last"),
        (
            is_stock_out != lag(is_stock_out, default=False).over(location_window())
        ).alias("is_turn"),
    ).filter("is_turn")
    next_transition_row = coalesce(lead("place").over(location_window()), "past_last")
    return (
        transitions.select(
            *LOCATION_KEY,
            col("count_day").alias("start_day"),
            lead("count_day").over(location_window()).alias("end_day"),
            (next_transition_row - col("place")).alias("readings"),
            is_stock_out,
        )
        .filter(is_stock_out)
        .drop(is_stock_out)
        .withColumn("days_out", datediff("end_day", "start_day").cast("long"))
    )


def aggregate_stock_out_sales(periods: DataFrame, sales: DataFrame) -> DataFrame:
    """Aggregate the product's sales across all regions for each stock-out period (end exclusive).

    Sales are pre-aggregated by product and day, so the join fan-out is bounded by the number of
    calendar days regardless of sales volume. Each total includes only the days in its own period.
    """
    periods = materialize(periods.select(*_STOCK_OUT_PERIOD_KEY))
    sum_exprs = [total(name).alias(name) for name in ("units_sold", "net_revenue")]
    day = col("sale_day")
    start = col("start_day")
    end = col("end_day")
    daily_sales = (
        filter_dated_product_sales(sales)
        .filter(day >= periods.agg(F.min(start)).scalar())
        .groupBy("product_code", day)
        .agg(count("*").alias("sales_count"), *sum_exprs)
    )
    in_period = (start <= day) & (end.isNull() | (day < end))
    return (
        lookup_join(
            periods,
            daily_sales,
            ["product_code"],
            spread_by=_STOCK_OUT_PERIOD_KEY,
            condition=in_period,
        )
        .groupBy(*_STOCK_OUT_PERIOD_KEY)
        .agg(sum_counts("sales_count").alias("sales_count"), *sum_exprs)
    )


def month_end_stock(readings: DataFrame) -> DataFrame:
    """Compute month-end stock per warehouse, forward-filling each product's latest reading.

    Readings valid for the same month range are pre-aggregated, so only subtotals are exploded
    into months. Each total sums only the readings in effect that month, so an outlier count does
    not affect any month after its correction.
    """
    month = to_epoch_month(col("count_day"))
    sum_exprs = [
        total(name).alias(name) for name in ("stock_on_hand", "stock_value_usd")
    ]
    periods = materialize(
        readings.withColumns(
            {"first": month, "last": lead(month).over(location_window()) - 1}
        )
        .filter(col("last").isNull() | (col("last") >= col("first")))
        .groupBy("warehouse", "first", "last")
        .agg(
            count("*").alias("products"),
            count_if("stock_out").alias("stock_outs"),
            *sum_exprs,
        )
    )
    closed_periods = periods.withColumn(
        "last", coalesce("last", periods.agg(F.max("first")).scalar())
    )
    is_carried_forward = col("month") > col("first")
    return (
        explode_periods(closed_periods, "first", "last", "month")
        .groupBy(
            "warehouse", month_label(from_epoch_month(col("month"))).alias("year_month")
        )
        .agg(
            F.sum("products").alias("products"),
            sum_counts(when(is_carried_forward, col("products"))).alias(
                "carried_forward"
            ),
            F.sum("stock_outs").alias("stock_outs"),
            *sum_exprs,
        )
    )
