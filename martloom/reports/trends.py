"""Sales trend reports.

Each report first aggregates sales to one row per key and day or month. Window partition sizes are
therefore bounded by the date range, regardless of how many sales a key has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lag,
    row_number,
    sqrt,
    try_divide,
    unix_date,
    weekday,
    year,
)

from martloom.functions.aggregates import total
from martloom.functions.dates import (
    month_label,
    to_epoch_month,
    from_epoch_month,
    quarter_label,
)
from martloom.model.sales import filter_dated_product_sales
from martloom.operators.series import fill_gaps


def category_growth(transactions: DataFrame) -> DataFrame:
    """Return monthly revenue per category with MoM and YoY ratios and the year-to-date total."""
    monthly_revenue = (
        transactions.filter(col("sale_date").isNotNull())
        .groupBy("category", to_epoch_month(col("sale_date")).alias("month"))
        .agg(total("net_revenue").alias("net_revenue"))
    )
    category_window = Window.partitionBy("category").orderBy("month")
    month_start = from_epoch_month(col("month"))
    ytd_window = Window.partitionBy("category", year(month_start)).orderBy("month")
    return fill_gaps(monthly_revenue, ["category"], "month", common_start=True).select(
        "category",
        month_label(month_start).alias("sale_year_month"),
        "net_revenue",
        try_divide("net_revenue", lag("net_revenue", 1).over(category_window)).alias(
            "month_ratio"
        ),
        try_divide("net_revenue", lag("net_revenue", 12).over(category_window)).alias(
            "year_ratio"
        ),
        F.sum("net_revenue").over(ytd_window).alias("ytd_revenue"),
    )


def rolling_product_revenue(sales: DataFrame) -> DataFrame:
    """Return revenue over the trailing 7 and 28 calendar days per product and day with sales."""
    product_window = Window.partitionBy("product_code").orderBy("day_number")
    window_7d = product_window.rangeBetween(-6, 0)
    window_28d = product_window.rangeBetween(-27, 0)
    return (
        filter_dated_product_sales(sales)
        .groupBy("product_code", "sale_day")
        .agg(total("net_revenue").alias("net_revenue"))
        .withColumn("day_number", unix_date("sale_day"))
        .withColumns(
            {
                "revenue_7d": F.sum("net_revenue").over(window_7d),
                "revenue_28d": F.sum("net_revenue").over(window_28d),
                "selling_days_28d": count("*").over(window_28d),
            }
        )
        .drop("day_number")
    )


def launch_cohorts(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate revenue by launch quarter and calendar months since launch."""
    launch_date = col("launch_date")
    products = catalog.filter(
        col("product_code").isNotNull() & launch_date.isNotNull()
    ).select(
        "product_code",
        "launch_date",
        quarter_label(launch_date).alias("launch_quarter"),
    )
    cohort_sizes = products.groupBy("launch_quarter").agg(
        count("*").alias("cohort_products")
    )
    age_months = (col("month") - to_epoch_month(launch_date)).cast("long")
    return (
        filter_dated_product_sales(sales)
        .groupBy("product_code", to_epoch_month(col("sale_day")).alias("month"))
        .agg(total("net_revenue").alias("net_revenue"))
        .join(products, "product_code")
        .groupBy("launch_quarter", age_months.alias("age_months"))
        .agg(
            count("*").alias("selling_products"),
            total("net_revenue").alias("net_revenue"),
        )
        .join(cohort_sizes, "launch_quarter")
        .select(
            "launch_quarter",
            "age_months",
            "cohort_products",
            "selling_products",
            "net_revenue",
            (col("net_revenue") / col("cohort_products")).alias("revenue_per_product"),
        )
    )


def daily_sales_anomalies(
    sales: DataFrame, lookback_weeks: int = 8, threshold: float = 3.0
) -> DataFrame:
    """Flag daily sales counts per region that deviate from the trailing mean for that weekday.

    The mean covers the previous `lookback_weeks`, and the deviation is standardized assuming
    Poisson counts. Days without sales count as 0 so that missed data deliveries can be detected.
    """
    daily_counts = (
        sales.filter(col("sale_date").isNotNull())
        .groupBy("region", col("sale_date").cast("date").alias("sale_day"))
        .agg(count("*").alias("sales_count"))
    )
    weekday_window = Window.partitionBy("region", weekday("sale_day")).orderBy(
        "sale_day"
    )
    expected = col("expected_count")
    deviation = (col("sales_count") - expected) / sqrt(expected + 1)
    return (
        fill_gaps(daily_counts, ["region"], "sale_day")
        .withColumns(
            {
                "expected_count": avg("sales_count").over(
                    weekday_window.rowsBetween(-lookback_weeks, -1)
                ),
                "week_no": row_number().over(weekday_window),
            }
        )
        .filter(col("week_no") > lookback_weeks)
        .withColumns(
            {"deviation": deviation, "is_anomaly": F.abs(deviation) > threshold}
        )
        .drop("week_no")
    )
