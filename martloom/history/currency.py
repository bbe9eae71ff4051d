"""Revenue conversion to US dollars, using the exchange rate as of each sale date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lead, max_by, when

from martloom.functions.numbers import is_positive_finite
from martloom.functions.text import normalize_currency_code
from martloom.operators.as_of import as_of_join
from martloom.storage.scratch import materialize

_CURRENCY_CODE_COLUMN = "currency_code"


def build_rate_periods(quotes: DataFrame) -> DataFrame:
    """Build rate validity intervals from the latest valid quote per currency and day."""
    currency_window = Window.partitionBy(_CURRENCY_CODE_COLUMN).orderBy("rate_date")
    return (
        quotes.filter(is_positive_finite(col("usd_per_unit")))
        .groupBy(
            normalize_currency_code(col("currency")).alias(_CURRENCY_CODE_COLUMN),
            "rate_date",
        )
        .agg(max_by("usd_per_unit", "rate_id").alias("usd_per_unit"))
        .withColumn("valid_from", col("rate_date"))
        .withColumn("valid_to", lead("rate_date").over(currency_window))
    )


def convert_sales_to_usd(sales: DataFrame, quotes: DataFrame) -> DataFrame:
    """Convert each cleaned sale's revenue to USD at the latest rate on or before its date.

    `conversion` holds the status: `usd` (already in USD), `converted`, or a failure reason
    (`no_currency`, `no_date` or `no_rate`). Unconvertible sales are kept with null USD revenue.
    """
    currency_code = col(_CURRENCY_CODE_COLUMN)
    normalized_sales = sales.select(
        "transaction_id",
        "product_code",
        "sale_date",
        "gross_revenue",
        "net_revenue",
        normalize_currency_code(col("currency")).alias(_CURRENCY_CODE_COLUMN),
        col("sale_date").cast("date").alias("sale_day"),
    )
    rates = materialize(build_rate_periods(quotes).filter(currency_code != "USD"))
    conversion_status = (
        when(currency_code.isNull(), "no_currency")
        .when(currency_code == "USD", "usd")
        .when(col("sale_date").isNull(), "no_date")
        .when(col("rate_date").isNull(), "no_rate")
        .otherwise("converted")
    )
    rate = when(currency_code == "USD", 1.0).otherwise(col("usd_per_unit"))
    return as_of_join(
        normalized_sales,
        rates,
        _CURRENCY_CODE_COLUMN,
        "sale_day",
        spread_by=["transaction_id"],
    ).select(
        "transaction_id",
        "product_code",
        "sale_date",
        "net_revenue",
        currency_code,
        conversion_status.alias("conversion"),
        "rate_date",
        rate.alias("usd_per_unit"),
        (col("gross_revenue") * rate).alias("gross_revenue_usd"),
        (col("net_revenue") * rate).alias("net_revenue_usd"),
    )
