"""Risk models for sales returns and stock-outs."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    floor,
    lag,
    last,
    lead,
    least,
    lit,
    log2,
    try_divide,
    when,
)

from martloom.estimates.classifier import add_predicted_probability
from martloom.functions.dates import parse_timestamp
from martloom.functions.numbers import is_positive_finite, lenient_number
from martloom.history.stock import location_window
from martloom.model.inventory import LOCATION_KEY
from martloom.model.merge import enrich_sales
from martloom.model.sales import deduplicate_transactions, cast_sales_columns
from martloom.storage.scratch import materialize


def predict_return_risk(
    raw_sales: DataFrame,
    catalog: DataFrame,
    score_from: date,
    join_keys_df: DataFrame | None = None,
) -> DataFrame:
    """Train a return classifier on sales lines before `score_from` and score the remaining lines.

    Units and revenue would leak the label, so features are limited to product, rep, region, price
    and discount. For `join_keys_df`, see the `census` parameter of `lookup_join`.
    """
    valid_sales = raw_sales.filter(
        parse_timestamp(col("sale_date")).isNotNull()
        & lenient_number(col("units_sold")).isNotNull()
    )
    discount = col("discount_pct")
    categorical_cols = (
        "product_code",
        "category",
        "subcategory",
        "supplier",
        "sales_rep",
        "region",
    )
    derived_features = {
        "discount_tenths": when(
            discount.between(0, 1), least(discount, lit(0.4)) * 10 - 1
        ),
        "price_band": _log2_bucket(col("unit_price")),
    }
    features_df = materialize(
        enrich_sales(
            cast_sales_columns(deduplicate_transactions(valid_sales)),
            catalog,
            join_keys_df,
        ).select(
            "src_order",
            (col("units_sold") < 0).alias("is_return"),
            (col("sale_date").cast("date") >= score_from).alias("is_scored"),
            *categorical_cols,
            *(expr.alias(name) for name, expr in derived_features.items()),
        )
    )
    scored_df = add_predicted_probability(
        features_df.filter("is_scored"),
        features_df.filter(~col("is_scored")),
        "is_return",
        [*categorical_cols, *derived_features],
        "return_probability",
        slots=2**15,
        effect_size=0.15,
    )
    return scored_df.select(
        "src_order", "product_code", "is_return", "return_probability"
    )


def predict_stock_out_risk(readings: DataFrame, score_from: date) -> DataFrame:
    """Score readings on or after `score_from` with the probability that the next is a stock-out.

    To avoid leakage, the model is trained only on labels known before that date, and features use
    only the current and earlier readings: days of cover at the historical depletion rate, stock
    relative to the reorder point, and stock-out history.
    """
    window = location_window()
    stock = col("stock_on_hand")
    # A drop to exactly zero often indicates a missing count, so exclude it from the depletion rate.
    is_depleting = (col("stock_change") <= 0) & (stock > 0)
    daily_usage = try_divide(
        F.sum(when(is_depleting, -col("stock_change"))).over(window),
        F.sum(when(is_depleting, col("days_since_previous"))).over(window),
    )
    reorder_point = last("reorder_point", ignorenulls=True).over(window)
    features = {
        "cover_band": _log2_bucket(try_divide(stock, daily_usage)),
        "level_band": _log2_bucket(try_divide(stock, reorder_point)),
        "level_before_out": _log2_bucket(
            when(col("stock_out"), try_divide(lag(stock).over(window), reorder_point))
        ),
        "is_low": col("below_reorder"),
        "is_out": col("stock_out"),
        "is_worthless": col("stock_value_usd") == 0,
        "out_share": avg(col("stock_out").cast("double")).over(window),
    }
    readings = materialize(
        readings.select(
            *LOCATION_KEY,
            "count_day",
            lead("stock_out").over(window).alias("next_stock_out"),
            lead("count_day").over(window).alias("next_day"),
            *(expr.alias(name) for name, expr in features.items()),
        )
    )
    scored_df = add_predicted_probability(
        readings.filter(col("count_day") >= score_from),
        readings.filter(col("next_day") < score_from),
        "next_stock_out",
        list(features),
        "risk",
        slots=2**12,
        effect_size=0.7,
    )
    return scored_df.select(*LOCATION_KEY, "count_day", "next_stock_out", "risk")


def _log2_bucket(value: Column) -> Column:
    """Return `floor(log2(value))` as a string, or null if `value` is not positive and finite."""
    return when(is_positive_finite(value), floor(log2(value)).cast("string"))
