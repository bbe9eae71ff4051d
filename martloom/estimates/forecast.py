"""Weekly demand forecasting per product using exponential smoothing."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    floor,
    lit,
    posexplode,
    when,
)

from martloom.functions.aggregates import total
from martloom.functions.numbers import is_positive_finite
from martloom.model.sales import filter_dated_product_sales
from martloom.storage.scratch import materialize

# Candidate decay factors: the weight of a week relative to the following week.
DECAY_FACTORS = (0.7, 0.85, 0.93, 0.97)


def forecast_demand(sales: DataFrame, origin: date, horizon: int = 4) -> DataFrame:
    """Forecast `horizon` weeks from `origin`, alongside actuals and a last-week baseline.

    Demand for most products is intermittent, so a smoothed rate far outperforms a naive forecast.
    The decay factor minimizes squared error across all products in a backtest on the `horizon`
    weeks before `origin`. Sales on or after `origin` are reported but never used for fitting.
    """
    week, units = col("week"), col("units")
    products = materialize(
        filter_dated_product_sales(sales)
        .groupBy(
            "product_code", floor(datediff("sale_day", lit(origin)) / 7).alias("week")
        )
        .agg(total("units_sold").alias("units"))
        .groupBy("product_code")
        .agg(
            F.min(week).alias("first_week"),
            array(
                *(total(when(week == n, units)) for n in range(-horizon, horizon))
            ).alias("sold"),
            array(*(_smoothed_rate(decay, -horizon) for decay in DECAY_FACTORS)).alias(
                "trial_rates"
            ),
            array(*(_smoothed_rate(decay, 0) for decay in DECAY_FACTORS)).alias(
                "rates"
            ),
        )
        .filter(col("first_week") < 0)
    )
    backtest_errors = (
        products.select(
            "trial_rates", explode(F.slice("sold", 1, horizon)).alias("units")
        )
        .agg(
            *(
                total((col("trial_rates")[n] - units) ** 2)
                for n in range(len(DECAY_FACTORS))
            )
        )
        .first()
    )
    best_decay_idx = min(range(len(DECAY_FACTORS)), key=backtest_errors.__getitem__)
    weekly_actuals = posexplode(F.slice("sold", horizon + 1, horizon)).alias(
        "week", "actual_units"
    )
    return products.select("*", weekly_actuals).select(
        "product_code",
        date_add(lit(origin), week * 7).alias("week_start"),
        "actual_units",
        col("sold")[horizon - 1].alias("baseline_units"),
        col("rates")[best_decay_idx].alias("forecast_units"),
    )


def _smoothed_rate(decay: float, cutoff_week: int) -> Column:
    """Return the exponentially weighted mean of a product's weekly units before `cutoff_week`.

    The weights of all weeks since the first sale form a geometric series, so weeks without sales
    do not need to be zero-filled.
    """
    age = when(col("week") < cutoff_week, cutoff_week - 1 - col("week"))
    weighted_sum = total(
        when(is_positive_finite(col("units")), col("units") * F.pow(lit(decay), age))
    )
    return weighted_sum * (1 - decay) / (1 - F.pow(lit(decay), F.max(age) + 1))
