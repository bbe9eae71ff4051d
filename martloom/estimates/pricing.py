"""Least-squares pricing models with product fixed effects to control for product mix."""

import sys
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    covar_pop,
    exp,
    inline,
    ln,
    struct,
    try_divide,
    var_pop,
    when,
)

from martloom.functions.dates import month_label, to_epoch_month, from_epoch_month
from martloom.functions.numbers import is_positive_finite
from martloom.model.sales import filter_dated_product_sales
from martloom.operators.literals import literal_table
from martloom.storage.scratch import materialize, scratch_scope

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Convergence threshold: max difference between any month's observed and fitted mean log price.
_TOLERANCE = 1e-11


def estimate_discount_response(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Regress log units on discount for each category, with product fixed effects.

    `uplift_10` is the multiplier on units sold for a 10 percentage point increase in discount.
    """
    discount = col("discount_pct")
    log_units = ln("units_sold")
    is_valid = is_positive_finite(col("units_sold")) & (discount >= 0) & (discount < 1)
    weight = when(F.min(discount) < F.max(discount), F.count("*"))
    return (
        sales.filter(col("product_code").isNotNull() & is_valid)
        .groupBy("product_code")
        .agg(
            F.count("*").alias("sales_count"),
            (weight * covar_pop(discount, log_units)).alias("covariation"),
            (weight * var_pop(discount)).alias("variation"),
        )
        .join(catalog.select("product_code", "category"), "product_code", "left")
        .groupBy("category")
        .agg(
            F.sum("sales_count").alias("sales_count"),
            F.count("*").alias("products"),
            try_divide(F.sum("covariation"), F.sum("variation")).alias("slope"),
        )
        .withColumn("uplift_10", exp(col("slope") * 0.1))
    )


def monthly_price_index(sales: DataFrame) -> DataFrame:
    """Compute a price index (first month = 100) by regressing log price on product and month.

    Eliminating the product fixed effects leaves one linear equation per month. The system is solved
    with matrix-free conjugate gradient: each iteration scans the monthly product totals once and
    collects one value per month. The index is null for months that are not connected to the first
    month through a chain of shared products.
    """
    price_history = (
        filter_dated_product_sales(sales)
        .filter(is_positive_finite(col("unit_price")))
        .groupBy("product_code", to_epoch_month(col("sale_day")).alias("month"))
        .agg(F.count("*").alias("sales"), F.sum(ln("unit_price")).alias("log_price"))
        .groupBy("product_code")
        .agg(
            collect_list(struct("month", "sales", "log_price")).alias("months"),
            (F.sum("log_price") / F.sum("sales")).alias("mean"),
        )
    )
    with scratch_scope():
        rows = _fit_month_effects(materialize(price_history.drop("product_code")))
    schema = "month int, sales_count bigint, price_index double"
    year_month = month_label(from_epoch_month(col("month"))).alias("sale_year_month")
    return literal_table(sales.sparkSession, rows, schema).select(
        year_month, "sales_count", "price_index"
    )


def _fit_month_effects(price_history: DataFrame) -> list[tuple[int, int, float | None]]:
    demeaned_log_price = col("log_price") - col("sales") * col("mean")
    product_months = price_history.select("mean", inline("months"))
    totals = (
        product_months.groupBy("month")
        .agg(F.sum("sales"), F.sum(demeaned_log_price))
        .toArrow()
        .sort_by("month")
    )
    months, sales_counts, demeaned_sums = (
        column.to_numpy() for column in totals.columns
    )
    if not len(months):
        return []

    def aggregate_product_means(values: np.ndarray) -> np.ndarray:
        partial_sums = price_history.mapInArrow(
            partial(_sum_product_means_by_month, months, values), "month int, x double"
        )
        monthly_sums = (
            partial_sums.groupBy("month").agg(F.sum("x").alias("x")).toArrow()
        )
        return monthly_sums.sort_by("month")["x"].to_numpy()

    connected = months == months[0]
    while (
        not connected.all()
        and ((reachable := aggregate_product_means(connected) > 0) != connected).any()
    ):
        connected = reachable
    effects = _solve_conjugate_gradient(
        lambda values: sales_counts * values - aggregate_product_means(values),
        demeaned_sums * connected,
        sales_counts,
    )
    return [
        (int(month), int(count), 100 * float(np.exp(effect)) if has_index else None)
        for month, count, effect, has_index in zip(
            months, sales_counts, effects - effects[0], connected
        )
    ]


def _sum_product_means_by_month(
    months: np.ndarray, values: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Average monthly `values` per product, then sum the means by month, weighting both by sales."""
    for batch in batches:
        sale_months, sales_counts, _ = (
            field.to_numpy() for field in batch["months"].flatten().flatten()
        )
        product_idx = np.repeat(
            np.arange(len(batch)), batch["months"].value_lengths().to_numpy()
        )
        month_idx = np.searchsorted(months, sale_months)
        means = np.bincount(
            product_idx, sales_counts * values[month_idx]
        ) / np.bincount(product_idx, sales_counts)
        observed_idx = np.unique(month_idx)
        sums = np.bincount(month_idx, sales_counts * means[product_idx])
        yield pa.record_batch({"month": months[observed_idx], "x": sums[observed_idx]})


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Solve `matvec(x) = rhs` by conjugate gradient, with `weights` as a diagonal preconditioner."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / weights
    while np.abs(residual / weights).max() > _TOLERANCE:
        matvec_result = matvec(direction)
        residual_norm_sq = residual @ (residual / weights)
        step = residual_norm_sq / (direction @ matvec_result)
        solution = solution + step * direction
        residual = residual - step * matvec_result
        direction = (
            residual / weights
            + direction * (residual @ (residual / weights)) / residual_norm_sq
        )
    return solution
