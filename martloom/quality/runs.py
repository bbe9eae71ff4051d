"""Audit of the run log for missed refreshes and row count anomalies."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, max_by, median, sequence, when

from martloom.operators.series import explode_periods
from martloom.sinks.run_log import SUCCESS
from martloom.storage.scratch import materialize

_COUNT_COLUMNS = ("catalog_rows", "sales_rows", "inventory_rows")


def run_log_audit(
    log: DataFrame, lookback_days: int = 7, tolerance_percent: int = 20
) -> DataFrame:
    """Compare each day's last successful run with median counts over the prior `lookback_days`.

    The verdict is `missed` if the day has no successful run, `no_baseline` if the lookback period
    has none, `suspect` if a count deviates from its median by more than `tolerance_percent`, and
    `ok` otherwise.
    """
    daily_counts = materialize(
        log.filter(col("status") == SUCCESS)
        .groupBy("run_timestamp")
        .agg(*(F.max(name).alias(name) for name in _COUNT_COLUMNS))
        .groupBy(col("run_timestamp").cast("date").alias("run_day"))
        .agg(
            count("*").alias("runs"),
            *(max_by(c, "run_timestamp").alias(c) for c in _COUNT_COLUMNS),
        )
    )
    day = col("run_day")
    baselines = (
        daily_counts.withColumn(
            "run_day", explode(sequence(day + 1, day + lookback_days))
        )
        .groupBy(day)
        .agg(*(median(name).alias(f"usual_{name}") for name in _COUNT_COLUMNS))
    )
    date_range = daily_counts.agg(F.min(day).alias("first"), F.max(day).alias("last"))
    anomaly_conditions = [
        100 * F.abs(col(c) - col(f"usual_{c}")) > tolerance_percent * col(f"usual_{c}")
        for c in _COUNT_COLUMNS
    ]
    verdict = (
        when(col("runs") == 0, "missed")
        .when(col("usual_catalog_rows").isNull(), "no_baseline")
        .when(reduce(or_, anomaly_conditions), "suspect")
        .otherwise("ok")
    )
    return (
        explode_periods(date_range, "first", "last", "run_day")
        .select(day)
        .join(daily_counts, "run_day", "left")
        .join(baselines, "run_day", "left")
        .fillna({"runs": 0})
        .withColumn("verdict", verdict)
    )
