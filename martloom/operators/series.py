"""Range expansion and gap filling for daily or monthly time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    explode,
    least,
    lit,
    sequence,
    unix_date,
)

from martloom.operators.sizing import shuffle_partitions
from martloom.storage.scratch import materialize

_PERIODS_PER_CHUNK = 1000


def explode_periods(
    df: DataFrame, start_col: str, end_col: str, period_col: str
) -> DataFrame:
    """Explode each row into one row per period from `start_col` to `end_col`, inclusive.

    The bounds are dates or integers. Ranges are split into chunks that are expanded by different
    tasks, since a single mistyped year can make a range millions of days long.
    """
    is_date = dict(df.dtypes)[start_col] == "date"
    start, end = (
        unix_date(name) if is_date else col(name) for name in (start_col, end_col)
    )
    chunk_start = col("_stretch")
    chunks_df = df.withColumn(
        "_stretch", explode(sequence(start, end, lit(_PERIODS_PER_CHUNK)))
    ).repartition(shuffle_partitions(df.sparkSession))
    chunk_periods = sequence(
        chunk_start, least(chunk_start + _PERIODS_PER_CHUNK - 1, end)
    )
    exploded_df = chunks_df.withColumn(period_col, explode(chunk_periods)).drop(
        chunk_start
    )
    return (
        exploded_df.withColumn(period_col, date_from_unix_date(period_col))
        if is_date
        else exploded_df
    )


def fill_gaps(
    series_df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    *,
    common_start: bool = False
) -> DataFrame:
    """Zero-fill each key's missing periods, up to the latest period across all keys.

    `series_df` has one row per key and `period_col`, which is a date or an integer. All other
    columns are numeric. Each key starts at its own first period, or at the earliest period across
    all keys if `common_start` is set.
    """
    series_df = materialize(series_df)
    measure_cols = [
        name for name in series_df.columns if name not in (*keys, period_col)
    ]
    bounds_df = series_df.groupBy(*keys).agg(F.min(period_col).alias("_first"))
    if common_start:
        bounds_df = bounds_df.withColumn(
            "_first", series_df.agg(F.min(period_col)).scalar()
        )
    bounds_df = bounds_df.withColumn("_last", series_df.agg(F.max(period_col)).scalar())
    spine_df = explode_periods(bounds_df, "_first", "_last", period_col).select(
        *keys, period_col
    )
    return (
        spine_df.unionByName(series_df, allowMissingColumns=True)
        .groupBy(*keys, period_col)
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in measure_cols))
    )
