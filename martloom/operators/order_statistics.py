"""Exact ranks and medians, computed from value counts to avoid holding a whole group in memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, desc

from martloom.operators.joins import lookup_join
from martloom.operators.ordered import (
    sum_preceding,
    sum_overall,
    with_window_aggregates,
)


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    score_col: str,
    output_col: str,
    *,
    spread_by: Sequence[str]
) -> DataFrame:
    """Rank each key's rows by a non-null score, descending. Ties share a rank.

    `df` is read twice. For `spread_by`, see `lookup_join`.
    """
    score_counts_df = df.groupBy(*keys, score_col).agg(count("*").alias("_tied"))
    ranks_df = with_window_aggregates(
        score_counts_df,
        keys,
        [desc(score_col)],
        {"_higher": sum_preceding(col("_tied"))},
    )
    ranks_df = ranks_df.select(*keys, score_col, (col("_higher") + 1).alias(output_col))
    return lookup_join(
        df, ranks_df, [*keys, score_col], spread_by=spread_by, match_nulls=True
    )


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the exact `median` and the `value_count` of each key's non-null values.

    For an even count, the median is the mean of the two middle values.
    """
    frequency = col("_copies")
    lower_count = col("_lower")
    value_count = col("value_count")
    frequencies_df = (
        df.dropna(subset=value_col)
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_copies"))
    )
    cumulative_df = with_window_aggregates(
        frequencies_df,
        keys,
        [value_col],
        {"_lower": sum_preceding(frequency), "value_count": sum_overall(frequency)},
    )
    is_middle_value = (2 * lower_count <= value_count) & (
        value_count <= 2 * (lower_count + frequency)
    )
    return (
        cumulative_df.filter(is_middle_value)
        .groupBy(*keys, "value_count")
        .agg(avg(value_col).alias("median"))
    )
