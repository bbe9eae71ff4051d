"""Top-N selection and ordered deduplication per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
    row_number_col: str,
) -> DataFrame:
    """Keep the first `n` rows per key, numbered from 1 in `row_number_col`.

    For `n` up to 1,000, Spark applies the limit on both sides of the shuffle, so a hot key
    shuffles at most `n` rows from each input partition.
    """
    ranked_df = df.withColumn(
        row_number_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(col(row_number_col) <= n)


def keep_first(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to `order_by`. Null keys form one group.

    Unlike `dropDuplicates`, the row kept does not depend on partitioning or task retries.
    """
    return top_n_per_key(df, keys, order_by, 1, "_position").drop("_position")
