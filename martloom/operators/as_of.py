"""Point-in-time (as-of) joins between facts and versioned records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    lit,
    pmod,
    sqrt,
    xxhash64,
)

from martloom.operators.joins import lookup_join
from martloom.storage.scratch import materialize

SHORT_HISTORY_THRESHOLD = 128


def as_of_join(
    facts_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    event_time_col: str,
    *,
    spread_by: Sequence[str],
    census: DataFrame | None = None,
    short_history: int = SHORT_HISTORY_THRESHOLD,
) -> DataFrame:
    """Left join each fact to the version of its key that was valid at `event_time_col`.

    A key's versions must be contiguous, each covering [`valid_from`, `valid_to`). Null marks an
    open bound: the first version may have an open start and the last has an open end.
    `versions_df` is read more than once.

    The join uses the key and a time bucket. A key with up to `short_history` versions has one
    bucket. A longer history of n versions is split into about sqrt(n) buckets, so a fact is not
    compared with every version. For `spread_by` and `census`, see `lookup_join`.
    """
    event_time = col(event_time_col)
    start = col("valid_from")
    end = col("valid_to")
    long_histories_df = (
        versions_df.groupBy(key).count().filter(col("count") > short_history)
    )
    boundaries_df = materialize(
        lookup_join(
            versions_df.select(key, start),
            long_histories_df,
            [key],
            spread_by=["valid_from"],
        )
        .filter(pmod(xxhash64(start), ceil(sqrt("count"))) == 0)
        .groupBy(key)
        .agg(collect_list(start).alias("_borders"))
    )

    def with_time_bucket(
        df: DataFrame, time_col: str, output_col: str, **join_kwargs
    ) -> DataFrame:
        bucket = array_size(
            F.filter("_borders", lambda boundary: boundary <= col(time_col))
        )
        joined_df = lookup_join(df, boundaries_df, [key], **join_kwargs)
        return joined_df.withColumn(output_col, coalesce(bucket, lit(0))).drop(
            "_borders"
        )

    in_range = (
        event_time.isNotNull()
        & (start.isNull() | (start <= event_time))
        & (end.isNull() | (event_time < end))
    )
    return lookup_join(
        with_time_bucket(
            facts_df, event_time_col, "_chapter", spread_by=spread_by, census=census
        ),
        with_time_bucket(
            versions_df, "valid_from", "_own_chapter", spread_by=["valid_from"]
        ),
        [key],
        spread_by=spread_by,
        condition=(col("_chapter") == col("_own_chapter")) & in_range,
        census=census,
    ).drop("valid_from", "valid_to", "_chapter", "_own_chapter")
