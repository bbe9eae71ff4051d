"""Skew-resistant window aggregates and row numbers.

A plain window sorts all rows of a key in one task, or the whole table if there is no key. These
operators split the ordered rows into blocks and compute each block independently, then combine the
result with partial aggregates from the key's other blocks. Few keys span multiple blocks, so the
table of partial aggregates is small, and the input rows are shuffled only into their blocks.

By default the blocks are Spark's range partitions, which are balanced for any data distribution.
Callers can pass a custom `block`: a non-null expression that is non-decreasing in each key's order.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lead,
    least,
    lit,
    spark_partition_id,
    struct,
)

from martloom.operators.sizing import fits_broadcast
from martloom.storage.scratch import materialize

Order = Sequence[Column | str]

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)
_FOLLOWING_ROWS = (1, Window.unboundedFollowing)
_ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over a window `frame`. `combine` merges the cross-block and in-block results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    frame: tuple[int, int] = _PRECEDING_ROWS

    def result(self, cross_block_value: Column, block_window: WindowSpec) -> Column:
        return self.combine(cross_block_value, self.over(self.value, block_window))

    def over(self, value: Column, window: WindowSpec) -> Column:
        if self.frame == _FOLLOWING_ROWS:
            # Use lead, since with this frame Spark would rescan all following rows for every row.
            return lead(value).over(window)
        return self.aggregate(value).over(window.rowsBetween(*self.frame))


def _add(left: Column, right: Column) -> Column:
    return coalesce(left, lit(0)) + coalesce(right, lit(0))


def sum_preceding(value: Column) -> WindowAggregate:
    """Sum `value` over the key's preceding rows, giving 0 for the first row."""
    return WindowAggregate(value, F.sum, _add)


def sum_overall(value: Column) -> WindowAggregate:
    """Sum `value` over all of the key's rows."""
    return WindowAggregate(value, F.sum, coalesce, _ALL_ROWS)


def max_preceding(value: Column) -> WindowAggregate:
    """Take the maximum non-null `value` in the key's preceding rows, or null if there is none."""
    return WindowAggregate(value, F.max, greatest)


def lead_increasing(value: Column) -> WindowAggregate:
    """Take `value` from the key's next row, or null. `value` must increase in the sort order."""
    return WindowAggregate(value, F.min, least, _FOLLOWING_ROWS)


def with_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    aggregates: Mapping[str, WindowAggregate],
    block: Column | None = None,
) -> DataFrame:
    """Add one column per aggregate, partitioned by `keys` and ordered by `order_by`.

    Uses a plain window if no `block` is given and `df` is small enough to broadcast.
    """
    key_window = Window.partitionBy(*keys)
    if block is None and fits_broadcast(df):
        ordered_window = key_window.orderBy(*order_by)
        return df.withColumns(
            {
                name: agg.result(lit(None), ordered_window)
                for name, agg in aggregates.items()
            }
        )

    if block is None:
        df = with_range_blocks(df, keys, order_by, "_block")
        block = col("_block")
    cross_block_cols = [
        agg.over(col(name), key_window.orderBy("_block")).alias(name)
        for name, agg in aggregates.items()
    ]
    cross_block_df = (
        df.groupBy(*keys, block.alias("_block"))
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        .withColumns(
            {
                "_carried": struct(*cross_block_cols),
                "_blocks": count("*").over(key_window),
            }
        )
        .filter(col("_blocks") > 1)
        .select(struct(*keys, "_block").alias("_part"), "_carried")
    )
    block_window = Window.partitionBy(*keys, block).orderBy(*order_by)
    result_cols = {
        name: agg.result(col("_carried")[name], block_window)
        for name, agg in aggregates.items()
    }
    return (
        df.join(
            materialize(cross_block_df), struct(*keys, block) == col("_part"), "left"
        )
        .withColumns(result_cols)
        .drop("_block", "_part", "_carried")
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    output_col: str,
    block: Column | None = None,
) -> DataFrame:
    """Add a 1-based bigint row number within each key, ordered by `order_by`."""
    indexed_df = with_window_aggregates(
        df, keys, order_by, {output_col: sum_preceding(lit(1))}, block
    )
    return indexed_df.withColumn(output_col, col(output_col) + 1)


def with_range_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add the range partition ID as a block column that steps with the same ordering can share.

    The result is materialized because Spark may choose different range bounds on recomputation.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    return materialize(partitioned_df.withColumn(output_col, spark_partition_id()))
