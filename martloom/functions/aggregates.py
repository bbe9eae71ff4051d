"""Aggregates with the product model's null semantics: sums ignore nulls and default to 0."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    lit,
    min_by,
    rint,
    size,
    sort_array,
    struct,
    when,
)

MICROS_PER_UNIT = 1e6


def total(value: Column | str) -> Column:
    """Return a plain floating-point sum, for display-only metrics."""
    return coalesce(F.sum(value), lit(0.0))


def sum_counts(count: Column | str) -> Column:
    """Sum partial counts."""
    return coalesce(F.sum(count), lit(0))


def exact_total(value: Column | str) -> Column:
    """Sum values at six decimal places, with a result that is independent of row order.

    Use it for sums that are later rounded or ranked, where the last bit matters. Whole units and
    micros (millionths) are summed separately. Both are integers, which doubles add exactly up to
    2**53, at about a quarter of the cost of a decimal sum and with no overflow.
    """
    return combine_fixed_point(*map(F.sum, split_fixed_point(value)))


def split_fixed_point(value: Column | str) -> tuple[Column, Column]:
    """Split a value into whole units and micros. Sum them separately to keep subtotals exact."""
    value = col(value) if isinstance(value, str) else value
    units = rint(value)
    return units, rint((value - units) * MICROS_PER_UNIT)


def combine_fixed_point(units: Column, micros: Column) -> Column:
    """Combine summed `split_fixed_point` parts into the nearest double, or 0 for nulls."""
    scaled = units * MICROS_PER_UNIT + micros
    carry = rint(micros / MICROS_PER_UNIT)
    large_result = units + carry + (micros - carry * MICROS_PER_UNIT) / MICROS_PER_UNIT
    result = when(F.abs(scaled) < 2.0**52, scaled / MICROS_PER_UNIT).otherwise(
        large_result
    )
    return coalesce(result, lit(0.0))


def concat_distinct_labels(label: Column | str) -> Column:
    """Concatenate the distinct non-null labels in code point order, separated by `|`."""
    return array_join(sort_array(collect_set(label)), "|")


def count_distinct_labels(label: Column | str) -> Column:
    """Count distinct non-null labels. Alongside `concat_distinct_labels`, Spark reuses the set."""
    return size(collect_set(label)).cast("long")


def top_label_by_score(
    label: Column | str, score: Column, tie_breaker: Column | str
) -> Column:
    """Return the label with the highest non-null score, breaking ties by lowest `tie_breaker`."""
    return min_by(label, when(score.isNotNull(), struct(-score, tie_breaker)))
