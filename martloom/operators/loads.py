"""Split a backlog into consecutive batches."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_into_batches(
    df: DataFrame, offset: Column, num_batches: int
) -> dict[int, DataFrame]:
    """Split `df` into `num_batches` equal-width ranges of the integer `offset`, earliest first.

    Each batch is keyed by the exclusive upper bound of its range. Fewer batches are returned only
    if the offsets span fewer than `num_batches` values.
    """
    min_offset, max_offset = df.agg(F.min(offset), F.max(offset)).first()
    if min_offset is None:
        return {}
    boundaries = sorted(
        {
            min_offset + (max_offset + 1 - min_offset) * i // num_batches
            for i in range(num_batches + 1)
        }
    )
    return {
        end: df.filter(offset.between(start, end - 1))
        for start, end in pairwise(boundaries)
    }
