"""Helpers for materializing intermediate results to shared storage and joining against them."""

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from martloom.operators.joins import lookup_join
from martloom.operators.sizing import estimated_bytes
from martloom.session import temporary_settings
from martloom.storage.scratch import scratch_folder, scratch_scope, write_and_read

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_MAX_BROADCAST_BYTES = 8 * 1024 * 1024
_MAX_BROADCAST_ROWS = 1_000_000
_MAX_BYTES_WITHOUT_ROW_COUNT = 2 * 1024 * 1024


def stored_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to run eagerly and materialize its result.

    The result is written as Parquet under `spark.checkpoint.dir`, so it survives executor loss. The
    step's shuffle files and intermediate tables are cleaned up after the write.
    """

    @wraps(step)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        folder = scratch_folder(rows.sparkSession, "stage")
        with temporary_settings(
            rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS
        ), scratch_scope():
            return write_and_read(step(rows, *args, **kwargs), folder / "rows")

    return wrapper


@stored_result
def store(rows: DataFrame) -> DataFrame:
    """Eagerly materialize the DataFrame so it is computed only once."""
    return rows


def is_broadcastable(stored: DataFrame) -> bool:
    """Return whether broadcasting is enabled and a materialized table fits the byte and row limits."""
    threshold = stored.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    if (
        threshold.startswith("-")
        or (size := estimated_bytes(stored)) > _MAX_BROADCAST_BYTES
    ):
        return False
    return size <= _MAX_BYTES_WITHOUT_ROW_COUNT or stored.count() <= _MAX_BROADCAST_ROWS


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is small enough; otherwise return it unchanged."""
    return broadcast(stored) if is_broadcastable(stored) else stored


def join_stored(
    facts: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join on keys that may be skewed in `facts`, broadcasting `stored` if small and salting otherwise."""
    is_small = is_broadcastable(stored)
    return lookup_join(
        facts,
        stored,
        keys,
        spread_by=spread_by,
        how=how,
        condition=condition,
        known_small=is_small,
    )
