"""Broadcast and partitioning helpers based on Spark's size estimates. None triggers a job."""

from pyspark.sql import DataFrame, SparkSession

_MIN_BYTES_PER_CORE = 32 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate.

    This is the file size scaled to the columns read, or a very large value if the size is unknown.
    """
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces small ones."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def spread_if_small(
    df: DataFrame, key: str, bytes_per_core: int = _MIN_BYTES_PER_CORE
) -> DataFrame:
    """Repartition ahead of expensive per-row work if the scan is too small to use all cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if estimated_bytes(df) >= num_cores * bytes_per_core:
        return df
    return df.repartition(num_cores, key)


def repartition_evenly(df: DataFrame, key: str) -> DataFrame:
    """Repartition to a multiple of the core count, for work that costs far more than a shuffle.

    Even a large scan can be skewed: a filter may leave all remaining rows in a few partitions.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    target_partitions = estimated_bytes(df) // _MIN_BYTES_PER_CORE
    partitions_per_core = max(
        min(target_partitions, shuffle_partitions(df.sparkSession)) // num_cores, 1
    )
    return df.repartition(partitions_per_core * num_cores, key)
