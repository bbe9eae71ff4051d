"""Hash-based sampling that is deterministic regardless of partitioning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    floor,
    least,
    lit,
    log2,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from martloom.operators.joins import lookup_join
from martloom.storage.scratch import materialize


def uniform_hash(seed: int, namespace: str, key: Column | str) -> Column:
    """Hash `key` to a uniform value in [0, 1), independent across seeds and namespaces."""
    return shiftrightunsigned(xxhash64(lit(seed), lit(namespace), key), 11) / 2.0**53


def stratified_sample(
    df: DataFrame, stratum_col: str, key: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample each stratum's proportional share of `sample_size`, rounded up, with `sample_weight`.

    The rows with the lowest hash values are selected. A log2 histogram of the hashes gives a cutoff
    per stratum, so only about twice the sample size is sorted and every quota is met.
    """
    df = df.withColumn("_lot", uniform_hash(seed, "sample", key)).withColumn(
        "_octave", floor(log2(col("_lot") + 2.0**-53))
    )
    histogram_df = materialize(
        df.groupBy(stratum_col, "_octave").agg(count("*").alias("rows"))
    )

    stratum_window = Window.partitionBy(stratum_col)
    stratum_count = F.sum("rows").over(stratum_window)
    total_count = histogram_df.agg(F.sum("rows")).scalar()
    allocation = call_function(
        "div", stratum_count * sample_size + total_count - 1, total_count
    )
    quotas_df = (
        histogram_df.select(
            stratum_col,
            "_octave",
            stratum_count.alias("_members"),
            least(stratum_count, allocation).alias("_quota"),
            (F.sum("rows").over(stratum_window.orderBy("_octave")) - col("rows")).alias(
                "lower"
            ),
        )
        .filter(col("lower") < col("_quota"))
        .groupBy(stratum_col, "_members", "_quota")
        .agg(F.max("_octave").alias("_last_octave"))
    )
    candidates_df = lookup_join(
        df,
        quotas_df,
        [stratum_col],
        spread_by=[key],
        how="inner",
        condition=col("_octave") <= col("_last_octave"),
        match_nulls=True,
    )
    return (
        candidates_df.withColumn(
            "_place", row_number().over(stratum_window.orderBy("_lot", key))
        )
        .filter(col("_place") <= col("_quota"))
        .withColumn("sample_weight", col("_members") / col("_quota"))
        .drop("_lot", "_octave", "_members", "_quota", "_last_octave", "_place")
    )
