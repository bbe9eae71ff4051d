"""Fact-to-lookup joins that handle skew by salting hot keys."""

import json
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    from_json,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from martloom.operators.sizing import (
    estimated_bytes,
    fits_broadcast,
    shuffle_partitions,
)

# Salt buckets are hash-partitioned. Small buckets keep partitions balanced when several collide.
_SALT_BUCKETS_PER_PARTITION = 4

_SKEW_SAMPLE_BYTES = 1024**3
_MIN_SKEW_SAMPLE_FRACTION = 0.001


def lookup_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    match_nulls: bool = False,
    census: DataFrame | None = None,
    known_small: bool = False,
) -> DataFrame:
    """Join `facts_df` to `lookup_df` on `join_keys`, using a left or inner join.

    A lookup within the session's broadcast threshold is left for Spark to broadcast. Otherwise,
    keys are counted and each hot key is salted into a number of buckets proportional to its share
    of the rows. Only the lookup rows of hot keys are replicated across buckets. AQE skew join
    handling cannot replace this: it skips joins whose lookup side is already partitioned by the
    join key, as a deduplicated or aggregated table is.

    Args:
        spread_by: Fact columns that distinguish rows with the same key. The salt is derived from
            their hash, so it is deterministic across task retries.
        condition: An additional join predicate.
        match_nulls: Whether to compare join keys with null-safe equality.
        census: A DataFrame that is cheaper to read than `facts_df` and has a similar key
            distribution. It is only used to detect skew and never changes the result.
        known_small: Whether the caller has verified that `lookup_df` is small enough to broadcast.
    """
    can_broadcast = known_small or fits_broadcast(lookup_df)
    if known_small:
        lookup_df = broadcast(lookup_df)
    join_keys = list(join_keys)
    salt_counts = (
        {}
        if can_broadcast
        else get_hot_key_salt_counts(facts_df if census is None else census, join_keys)
    )
    if salt_counts:
        salt = pmod(xxhash64(*spread_by), col("_slices")).cast("int")
        exploded_salt = explode(sequence(lit(0), col("_slices") - 1))
        facts_df = _add_salt(facts_df, join_keys, salt_counts, salt)
        lookup_df = _add_salt(lookup_df, join_keys, salt_counts, exploded_salt)
        join_keys.append("_salt")

    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    predicates = [
        col(key).eqNullSafe(col(alias)) if match_nulls else col(key) == col(alias)
        for key, alias in key_aliases.items()
    ]
    if condition is not None:
        predicates.append(condition)
    joined_df = facts_df.join(
        lookup_df.withColumnsRenamed(key_aliases), reduce(and_, predicates), how
    )
    return joined_df.drop("_salt", *key_aliases.values())


def get_hot_key_salt_counts(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each hot key to its number of salt buckets.

    A key is hot if it has more rows than an average shuffle partition. There are fewer hot keys
    than partitions and only their hashes are collected, so the result is small regardless of key
    length. Large inputs are sampled, which is enough to detect hot keys. The join itself still
    processes every row.
    """
    if (size_bytes := estimated_bytes(df)) > _SKEW_SAMPLE_BYTES:
        df = df.sample(
            max(_SKEW_SAMPLE_BYTES / size_bytes, _MIN_SKEW_SAMPLE_FRACTION), seed=0
        )
    num_partitions = shuffle_partitions(df.sparkSession)
    key_counts_df = df.groupBy(_key_hash(keys).alias("key_hash")).agg(
        count("*").alias("rows")
    )
    skew_ratio = (
        col("rows") * num_partitions / key_counts_df.agg(F.sum("rows")).scalar()
    )
    salt_counts_df = key_counts_df.select(
        "key_hash", ceil(skew_ratio * _SALT_BUCKETS_PER_PARTITION).alias("slices")
    )
    return dict(
        salt_counts_df.filter(col("slices") > _SALT_BUCKETS_PER_PARTITION).collect()
    )


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys)


def _add_salt(
    df: DataFrame, keys: Sequence[str], salt_counts: dict[int, int], salt: Column
) -> DataFrame:
    entries = explode(from_json(lit(json.dumps(salt_counts)), "map<string, int>"))
    hot_keys_df = (
        df.sparkSession.range(1, numPartitions=1)
        .select(entries.alias("_key_hash", "_slices"))
        .withColumn("_key_hash", col("_key_hash").cast("long"))
    )
    return (
        df.join(broadcast(hot_keys_df), _key_hash(keys) == col("_key_hash"), "left")
        .withColumn("_slices", coalesce("_slices", lit(1)))
        .withColumn("_salt", salt)
        .drop("_key_hash", "_slices")
    )
