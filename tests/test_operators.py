"""Tests comparing the generic operators with naive, non-scalable reference implementations."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import date
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    greatest,
    lag,
    lead,
    lit,
    rank,
    row_number,
    spark_partition_id,
    struct,
)

from martloom.operators import ordered
from martloom.operators.as_of import as_of_join
from martloom.operators.components import connected_components
from martloom.operators.first_rows import keep_first
from martloom.operators.joins import get_hot_key_salt_counts, lookup_join
from martloom.operators.literals import literal_table
from martloom.operators.loads import split_into_batches
from martloom.operators.order_statistics import exact_medians, with_rank
from martloom.operators.sampling import stratified_sample
from martloom.operators.series import explode_periods, fill_gaps
from martloom.session import temporary_settings
from tests.support.compare import assert_frames_equal, assert_rows_equal

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with a hot key (a third of rows), null keys, null values and many ties."""
    rng = Random(3)
    keys = ["hot"] * 100 + [None] * 10 + [f"k{n}" for n in range(190)]
    rows = [(n, rng.choice(keys), rng.choice([None, *range(12)])) for n in range(900)]
    return literal_table(spark, rows, "id long, key string, value long")


def test_keep_first_treats_nulls_as_one_key(skewed):
    first_by_key = {row.key: row for row in reversed(skewed.collect())}
    assert_rows_equal(
        keep_first(skewed.repartition(5), ["key"], ["id"]).collect(),
        first_by_key.values(),
    )


@pytest.mark.parametrize(("how", "nulls"), [("left", False), ("inner", True)])
def test_salted_join_matches_unsalted_join(spark, skewed, how, nulls):
    labels = [("hot", "a"), ("hot", "b"), (None, "c"), ("k1", "d"), ("unused", "e")]
    lookup_df = literal_table(spark, labels, "key string, label string")
    join_condition = (
        skewed.key.eqNullSafe(lookup_df.key) if nulls else skewed.key == lookup_df.key
    )
    salted_df = lookup_join(
        skewed, lookup_df, ["key"], spread_by=["id"], how=how, match_nulls=nulls
    )
    assert_frames_equal(
        salted_df, skewed.join(lookup_df, join_condition, how).drop(lookup_df.key)
    )


def test_salted_join_splits_only_hot_key_across_partitions(skewed):
    assert len(get_hot_key_salt_counts(skewed, ["key"])) == 1
    joined_df = lookup_join(
        skewed, skewed.groupBy("key").count(), ["key"], spread_by=["id"]
    )
    key_partitions = joined_df.select("key", "count", spark_partition_id()).collect()
    partitions_per_key = Counter(row.key for row in set(key_partitions))
    assert [key for key, count in partitions_per_key.items() if count > 1] == ["hot"]


def test_hot_key_is_detected_from_sample_of_large_table(spark):
    df = spark.range(300_000_000).select(greatest("id", lit(100_000_000)).alias("key"))
    (salt_count,) = get_hot_key_salt_counts(df, ["key"]).values()
    assert salt_count == math.ceil(8 / 3 * 4)


def test_number_of_detected_hot_keys_is_not_capped(spark):
    df = spark.range(3000, numPartitions=1).select((col("id") % 1500).alias("key"))
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "2000",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
    }
    with temporary_settings(spark, shuffle_conf):
        assert len(get_hot_key_salt_counts(df, ["key"])) == 1500


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize(
    ("block_size", "small"), [(None, "1g"), (None, -1), (1, -1), (50, -1)]
)
def test_ordered_operators_match_native_window_functions(
    spark, skewed, keys, block_size, small
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", small)
    value, order_by = col("value"), ["id"]
    block = block_size and floor(col("id") / block_size)
    aggregates = {
        "before": ordered.sum_preceding(value),
        "overall": ordered.sum_overall(value),
        "highest": ordered.max_preceding(value),
        "previous": ordered.max_preceding(struct("id", value)),
        "next": ordered.lead_increasing(struct("id", value)),
    }
    result_df = ordered.with_window_aggregates(
        skewed, keys, order_by, aggregates, block
    )
    result_df = ordered.with_row_number(result_df, keys, order_by, "position", block)

    window = Window.partitionBy(*keys).orderBy(*order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "*",
        coalesce(F.sum(value).over(preceding_window), lit(0)),
        F.sum(value).over(Window.partitionBy(*keys)),
        F.max(value).over(preceding_window),
        lag(struct("id", value)).over(window),
        lead(struct("id", value)).over(window),
        row_number().over(window),
    )
    assert_rows_equal(result_df.collect(), expected_df.collect())


def test_ties_get_same_rank(skewed):
    non_null_df = skewed.dropna(subset="value")
    native_rank = rank().over(Window.partitionBy("key").orderBy(desc("value")))
    ranked_df = with_rank(non_null_df, ["key"], "value", "rank", spread_by=["id"])
    assert_rows_equal(
        ranked_df.collect(), non_null_df.withColumn("rank", native_rank).collect()
    )


def test_exact_medians(skewed):
    values_by_key = defaultdict(list)
    for row in skewed.dropna(subset="value").collect():
        values_by_key[row.key].append(row.value)
    expected = [
        (key, len(values), float(statistics.median(values)))
        for key, values in values_by_key.items()
    ]
    assert_rows_equal(exact_medians(skewed, ["key"], "value").collect(), expected)


@pytest.mark.parametrize("short_history", [0, 100])
def test_as_of_join_with_single_or_multiple_time_buckets(spark, skewed, short_history):
    periods = [("hot", None, 3, "a"), ("hot", 3, 8, None), ("hot", 8, None, "c")]
    periods += [("k1", 5, None, "d"), (None, None, None, "e")]
    versions_df = literal_table(
        spark, periods, "key string, valid_from long, valid_to long, v string"
    )

    def get_expected_value(row):
        if row.key is None or row.value is None:
            return None
        candidates = [
            v
            for key, start, _, v in periods
            if key == row.key and (start or 0) <= row.value
        ]
        return candidates[-1] if candidates else None

    joined_df = as_of_join(
        skewed,
        versions_df,
        "key",
        "value",
        spread_by=["id"],
        short_history=short_history,
    )
    assert_rows_equal(
        joined_df.collect(),
        [(*row, get_expected_value(row)) for row in skewed.collect()],
    )


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    chain = Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((199, n) for n in range(100, 130)),
        (7, 7),
        (500, 500),
    ]
    edges += [(300, 301), (301, 302), (302, 300), (301, 300)]
    expected = [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in (199, *range(101, 130))
    ]
    roots_df = connected_components(literal_table(spark, edges, "one int, other int"))
    assert_rows_equal(roots_df.collect(), [*expected, (301, 300), (302, 300)])


@pytest.mark.parametrize("size", [50, 5000])
def test_stratified_sample_meets_exact_quotas_regardless_of_partitioning(skewed, size):
    sampled_rows = stratified_sample(skewed, "value", "id", size, seed=1).collect()
    stratum_sizes = Counter(row.value for row in skewed.collect())
    quotas = {
        value: min(count, math.ceil(size * count / 900))
        for value, count in stratum_sizes.items()
    }
    assert Counter(row.value for row in sampled_rows) == quotas
    assert all(
        row.sample_weight == stratum_sizes[row.value] / quotas[row.value]
        for row in sampled_rows
    )
    resampled_df = stratified_sample(skewed.repartition(3), "value", "id", size, seed=1)
    assert_rows_equal(resampled_df.collect(), sampled_rows)


def test_fill_gaps(spark):
    series_df = literal_table(
        spark, [("a", 1, 5), (None, 3, 7)], "key string, month int, n long"
    )
    expected_per_key_start = [("a", 1, 5), ("a", 2, 0), ("a", 3, 0), (None, 3, 7)]
    assert_rows_equal(
        fill_gaps(series_df, ["key"], "month").collect(), expected_per_key_start
    )
    filled_df = fill_gaps(series_df, ["key"], "month", common_start=True)
    assert_rows_equal(
        filled_df.collect(), [*expected_per_key_start, (None, 1, 0), (None, 2, 0)]
    )


def test_explode_periods_distributes_far_future_range_across_partitions(spark):
    start_date = date(2025, 1, 1)
    end_date = date(9999, 12, 31)
    range_df = literal_table(spark, [(start_date, end_date)], "first date, last date")
    by_partition = explode_periods(range_df, "first", "last", "day").groupBy(
        spark_partition_id()
    )
    _, row_counts, max_dates = zip(
        *by_partition.agg(F.count("*"), F.max("day")).collect()
    )
    assert (sum(row_counts), max(max_dates)) == (
        (end_date - start_date).days + 1,
        end_date,
    )
    assert max(row_counts) < sum(row_counts) / 4


def test_batches_cover_every_row_once_and_in_order(skewed):
    batches = split_into_batches(skewed, col("id"), 7)
    assert len(batches) == 7
    assert [
        row.id for batch_df in batches.values() for row in batch_df.collect()
    ] == list(range(900))
    assert split_into_batches(skewed.limit(0), col("id"), 3) == {}
