"""Single-pass approximate aggregations using fixed-size, mergeable sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
    xxhash64,
)

from martloom.functions.text import canonical_code

# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# This many counters keep the count error below 0.05% of the total row count.
_MAX_TRACKED_CODES = 10_000


def estimate_distinct_coverage(sales: DataFrame) -> DataFrame:
    """Estimate distinct active products and reps by region and month, including totals.

    HyperLogLog sketches are built once per region and month, then merged for the coarser grains.
    """

    def build_hll_sketch(col_name: str) -> Column:
        # Hash first because `hll_sketch_agg` ignores empty strings.
        return hll_sketch_agg(
            when(col(col_name).isNotNull(), xxhash64(col_name)), _HLL_PRECISION
        )

    grains = array(*map(lit, ("region_month", "region", "month", "all")))
    return (
        sales.groupBy("region", "sale_year_month")
        .agg(
            count("*").alias("sales_count"),
            build_hll_sketch("product_code").alias("products"),
            build_hll_sketch("sales_rep").alias("reps"),
        )
        .cube("region", "sale_year_month")
        .agg(
            get(grains, grouping_id().cast("int")).alias("grain"),
            F.sum("sales_count").alias("sales_count"),
            hll_sketch_estimate(hll_union_agg("products")).alias("products"),
            hll_sketch_estimate(hll_union_agg("reps")).alias("reps"),
        )
        .select("grain", "region", "sale_year_month", "sales_count", "products", "reps")
    )


def estimate_revenue_quantiles(
    transactions: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate net revenue quantiles per category, using observed values without interpolation."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantile_map = map_from_arrays(
        lit(list(percentiles)).cast("array<bigint>"), "quantiles"
    )
    return (
        transactions.groupBy("category")
        .agg(
            count("net_revenue").alias("sales_count"),
            percentile_approx("net_revenue", fractions, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .select("*", explode(quantile_map).alias("percentile", "net_revenue"))
        .select("category", "percentile", "sales_count", "net_revenue")
    )


def find_frequent_products(raw_sales: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Find canonical codes in roughly `min_share` or more of the rows, without shuffling rows."""
    code = canonical_code(col("product_code"))
    top_k = call_function(
        "approx_top_k", code, lit(math.ceil(2 / min_share)), lit(_MAX_TRACKED_CODES)
    )
    return (
        raw_sales.filter(col("product_code").isNotNull())
        .agg(top_k.alias("heaviest"), count("*").alias("total_rows"))
        .select(
            inline("heaviest").alias("product_code", "estimated_rows"), "total_rows"
        )
        .filter(col("estimated_rows") >= col("total_rows") * min_share)
    )
