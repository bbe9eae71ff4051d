"""Imputation of regions and unit costs, the missing values that distort the dashboard most."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    lit,
    ln,
    lower,
    rint,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from martloom.functions.aggregates import MICROS_PER_UNIT, top_label_by_score
from martloom.functions.numbers import is_positive_finite
from martloom.functions.text import normalize_whitespace
from martloom.model.sales import UNKNOWN_REGION
from martloom.operators.joins import lookup_join
from martloom.storage.scratch import materialize

# Grouping keys of the peer groups used to estimate cost, from coarsest to finest.
_PEER_GROUPS = (("category",), ("category", "subcategory"))

# Pseudo-count given to the parent group's estimate when smoothing a group's mean.
_PRIOR_WEIGHT = 1


def impute_region(sales: DataFrame, test_from: date) -> DataFrame:
    """Predict the region for unlabelled sales and for a test set starting at `test_from`.

    Reps cover a territory, so the prediction is the most frequent region in the rep's labelled
    sales before `test_from`. Unseen reps fall back to the most frequent region in the training set.
    Confidence is the predicted region's share of those sales, with 1 added to the denominator.
    """
    row_role = (
        when(col("region").isin(UNKNOWN_REGION, ""), "imputed")
        .when(col("sale_date").cast("date") >= test_from, "test")
        .when(col("sale_date").isNotNull(), "train")
    )
    rep = normalize_whitespace(lower("sales_rep"))
    sales = materialize(
        sales.select(
            "transaction_id", row_role.alias("row_role"), "region", rep.alias("rep")
        )
    )

    def get_most_frequent_region(*keys: str) -> DataFrame:
        region_counts = (
            sales.filter(col("row_role") == "train").groupBy(*keys, "region").count()
        )
        prediction = struct(
            top_label_by_score("region", col("count"), "region").alias(
                "predicted_region"
            ),
            (F.max("count") / (F.sum("count") + 1)).alias("confidence"),
        )
        return region_counts.groupBy(*keys).agg(prediction.alias("guess"))

    inference_df = sales.filter(col("row_role") != "train")
    return (
        lookup_join(
            inference_df,
            get_most_frequent_region("rep"),
            ["rep"],
            spread_by=["transaction_id"],
        )
        .withColumn("guess", coalesce("guess", get_most_frequent_region().scalar()))
        .select("transaction_id", "row_role", "region", "guess.*")
    )


def impute_unit_cost(products: DataFrame) -> DataFrame:
    """Estimate every product's cost from its selling price and the markup of its peers.

    Products without a price fall back to the geometric mean cost of their peers. All means are
    leave-one-out, so products with known costs can be used to evaluate accuracy.
    """
    cost = col("unit_cost")
    price = col("avg_unit_price")
    log_cost = when(is_positive_finite(cost), ln(cost))
    log_price = when(is_positive_finite(price), ln(price))
    # Targets are rounded to whole millionths so that the leave-one-out subtraction is exact.
    targets = {"log_cost": log_cost, "log_markdown": log_cost - log_price}
    products = materialize(
        products.filter(col("product_code").isNotNull()).select(
            "product_code",
            *_PEER_GROUPS[-1],
            cost,
            log_price.alias("log_price"),
            *(
                rint(expr * MICROS_PER_UNIT).alias(name)
                for name, expr in targets.items()
            ),
        )
    )
    target_aggs = struct(
        *(
            struct(F.sum(c).alias("sum"), count(c).alias("count")).alias(c)
            for c in targets
        )
    )
    enriched_df = products
    for keys in _PEER_GROUPS:
        group_stats = products.groupBy(*keys).agg(
            target_aggs.alias(f"peers_{keys[-1]}")
        )
        enriched_df = lookup_join(
            enriched_df,
            group_stats,
            keys,
            spread_by=["product_code"],
            match_nulls=True,
            census=products,
        )
    log_estimate = coalesce(
        col("log_price") + _smoothed_peer_mean("log_markdown"),
        _smoothed_peer_mean("log_cost"),
    )
    return enriched_df.withColumn(
        "peers_all", products.agg(target_aggs).scalar()
    ).select(
        "product_code",
        cost,
        coalesce(cost > 0, lit(False)).alias("is_known"),
        exp(log_estimate).alias("estimated_cost"),
    )


def _smoothed_peer_mean(target_col: str) -> Column:
    """Return the leave-one-out peer mean of `target_col`, shrunk towards the parent groups."""

    def get_leave_one_out_stats(group: str) -> tuple[Column, Column]:
        stats = col(f"peers_{group}")[target_col]
        row_value = col(target_col)
        leave_one_out_sum = zeroifnull(stats["sum"]) - zeroifnull(row_value)
        return leave_one_out_sum, stats["count"] - row_value.isNotNull().cast("int")

    mean = try_divide(*get_leave_one_out_stats("all"))
    for keys in _PEER_GROUPS:
        peer_sum, peer_count = get_leave_one_out_stats(keys[-1])
        mean = (peer_sum + mean * _PRIOR_WEIGHT) / (peer_count + _PRIOR_WEIGHT)
    return mean / MICROS_PER_UNIT
