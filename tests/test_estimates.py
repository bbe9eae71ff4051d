"""Test estimates against exact results and held-out outcomes, and check for data leakage."""

from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from martloom import plain_sql
from martloom.estimates import forecast, imputation, pricing, queries, risks, segments
from martloom.history.queries import stock_readings
from martloom.model.extracts import Extracts
from martloom.operators.literals import literal_table
from martloom.storage.scratch import materialize
from tests.support.compare import assert_frames_equal, assert_rows_equal, run_sql


def run_reference_sql(name, data_dir):
    return run_sql(plain_sql.build_statement(name), data_dir)


def area_under_curve(scores, labels):
    labels = labels.astype(bool)
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def awkward_sales(spark, awkward_dir):
    return materialize(Extracts(spark, awkward_dir).sales)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    sales_by_group = defaultdict(list)
    for sale in run_reference_sql("sales_clean", data_dir).to_pylist():
        region = sale["region"]
        month = sale["sale_year_month"]
        grains = [
            ("region_month", region, month),
            ("region", region, None),
            ("month", None, month),
        ]
        for group in (*grains, ("all", None, None)):
            sales_by_group[group].append(sale)
    estimates = {
        row[:3]: row
        for row in queries.approx_distinct_coverage(spark, data_dir).collect()
    }
    assert estimates.keys() == sales_by_group.keys()
    for group, sales in sales_by_group.items():
        assert estimates[group].sales_count == len(sales)
        for estimate_col, source_col in (
            ("products", "product_code"),
            ("reps", "sales_rep"),
        ):
            exact_count = len({sale[source_col] for sale in sales} - {None})
            assert estimates[group][estimate_col] == pytest.approx(
                exact_count, rel=0.05
            )


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    revenues_by_category = defaultdict(list)
    for sale in run_reference_sql("unified_transactions", data_dir).to_pylist():
        if sale["net_revenue"] is not None:
            revenues_by_category[sale["category"]].append(sale["net_revenue"])
    quantiles = queries.approx_revenue_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 5 * len(revenues_by_category)
    for category, percentile, count, value in quantiles:
        revenues = np.array(revenues_by_category[category])
        assert count == len(revenues) and value in revenues
        assert (revenues < value).sum() <= (percentile / 100 + 0.005) * count + 1
        assert (revenues <= value).sum() >= (percentile / 100 - 0.005) * count - 1


def test_finds_all_heavy_hitter_products(spark, data_dir):
    counts = Counter(
        run_reference_sql("typed_sales", data_dir)["product_code"]
        .drop_null()
        .to_pylist()
    )
    estimates = queries.approx_heavy_products(spark, data_dir).collect()
    heavy_hitters = {
        code for code, count in counts.items() if count >= 0.005 * counts.total()
    }
    assert heavy_hitters and heavy_hitters <= {row.product_code for row in estimates}
    for code, estimate, total_count in estimates:
        assert total_count == counts.total() and counts[code] >= 0.003 * total_count
        assert abs(estimate - counts[code]) <= 0.001 * total_count


def test_sample_is_representative_of_regions_and_categories(spark, data_dir):
    sample = queries.transaction_sample(spark, data_dir).toPandas()
    population = run_reference_sql("unified_transactions", data_dir).to_pandas()
    assert len(sample.merge(population)) == len(sample) >= min(len(population), 10_000)
    assert sample.sample_weight.sum() == pytest.approx(len(population))
    for column in ("region", "category"):
        weights = sample.sample_weight.groupby(sample[column].fillna("none")).sum()
        error = weights.sub(
            population[column].fillna("none").value_counts(), fill_value=0
        )
        assert error.abs().max() <= 0.03 * len(population)


def test_price_index_matches_least_squares_fit(spark, data_dir):
    sales = (
        run_reference_sql("sales_clean", data_dir)
        .to_pandas()
        .dropna(subset=["product_code", "sale_date"])
    )
    sales = sales[sales.unit_price > 0]
    design = pd.get_dummies(sales.sale_year_month, dtype=float).assign(
        y=np.log(sales.unit_price)
    )
    design -= design.groupby(sales.product_code).transform("mean")
    effects = np.linalg.lstsq(design.iloc[:, 1:-1], design.y)[0]
    index = sorted(queries.monthly_price_index(spark, data_dir).collect())
    assert [row[:2] for row in index] == sorted(Counter(sales.sale_year_month).items())
    assert [row.price_index for row in index] == pytest.approx(
        [100, *(100 * np.exp(effects))]
    )


def test_price_index_is_null_for_months_disconnected_from_base_month(spark):
    prices = [
        ("A", 1, 10),
        ("A", 3, 20),
        ("B", 3, 4),
        ("B", 2, 3),
        ("C", 4, 1),
        ("C", 5, 2),
    ]
    sales_df = literal_table(
        spark,
        [(code, datetime(2025, month, 9), price) for code, month, price in prices],
        "product_code string, sale_date timestamp_ntz, unit_price double",
    )
    index = [
        row.price_index
        for row in sorted(pricing.monthly_price_index(sales_df).collect())
    ]
    assert index == pytest.approx([100, 150, 200, None, None])


def test_segments_form_compact_clusters(spark, medium_dir):
    products = (
        run_reference_sql("unified_products", medium_dir).to_pandas().query("has_sales")
    )
    members = queries.product_segments(spark, medium_dir).toPandas().merge(products)
    log_features = np.log1p(members[list(segments.FEATURES)].fillna(0).clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(members.segment).mean()
    distances = np.linalg.norm(
        scaled_features.values[:, None] - centroids.values, axis=2
    )

    assert len(members) == len(products) and list(centroids.index) == [1, 2, 3, 4, 5, 6]
    assert members.distance.values == pytest.approx(
        distances[members.index, members.segment - 1]
    )
    assert (distances.argmin(axis=1) + 1 == members.segment).mean() >= 0.95
    assert (members.distance**2).mean() <= 1.6


def test_segments_are_independent_of_partitioning(spark, awkward_dir):
    products_df = materialize(Extracts(spark, awkward_dir).product_figures)
    products_df = products_df.withColumn("avg_unit_price", lit(0.1))
    assert_frames_equal(
        *map(segments.product_segments, (products_df, products_df.repartition(5)))
    )


@pytest.mark.parametrize("revenues", [[], [5.0, 5.0], [9.0, 5.0, 5.0]])
def test_handles_fewer_distinct_feature_vectors_than_segments(spark, revenues):
    rows = [
        (f"P{n}", True, revenue, None, -1.0, 3.0) for n, revenue in enumerate(revenues)
    ]
    feature_ddl = ", ".join(f"{name} double" for name in segments.FEATURES)
    products_df = literal_table(
        spark, rows, f"product_code string, has_sales boolean, {feature_ddl}"
    )
    expected = [
        (f"P{n}", 1 + (revenue < max(revenues)), 0.0)
        for n, revenue in enumerate(revenues)
    ]
    assert_rows_equal(segments.product_segments(products_df).collect(), expected)


def test_forecast_outperforms_naive_baseline(spark, medium_dir):
    forecasts = queries.demand_forecast(spark, medium_dir).toPandas()
    errors = (
        forecasts[["forecast_units", "baseline_units"]]
        .sub(forecasts.actual_units, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_units < errors.baseline_units
    assert forecasts.forecast_units.sum() == pytest.approx(
        forecasts.actual_units.sum(), rel=0.3
    )


def test_forecast_reports_actuals_without_leaking_future_sales(awkward_sales):
    origin = date(2025, 6, 2)
    units = defaultdict(float)
    for sale in awkward_sales.dropna(subset=["product_code", "sale_date"]).collect():
        units[sale.product_code, (sale.sale_date.date() - origin).days // 7] += (
            sale.units_sold or 0
        )
    expected = [
        (code, date(2025, 6, 2 + 7 * week), units[code, week], units[code, -1])
        for code in {code for code, week in units if week < 0}
        for week in range(4)
    ]
    forecast_df = forecast.forecast_demand(awkward_sales, origin)
    assert_rows_equal(forecast_df.drop("forecast_units").collect(), expected)
    assert all(0 <= row.forecast_units < np.inf for row in forecast_df.collect())
    history_only_df = forecast.forecast_demand(
        awkward_sales.where(col("sale_date") < origin), origin
    )
    assert_frames_equal(
        history_only_df.drop("actual_units"), forecast_df.drop("actual_units")
    )


def test_region_imputation_is_accurate_on_held_out_sales(spark, medium_dir):
    held_out = (
        queries.impute_region(spark, medium_dir).toPandas().query("row_role == 'test'")
    )
    assert (
        len(held_out) >= 1000
        and (held_out.region == held_out.predicted_region).mean() >= 0.8
    )


def test_region_imputation_trains_only_on_labels_before_cutoff(awkward_sales):
    cutoff = date(2025, 4, 1)
    is_held_out = ~col("region").isin("Unknown", "") & ~(
        col("sale_date") < cutoff
    ).eqNullSafe(True)
    masked_df = awkward_sales.withColumn(
        "region", when(is_held_out, "?").otherwise(col("region"))
    )
    imputed_df, masked_imputed_df = (
        imputation.impute_region(df, cutoff) for df in (awkward_sales, masked_df)
    )
    assert_frames_equal(masked_imputed_df.drop("region"), imputed_df.drop("region"))
    assert all(
        row.predicted_region and 0 < row.confidence < 1 for row in imputed_df.collect()
    )
    untrained_rows = imputation.impute_region(awkward_sales, date(2000, 1, 1)).collect()
    assert {row[3:] for row in untrained_rows} == {(None, None)}


def test_cost_imputation_median_error_is_within_twenty_percent(spark, medium_dir):
    products = queries.impute_unit_cost(spark, medium_dir).toPandas()
    labeled = products[products.is_known]
    assert products.estimated_cost.between(0, np.inf, inclusive="neither").all()
    assert (labeled.estimated_cost / labeled.unit_cost - 1).abs().median() <= 0.2


def test_unit_cost_does_not_leak_into_its_own_estimate(spark, awkward_dir):
    products_df = materialize(Extracts(spark, awkward_dir).product_sales)
    estimates = []
    for cost in (None, 3.0, 9000.0):
        cost_col = when(col("product_code") == "ART-0", cost).otherwise(
            col("unit_cost")
        )
        rows = imputation.impute_unit_cost(
            products_df.withColumn("unit_cost", cost_col)
        ).collect()
        assert all(0 < row.estimated_cost < np.inf for row in rows)
        estimates += [row.estimated_cost for row in rows if row.product_code == "ART-0"]
    assert estimates == [estimates[0]] * 3


def test_return_risk_meets_auc_threshold_and_is_calibrated(spark, medium_dir):
    predictions = queries.return_risk(spark, medium_dir).toPandas()
    assert (
        area_under_curve(predictions.return_probability, predictions.is_return) >= 0.58
    )
    assert predictions.return_probability.mean() == pytest.approx(
        predictions.is_return.mean(), rel=0.35
    )


def test_return_risk_scores_all_recent_sales_after_spark_observation(
    spark, awkward_dir
):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    sales = (
        run_reference_sql("typed_sales", awkward_dir)
        .to_pandas()
        .dropna(subset=["sale_date", "units_sold"])
    )
    deduplicated = sales.sort_values("src_order").drop_duplicates("transaction_id")
    recent_sales = deduplicated[deduplicated.sale_date >= "2025-04-01"]
    predictions = queries.return_risk(spark, awkward_dir).collect()
    expected = zip(
        recent_sales.src_order, recent_sales.product_code, recent_sales.units_sold < 0
    )
    assert_rows_equal([row[:3] for row in predictions], expected)
    assert all(0 < row.return_probability < 1 for row in predictions)


def test_stock_out_risk_meets_auc_threshold_on_held_out_readings(spark, medium_dir):
    predictions = queries.stock_out_risk(spark, medium_dir).toPandas()
    labeled = predictions.dropna()
    assert predictions.risk.between(0, 1).all()
    assert area_under_curve(labeled.risk, labeled.next_stock_out) >= 0.75


def test_future_readings_do_not_leak_into_stock_out_risk(spark, awkward_dir):
    readings_df = materialize(stock_readings(spark, awkward_dir))
    cutoff = date(2025, 5, 1)
    is_before_june = col("count_day") < date(2025, 6, 1)
    full_scores, truncated_scores = (
        sorted(
            risks.predict_stock_out_risk(df, cutoff)
            .where(is_before_june)
            .drop("next_stock_out")
            .collect()
        )
        for df in (readings_df, readings_df.where(is_before_june))
    )
    assert [row[:3] for row in truncated_scores] == [row[:3] for row in full_scores]
    assert [row.risk for row in truncated_scores] == pytest.approx(
        [row.risk for row in full_scores]
    )
    assert {
        row.risk
        for row in risks.predict_stock_out_risk(readings_df, date(2000, 1, 1)).collect()
    } == {0.5}
