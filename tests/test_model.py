"""Tests for feed cleaning and merging against a hand-computed example."""

from datetime import datetime

import pytest
from pyspark.sql.functions import desc, lit, xxhash64

from martloom.feeds import CATALOG, INVENTORY, SALES, InputError
from martloom.model.datasets import build_datasets, clean_feeds, count_rows, merge_feeds
from martloom.model.sales import clean_sales
from martloom.operators.key_filter import KeyFilter
from martloom.reports.dashboard import Selection, inventory_health, monthly_revenue
from tests.support import worked_example as example
from tests.support.compare import assert_frames_equal
from tests.support.tables import frame, make_raw_feed_df


@pytest.fixture(scope="module")
def raw(spark):
    return {
        "catalog": make_raw_feed_df(spark, CATALOG, example.CATALOG_TEXT),
        "sales": make_raw_feed_df(spark, SALES, example.SALES_TEXT),
        "inventory": make_raw_feed_df(spark, INVENTORY, example.INVENTORY_TEXT),
    }


@pytest.fixture(scope="module")
def datasets(raw):
    return build_datasets(raw)


def test_product_metrics_and_row_counts(datasets):
    assert (
        example.collect_product_metrics(datasets["unified_products"])
        == example.EXPECTED_PRODUCTS
    )
    assert count_rows(datasets) == example.EXPECTED_COUNTS


def test_transactions_retain_sales_without_catalog_match(datasets):
    transactions_df = datasets["unified_transactions"].select(
        "transaction_id", "net_revenue", "sale_quarter", "unit_cost", "is_active"
    )
    assert sorted(transactions_df.collect()) == [
        ("T1", 90, "Q1 2024", 4, True),
        ("T2", 60, "Q2 2024", 4, True),
        ("T3", 8, None, None, True),
        ("T4", 0, "Q1 2024", 2, True),
        ("T5", 20, "Q1 2024", None, None),
    ]


def test_product_metrics_are_independent_of_physical_row_order(raw):
    shuffled_feeds = {
        name: df.repartition(3).sortWithinPartitions(desc("src_order"))
        for name, df in raw.items()
    }
    products_df = merge_feeds(clean_feeds(shuffled_feeds))["unified_products"]
    assert example.collect_product_metrics(products_df) == example.EXPECTED_PRODUCTS


@pytest.mark.parametrize(
    ("feed", "column"),
    [("catalog", "supplier"), ("sales", "units_sold"), ("inventory", "reorder_point")],
)
def test_missing_required_column_raises_error_with_column_name(raw, feed, column):
    with pytest.raises(InputError, match=f"{feed} lacks required columns: {column}"):
        build_datasets(raw | {feed: raw[feed].drop(column)})


def test_extra_columns_pass_through_and_missing_optional_columns_are_null(raw):
    extended_feeds = {
        name: df.withColumn("lot. no", lit("x")) for name, df in raw.items()
    }
    extended_feeds["sales"] = (
        extended_feeds["sales"].drop("currency").withColumn("category", lit("own"))
    )
    datasets = build_datasets(extended_feeds)
    assert [df.first()["lot. no"] for df in datasets.values()] == ["x"] * 5
    sale = datasets["unified_transactions"].first()
    assert (sale.currency, sale.category, sale.sales_category) == (None, None, "own")


def test_clean_sales_uses_custom_date_formats(spark):
    sales_df = make_raw_feed_df(spark, SALES, "transaction_id,sale_date\nT1,05/03/2024")
    assert clean_sales(sales_df).first().sale_date is None
    assert clean_sales(
        sales_df, date_formats=["dd/MM/yyyy"]
    ).first().sale_date == datetime(2024, 3, 5)


def test_selection_ignores_unset_filters(datasets):
    products_df = datasets["unified_products"]
    selections = [Selection(), Selection(is_active=False), Selection(categories=[])]
    assert [selection.apply(products_df).count() for selection in selections] == [
        4,
        1,
        0,
    ]


def test_reports_are_sorted_in_display_order(datasets):
    health_rows = inventory_health(datasets["unified_products"]).collect()
    assert [row.any_stock_out for row in health_rows] == [True, True, False, None]
    revenue_rows = monthly_revenue(datasets["unified_transactions"]).collect()
    assert revenue_rows == [
        ("2024-01", 110),
        ("2024-03", 0),
        ("2024-04", 60),
        (None, 8),
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("words", [1, 2**19])
def test_cleaning_stored_sales_is_independent_of_key_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr("martloom.operators.key_filter._MOST_WORDS", words)
    transaction_ids = [None, None, None, *(f"T{n % 700}" for n in range(1000))]
    rows = [
        {"src_order": -n, "transaction_id": key, "units_sold": str(n if n % 9 else -n)}
        for n, key in enumerate(transaction_ids)
    ]
    sales_df = frame(spark, "sales_extract", rows)
    assert_frames_equal(clean_sales(sales_df, stored=True), clean_sales(sales_df))


def test_key_filter_separates_unique_keys_from_duplicates(spark):
    df = spark.range(5000).union(spark.range(50))
    key_hash = xxhash64("id")
    duplicate_filter = KeyFilter.of_repeats(df, key_hash)
    assert_frames_equal(duplicate_filter.possible(df, key_hash), df.filter("id < 50"))
    assert_frames_equal(duplicate_filter.ruled_out(df, key_hash), df.filter("id >= 50"))
