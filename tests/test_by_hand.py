"""Test reports and audits on small raw inputs against hand-calculated expected values."""

import math
from datetime import date, timedelta
from decimal import Decimal
from random import Random

import pytest

from martloom.ready_made import QUERIES
from tests.support.compare import assert_rows_equal
from tests.support.tables import rows_of, write_tables

# Simulates a barcode mistakenly entered in a monetary column.
OUTLIER_VALUE = "400638133393100017"

STOCK_COUNTS_CSV = f"""
    product_code,warehouse,last_counted_date,stock_on_hand,stock_value_usd
    A,W,2025-01-05,0,{OUTLIER_VALUE}
    A,W,2025-01-20,2,{OUTLIER_VALUE}
    A,W,2025-03-01,0,12.34
    B,W,2025-01-31,5,
    B,X,2025-04-01,1,3
"""


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(name, **csv_by_table):
        tables = {
            table: [
                {"transaction_id": str(n), "count_id": n} | row
                for n, row in enumerate(rows_of(csv_text))
            ]
            for table, csv_text in csv_by_table.items()
        }
        return QUERIES[name](spark, write_tables(tmp_path, **tables)).collect()

    return run_query


def test_month_end_stock_is_unaffected_by_outlier_after_correction(answer):
    expected = [
        ("W", "2025-01", 2, 0, 0, 7.0, float(OUTLIER_VALUE)),
        ("W", "2025-02", 2, 2, 0, 7.0, float(OUTLIER_VALUE)),
        ("W", "2025-03", 2, 1, 1, 5.0, 12.34),
        ("W", "2025-04", 2, 2, 1, 5.0, 12.34),
        ("X", "2025-04", 1, 0, 0, 1.0, 3.0),
    ]
    assert_rows_equal(
        answer("month_end_stock", inventory_counts=STOCK_COUNTS_CSV), expected
    )


def test_stock_out_includes_only_sales_within_its_date_range(answer):
    sales_csv = f"""
        product_code,sale_date,units_sold,net_revenue
        A,2025-02-01,1,{OUTLIER_VALUE}
        A,2025-03-01,2,12.34
    """
    demand = answer(
        "sales_during_stock_outs",
        inventory_counts=STOCK_COUNTS_CSV,
        sales_extract=sales_csv,
    )
    assert [row[4:] for row in sorted(demand)] == [(0, 0, 0), (1, 2, 12.34)]


def test_reconciliation_assigns_each_row_to_exactly_one_bucket(answer):
    sales_csv = f"""
        transaction_id,product_code,sale_date,units_sold,net_revenue
        T1,A,2025-01-02,-1,5
        T1,A,2025-01-03,1,{OUTLIER_VALUE}
        T1,A,2025-01-04,1,12.34
        T2,Z,2025-01-05,1,7
        T3,,,1,2
    """
    expected = [
        ("2025-01", "return", 1, 5.0),
        ("2025-01", "product", 1, float(OUTLIER_VALUE)),
        ("2025-01", "duplicate", 1, 12.34),
        ("2025-01", "unlisted", 1, 7.0),
        (None, "no_code", 1, 2.0),
    ]
    tables = {"sales_extract": sales_csv, "catalog_extract": "product_code\nA"}
    assert_rows_equal(answer("revenue_reconciliation", **tables), expected)


def test_large_totals_match_exact_decimal_sums(answer):
    rng = Random(2)
    lines = ["product_code,region,units_sold"]
    expected = {}
    for product in map(str, range(100)):
        units = [Decimal(rng.randrange(10**14)) for _ in range(3)]
        units += [Decimal(rng.randrange(10**6)) / 1000 for _ in range(6)]
        lines += [f"{product},{n % 3},{amount}" for n, amount in enumerate(units)]
        expected[product] = float(sum(units))
    totals = answer("sales_by_product", sales_extract="\n".join(lines))
    assert {row.product_code: row.total_units_sold for row in totals} == expected


def test_category_growth_fills_missing_months_and_resets_ytd(answer):
    sales_csv = """
        product_code,sale_date,net_revenue
        A,2023-12-31,10
        A,2024-01-01,30
        A,2024-12-05,25
    """
    catalog_csv = "product_code,category\nA,Garden"
    months = sorted(
        answer("category_growth", sales_extract=sales_csv, catalog_extract=catalog_csv)
    )
    assert len(months) == 13
    assert [row[1:] for row in (*months[:3], months[-1])] == [
        ("2023-12", 10, None, None, 10),
        ("2024-01", 30, 3, None, 30),
        ("2024-02", 0, 0, None, 30),
        ("2024-12", 25, None, 2.5, 55),
    ]


def test_cohort_average_includes_unsold_products(answer):
    catalog_csv = (
        "product_code,launch_date\nA,2024-01-31\nB,2024-03-01\nC,2024-02-10\nD,"
    )
    sales_csv = """
        product_code,sale_date,net_revenue
        A,2024-02-01,10
        B,2024-04-30,20
        B,2024-02-28,6
        D,2024-02-28,99
    """
    cohorts = answer(
        "launch_cohorts", sales_extract=sales_csv, catalog_extract=catalog_csv
    )
    assert sorted(cohorts) == [
        ("Q1 2024", -1, 3, 1, 6, 2),
        ("Q1 2024", 1, 3, 2, 30, 10),
    ]


def test_day_without_sales_is_anomalous_against_weekday_baseline(answer):
    mondays = [date(2025, 1, 6) + timedelta(weeks=week) for week in range(8)]
    lines = [
        "region,sale_date",
        *(f"North,{day}" for day in mondays * 15),
        "North,2025-03-04",
    ]
    assert sorted(answer("daily_sales_anomalies", sales_extract="\n".join(lines))) == [
        ("North", date(2025, 3, 3), 0, 15, -3.75, True),
        ("North", date(2025, 3, 4), 1, 0, 1, False),
    ]


def test_suggested_reorder_point_includes_days_without_sales(answer):
    sales_csv = "product_code,sale_date,units_sold\nA,2025-06-27,4\nA,2025-06-29,4\nA,2025-07-01,99"
    stock_csv = "product_code,warehouse,reorder_point\nA,W,10\nA,W,15\nA,X,5"
    review = answer(
        "reorder_point_review", sales_extract=sales_csv, inventory_extract=stock_csv
    )
    assert_rows_equal(
        review, [("A", 4, 2.0, 2.0, 28 + 1.645 * 2 * math.sqrt(14), 20.0)]
    )


def test_price_index_scales_to_thousands_of_months(answer):
    lines = [f"A,{1000 + n}-01-01,{10 + n}" for n in range(5000)]
    sales_csv = "\n".join(["product_code,sale_date,unit_price", *lines])
    index = [
        row.price_index
        for row in sorted(answer("monthly_price_index", sales_extract=sales_csv))
    ]
    assert index == pytest.approx([100 + 10 * n for n in range(5000)])
