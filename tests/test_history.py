"""Tests for revisions, late-arriving sales and exchange rates, including rebatched reruns."""

from datetime import date, datetime, timedelta

from pyspark.sql.functions import col

from martloom import plain_sql
from martloom.history import queries
from martloom.history.catalog import StoredCatalog
from martloom.history.late_sales import load_by_sale_month
from martloom.operators.literals import literal_table
from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.tables import read_rows, write_tables


def test_catalog_upsert_is_idempotent_across_batch_counts(spark, awkward_dir, folder):
    queries.catalog_upsert(spark, awkward_dir, folder.path, loads=5)
    catalog_df = queries.catalog_upsert(spark, awkward_dir, folder.path, loads=3)
    assert_matches_sql(
        catalog_df, plain_sql.build_statement("catalog_upsert"), awkward_dir
    )

    revisions = read_rows(awkward_dir, "catalog_revisions")
    null_code_ids = [
        row["revision_id"] for row in revisions if row["product_code"] is None
    ]
    quarantined = StoredCatalog(folder / "catalog").set_aside.read().collect()
    assert null_code_ids and sorted(row.revision_id for row in quarantined) == sorted(
        null_code_ids
    )


def test_no_op_revision_does_not_create_version(spark, tmp_path):
    cost_updates = [(1, "4.0"), (2, "5"), (2, "4"), (3, "6"), (4, "6.00"), (5, "4")]
    data_dir = write_tables(
        tmp_path,
        catalog_extract=[{"src_order": 1, "product_code": "A", "unit_cost": "4"}],
        catalog_revisions=[
            {
                "revision_id": revision_id,
                "received_at": datetime(2025, 1, day),
                "product_code": "a",
                "unit_cost": cost,
            }
            for revision_id, (day, cost) in enumerate(cost_updates)
        ],
    )
    versions_df = queries.catalog_versions(spark, data_dir)
    jan_3 = datetime(2025, 1, 3)
    jan_5 = datetime(2025, 1, 5)
    assert_rows_equal(
        versions_df.select(
            "version_no", "valid_from", "valid_to", "unit_cost"
        ).collect(),
        [(1, None, jan_3, 4.0), (2, jan_3, jan_5, 6.0), (3, jan_5, None, 4.0)],
    )


def test_late_batch_writes_only_affected_month_partitions(spark, folder):
    rows = [
        (1, "2025-01", datetime(2025, 1, 9)),
        (2, "2025-02", datetime(2025, 2, 9)),
        (3, None, datetime(2025, 2, 9)),
        (4, "2025-01", datetime(2025, 6, 1)),
    ]
    schema = "transaction_id int, sale_year_month string, received_at timestamp_ntz"
    sales_df = literal_table(spark, rows, schema)
    load_by_sale_month(sales_df.filter(col("transaction_id") != 4), folder)
    load_by_sale_month(sales_df, folder)
    assert_rows_equal(load_by_sale_month(sales_df, folder, loads=3).collect(), rows)

    _, _, late_batch_dir = folder.names()
    assert (folder / late_batch_dir).names() == ["_SUCCESS", "sale_year_month=2025-01"]


def test_restatement_includes_all_late_arriving_sales(spark, tmp_path, folder):
    base_sale = {"sale_date": "2025-01-05", "net_revenue": "10"}
    sales = [
        base_sale
        | {
            "src_order": n,
            "transaction_id": txn_id,
            "received_at": datetime(2025, 2, day),
        }
        for n, (txn_id, day) in enumerate(
            [(None, 3), ("last", 9), ("same day", 9), ("earlier", 1)]
        )
    ]
    for run, input_rows in enumerate([sales[:2], sales, sales]):
        data_dir = write_tables(tmp_path / str(run), sales_extract=input_rows)
        (row,) = queries.late_sales_restatement(spark, data_dir, folder.path).collect()
        assert row.restated_revenue == 10 * len(input_rows)


def test_historic_cost_lookup_handles_thousands_of_product_versions(spark, tmp_path):
    start = datetime(2024, 1, 1)
    revisions = [
        {
            "revision_id": n,
            "received_at": start + timedelta(hours=n),
            "unit_cost": str(n),
        }
        for n in range(5000)
    ]
    sales = [
        {
            "src_order": n,
            "transaction_id": str(n),
            "sale_date": str(start + timedelta(minutes=n)),
        }
        for n in range(-90, 310_000, 90)
    ]
    product = {"product_code": "A"}
    data_dir = write_tables(
        tmp_path,
        catalog_revisions=[row | product for row in revisions],
        sales_extract=[row | product for row in sales],
    )
    costs_df = queries.margin_at_historic_cost(spark, data_dir).select(
        "transaction_id", "unit_cost"
    )
    minute_offsets = [row["src_order"] for row in sales]
    expected = {str(n): min(n // 60, 4999) if n >= 0 else None for n in minute_offsets}
    assert dict(costs_df.collect()) == expected and costs_df.count() == len(sales)


def test_usd_conversion_uses_latest_valid_rate_as_of_sale_date(spark, tmp_path):
    rates = [
        (3, "EUR", 1.5),
        (3, " eur", 2.0),
        (3, "EUR", 0.0),
        (6, "EUR", 4.0),
        (3, "USD", 9.0),
    ]
    sales = [
        ("EUR", "05 23:59:59"),
        ("eur", "06"),
        ("EUR", "02"),
        ("EUR", "x"),
        ("usd", "04"),
    ]
    data_dir = write_tables(
        tmp_path,
        exchange_rates=[
            {
                "rate_id": n,
                "rate_date": date(2025, 1, day),
                "currency": currency,
                "usd_per_unit": rate,
            }
            for n, (day, currency, rate) in enumerate(rates)
        ],
        sales_extract=[
            {"src_order": n, "transaction_id": str(n), "net_revenue": "10"}
            | {"currency": currency, "sale_date": f"2025-01-{day}"}
            for n, (currency, day) in enumerate([*sales, (" ", "04")])
        ],
    )
    converted = sorted(queries.sales_in_usd(spark, data_dir).collect())
    assert [
        (row.conversion, row.rate_date, row.net_revenue_usd) for row in converted
    ] == [
        ("converted", date(2025, 1, 3), 20),
        ("converted", date(2025, 1, 6), 40),
        ("no_rate", None, None),
        ("no_date", None, None),
        ("usd", None, 10),
        ("no_currency", None, None),
    ]
