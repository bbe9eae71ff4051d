"""Test that streaming jobs match their batch equivalents after restarts and micro-batch replay."""

import os
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from martloom import cli, plain_sql
from martloom.model.extracts import Extracts
from martloom.model.rollups import inventory_by_product
from martloom.sources.files import FILE_SCHEMA
from martloom.storage.tables import VersionedTable
from martloom.streaming.arrivals import (
    SALES_LINE_SCHEMA,
    STOCK_COUNT_SCHEMA,
    arriving_rows,
)
from martloom.streaming.sales import ProductJob, TransactionJob, WeeklyRevenueJob
from martloom.streaming.stock import CurrentStockJob, ReorderAlertJob
from martloom.streaming.workbooks import WorkbookJob
from tests.support.compare import assert_matches_sql, run_sql
from tests.support.deliveries import make_file_row, make_sales_workbook
from tests.support.tables import make_arrow_table

MONTH_SECONDS = 30 * 86_400


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


def simulate_stream_restart(spark, landing, job_folder, table, schema):
    """Split a table into three landing files and yield a stream for each of two job runs.

    The first run processes two micro-batches. Its last checkpoint commit is then deleted to
    simulate a crash, so the second run replays a batch whose output is already written.
    """
    rows_per_file = -(-table.num_rows // 3)
    for part in range(3):
        path = landing / f"{part}.parquet"
        pq.write_table(table.slice(part * rows_per_file, rows_per_file), path)
        # Give the last file the oldest modification time, as if copied from an archive.
        os.utime(path, (0, MONTH_SECONDS * (2, 3, 1)[part]))
        if part == 2:
            for filename in ("1", ".1.crc"):
                Path(job_folder.path, "progress", "commits", filename).unlink()
        if part > 0:
            yield arriving_rows(spark, str(landing), schema, files_per_batch=1)


@pytest.fixture
def sales_starts(spark, landing, folder, awkward_dir):
    sales_table = pq.read_table(f"{awkward_dir}/sales_extract.parquet").sort_by(
        "src_order"
    )
    return simulate_stream_restart(
        spark, landing, folder, sales_table, SALES_LINE_SCHEMA
    )


def test_products_reflect_streamed_sales_and_latest_catalog(
    spark, sales_starts, folder, awkward_dir
):
    extracts = Extracts(spark, awkward_dir)
    stock_totals_df = inventory_by_product(extracts.inventory)
    stale_catalog_df = extracts.catalog.withColumn("unit_cost", lit(1.0))
    for stream in sales_starts:
        ProductJob(folder).catch_up(stream, stale_catalog_df, stock_totals_df)
    ProductJob(folder).catch_up(stream, extracts.catalog, stock_totals_df)
    products_df = ProductJob(folder).read()
    assert_matches_sql(
        products_df, plain_sql.build_statement("unified_products"), awkward_dir
    )


def test_products_exist_before_any_sale_arrives(landing, folder, awkward_dir):
    path_args = [
        "--landing",
        str(landing),
        "--extracts",
        awkward_dir,
        "--output",
        folder.path,
    ]
    assert cli.main(["follow", "products", *path_args]) == 0
    assert {row.has_sales for row in ProductJob(folder).read().collect()} == {False}


def test_transactions_are_appended_exactly_once(
    spark, sales_starts, folder, awkward_dir
):
    for stream in sales_starts:
        TransactionJob(folder).catch_up(stream, Extracts(spark, awkward_dir).catalog)
    transactions_df = TransactionJob(folder).read()
    assert_matches_sql(
        transactions_df, plain_sql.build_statement("unified_transactions"), awkward_dir
    )


def test_weekly_revenue_deduplicates_redelivered_sales(
    sales_starts, landing, folder, awkward_dir
):
    for stream in sales_starts:
        WeeklyRevenueJob(folder).catch_up(stream)
    (landing / "sent_again.parquet").write_bytes((landing / "1.parquet").read_bytes())
    WeeklyRevenueJob(folder).catch_up(stream)
    totals_df = WeeklyRevenueJob(folder).read()
    assert_matches_sql(
        totals_df, plain_sql.build_statement("weekly_revenue"), awkward_dir
    )


def test_current_stock_handles_out_of_order_counts(spark, landing, folder, awkward_dir):
    counts = pq.read_table(f"{awkward_dir}/inventory_counts.parquet")
    for stream in simulate_stream_restart(
        spark, landing, folder, counts, STOCK_COUNT_SCHEMA
    ):
        CurrentStockJob(folder).catch_up(stream)
    job = CurrentStockJob(folder)
    assert_matches_sql(
        job.read(), plain_sql.build_statement("current_stock"), awkward_dir
    )

    valid_ids = set(
        run_sql(plain_sql.build_statement("usable_counts"), awkward_dir)[
            "count_id"
        ].to_pylist()
    )
    invalid_ids = [
        count_id
        for count_id in counts["count_id"].to_pylist()
        if count_id not in valid_ids
    ]
    assert sorted(row.count_id for row in job.set_aside.read().collect()) == sorted(
        invalid_ids
    )


def test_reorder_alerts_preserve_state_across_restarts(
    spark, landing, folder, awkward_dir
):
    counts = pq.read_table(f"{awkward_dir}/inventory_counts.parquet").sort_by(
        "count_id"
    )
    for stream in simulate_stream_restart(
        spark, landing, folder, counts, STOCK_COUNT_SCHEMA
    ):
        ReorderAlertJob(folder).catch_up(stream)
    (landing / "sent_again.parquet").write_bytes((landing / "0.parquet").read_bytes())
    ReorderAlertJob(folder).catch_up(stream)
    alerts_df = ReorderAlertJob(folder).read()
    assert_matches_sql(
        alerts_df, plain_sql.build_statement("reorder_alerts"), awkward_dir
    )


def make_transactions_workbook(*transaction_ids):
    return make_sales_workbook(
        [{"transaction_id": txn_id} for txn_id in transaction_ids]
    )


def test_uses_latest_readable_workbook_per_office(spark, landing, folder):
    monday, tuesday, wednesday = (date(2025, 7, day) for day in (7, 8, 9))
    files = [
        make_file_row(
            5, make_transactions_workbook("kept", "shared"), tuesday, "north"
        ),
        make_file_row(1, make_transactions_workbook("withdrawn"), monday, "south"),
        make_file_row(9, make_transactions_workbook("outdated"), monday, "north"),
        make_file_row(2, make_transactions_workbook(), tuesday, "south"),
        make_file_row(7, make_transactions_workbook("lost")[:-40], wednesday, "north"),
        make_file_row(3, make_transactions_workbook("shared"), monday, "west"),
    ]
    table = make_arrow_table("sales_workbooks", files)
    for stream in simulate_stream_restart(spark, landing, folder, table, FILE_SCHEMA):
        WorkbookJob(folder).catch_up(stream)
    job = WorkbookJob(folder)
    sales_df = job.read().select("transaction_id", "file_id")
    assert sorted(sales_df.collect()) == [("kept", 5), ("shared", 3)]
    assert job.quarantine.read().select("input_id", "status").collect() == [
        (7, "unreadable")
    ]


def test_cli_follow_ingests_xlsx_files(landing, folder):
    path_args = ["--landing", str(landing), "--output", folder.path]
    for day, content in (
        ("07-01", make_transactions_workbook("old")),
        ("07-02", make_transactions_workbook("new")),
    ):
        (landing / day).mkdir()
        (landing / day / "north.xlsx").write_bytes(content)
        assert cli.main(["follow", "workbooks", *path_args]) == 0
    assert [row.transaction_id for row in WorkbookJob(folder).read().collect()] == [
        "new"
    ]


def test_cli_follow_parses_custom_date_formats_and_reports_empty_files(
    landing, folder, capsys
):
    (landing / "north.XLSX").write_bytes(
        make_sales_workbook([{"sale_date": "05/03/2024"}])
    )
    (landing / "south.xlsx").write_bytes(b"")
    path_args = ["--landing", str(landing), "--output", folder.path]
    assert (
        cli.main(["follow", "workbooks", *path_args, "--date-format", "dd/MM/yyyy"])
        == 0
    )
    assert "south.xlsx: unreadable" in capsys.readouterr().out
    assert VersionedTable(folder / "sales").read().first().sale_year_month == "2024-03"
