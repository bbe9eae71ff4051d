"""End-to-end tests for the refresh pipeline and CLI, from source inputs to published tables."""

import gzip
import json
from datetime import date, datetime
from pathlib import Path

import pytest

from martloom import cli
from martloom.plans import queries
from martloom.plans.changes import archived_changes
from martloom.plans.daily import catch_up
from martloom.sinks.publishing import PublishedTables
from martloom.sinks.run_log import RunLog
from martloom.sinks.snapshots import Snapshots
from martloom.sources.drops import Drops
from martloom.storage.folders import Folder
from martloom.storage.scratch import scratch_folder
from martloom.storage.tables import VersionedTable
from tests.support import worked_example as example
from tests.support.compare import assert_frames_equal, assert_rows_equal
from tests.support.deliveries import (
    catalog_service,
    make_file_row,
    make_rpc_error,
    make_rpc_page,
    make_response_row,
    make_sales_workbook,
    make_inventory_file,
)
from tests.support.tables import rows_of, write_tables

FIRST, BROKEN, THIRD, PARTIAL = (date(2025, 7, day) for day in (1, 2, 3, 4))

CATALOG, SALES, STOCK = map(
    rows_of, (example.CATALOG_TEXT, example.SALES_TEXT, example.INVENTORY_TEXT)
)


@pytest.fixture(scope="module")
def drops_dir(tmp_path_factory):
    """Write four daily drops: worked example, failed page, changed catalog and inventory only."""
    changed_catalog = [
        *CATALOG[:3],
        CATALOG[4] | {"supplier": "New"},
        {"product_code": "PRD-9"},
    ]
    days = list(enumerate((FIRST, BROKEN, THIRD)))
    return write_tables(
        tmp_path_factory.mktemp("drops"),
        catalog_responses=[
            make_response_row(1, make_rpc_page(CATALOG[1:]), FIRST, page_offset=100),
            make_response_row(2, make_rpc_page(CATALOG[:1]), FIRST),
            make_response_row(3, make_rpc_error("store is busy"), BROKEN),
            make_response_row(4, make_rpc_page(changed_catalog), THIRD),
        ],
        sales_workbooks=[
            make_file_row(10 * n + part, make_sales_workbook(rows), day)
            for n, day in days
            for part, rows in ((2, SALES[2:]), (1, SALES[:2]))
        ],
        inventory_files=[
            make_file_row(n, make_inventory_file(STOCK), day)
            for n, day in [*days, (9, PARTIAL)]
        ],
    )


@pytest.fixture
def drops(spark, drops_dir):
    return Drops.from_tables(spark, drops_dir)


def run(capsys, *args):
    exit_code = cli.main([str(arg) for arg in args])
    return exit_code, json.loads(capsys.readouterr().out)


def test_catch_up_processes_each_day_once_across_failures_and_restarts(drops, folder):
    catch_up(drops.on(FIRST, BROKEN), folder)
    runs = sorted(catch_up(drops, folder).collect())
    assert [
        (row.status, row.sales_rows, row.published_net_revenue) for row in runs
    ] == [
        ("success", 5, 178),
        ("error", None, 178),
        ("success", 5, 178),
        ("error", None, 178),
    ]
    assert "store is busy" in runs[1].error
    assert runs[3].error == "no catalog input; no sales input"
    assert sorted(row.run_timestamp.day for row in RunLog(folder).read().collect()) == [
        1,
        3,
    ]
    assert (folder / "snapshots").names()[:2] == ["20250701_070000", "20250703_070000"]
    assert PublishedTables(folder).version() == 2


def test_backfill_is_published_when_no_newer_release_exists(drops, folder):
    catch_up(drops.on(BROKEN), folder)
    backfill, _ = sorted(catch_up(drops.on(FIRST, BROKEN), folder).collect())
    assert (backfill.status, backfill.published_net_revenue) == ("success", 178)
    assert PublishedTables(folder).run_time().date() == FIRST


def test_backfill_is_archived_without_replacing_newer_release(
    spark, drops, drops_dir, folder
):
    scratch_root = Folder(spark, scratch_folder(spark, "test").path.rpartition("/")[0])
    initial_scratch_dirs = scratch_root.names()
    catch_up(drops.on(THIRD), folder)
    backfill, _ = sorted(catch_up(drops.on(FIRST, THIRD), folder).collect())
    assert (backfill.run_timestamp.date(), backfill.status, backfill.catalog_rows) == (
        FIRST,
        "success",
        4,
    )
    assert PublishedTables(folder).run_time().date() == THIRD
    assert RunLog(folder).read().count() == 1
    assert scratch_root.names() == initial_scratch_dirs
    assert_frames_equal(
        archived_changes(folder, THIRD), queries.snapshot_diff(spark, drops_dir)
    )


def test_published_tables_serve_latest_successful_run(spark, drops_dir):
    served_df = queries.serve_published_tables(spark, drops_dir).filter(
        "table_name = 'Product_Catalog'"
    )
    assert [row[2:] for row in sorted(served_df.collect())] == [(FIRST, 4, 7)] * 2 + [
        (THIRD, 4, 6)
    ] * 2


def test_snapshot_diff_compares_successful_runs(spark, drops_dir):
    expected = [
        (THIRD, "PRD-3", FIRST, "removed", None, None, None),
        (THIRD, "PRD-4", FIRST, "changed", "supplier", 0.0, 0.0),
        (THIRD, "PRD-9", FIRST, "added", None, None, 20.0),
    ]
    assert_rows_equal(queries.snapshot_diff(spark, drops_dir).collect(), expected)


def test_cli_dry_run_writes_only_snapshots(drops_dir, folder, capsys):
    path_args = ("--input", drops_dir, "--output", folder.path)
    exit_code, summary = run(capsys, "refresh", *path_args, "--day", FIRST, "--dry-run")
    assert (exit_code, summary["dataset_rows"]) == (0, example.EXPECTED_COUNTS)
    assert folder.names() == ["snapshots"]


def test_cli_failed_refresh_exits_with_1_and_reports_rejected_inputs(
    drops_dir, folder, capsys
):
    path_args = ("--input", drops_dir, "--output", folder.path)
    exit_code, summary = run(capsys, "refresh", *path_args, "--day", BROKEN)
    assert (exit_code, summary["status"], folder.names()) == (
        1,
        "error",
        ["rejected_inputs"],
    )
    rejected_df = VersionedTable(folder / "rejected_inputs" / "20250702_070000").read()
    assert rejected_df.select("source", "reason").collect() == [
        ("catalog", "store is busy")
    ]
    assert run(capsys, "dashboard", "--output", folder.path)[0] == 1


def test_cli_live_refresh_and_dashboard_end_to_end(
    folder, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "HttpTransport", lambda url: catalog_service(CATALOG))
    (tmp_path / "sales.xlsx").write_bytes(make_sales_workbook(SALES))
    (tmp_path / "stock.csv").write_bytes(make_inventory_file(STOCK))
    file_args = (
        "--workbooks",
        tmp_path / "sales.xlsx",
        "--stock-files",
        tmp_path / "stock.csv",
    )
    exit_code, _ = run(
        capsys,
        "refresh-live",
        "--catalog-url",
        "none",
        *file_args,
        "--output",
        folder.path
    )
    assert exit_code == 0
    products_df = PublishedTables(folder).read("unified_products")
    assert example.collect_product_metrics(products_df) == example.EXPECTED_PRODUCTS

    assert (
        run(capsys, "dashboard", "--output", folder.path, "--database", "shop")[0] == 0
    )
    assert_frames_equal(folder.spark.table("shop.Unified_Products"), products_df)
    assert VersionedTable(folder / "reports" / "scorecards").read().collect() == [
        (4, 158, 60, 1)
    ]


def test_cli_passes_options_to_query(spark, small_dir, folder, capsys):
    path_args = ("--input", small_dir, "--output", folder.path)
    assert (
        run(capsys, "query", "filtered_report", *path_args, "--category", "Marine")[0]
        == 0
    )
    chart_df = spark.read.parquet(folder.path).filter("report = 'revenue_by_category'")
    assert [row.label for row in chart_df.collect()] == ["Marine"]
    with pytest.raises(SystemExit):
        run(capsys, "query", "scorecards", *path_args, "--as-of", FIRST)


def test_cli_runs_listed_query(spark, small_dir, folder, capsys):
    assert cli.main(["list"]) == 0
    assert "scorecards" in capsys.readouterr().out
    assert (
        run(
            capsys, "query", "scorecards", "--input", small_dir, "--output", folder.path
        )[0]
        == 0
    )
    assert spark.read.parquet(folder.path).count() == 1


def test_cli_persists_tables_only_for_queries_that_write_them(small_dir, folder):
    path_args = ["--input", small_dir, "--tables", folder.path]
    assert cli.main(["query", "rejected_sales", *path_args]) == 0
    assert "sales_rep" in VersionedTable(folder / "rejected_sales").read().columns
    with pytest.raises(SystemExit):
        cli.main(["query", "scorecards", *path_args])


def test_reads_uncompressed_csv_snapshots(folder):
    snapshots = Snapshots(folder, datetime(2025, 7, 1, 7))
    (snapshots.folder / snapshots.name_of("catalog")).write_text(
        "part-0.csv", 'a,b\n"x\ny",\n'
    )
    assert snapshots.read("catalog").collect() == [("x\ny", None)]
