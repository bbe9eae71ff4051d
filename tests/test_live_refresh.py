"""Tests for the live refresh from a service and input folders. The invalid inputs are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from martloom.feeds import FEEDS
from martloom.plans.live import refresh_live, read_run_summaries
from martloom.sinks.publishing import PublishedTables
from martloom.sinks.snapshots import Snapshots
from martloom.sources import queries as scans
from martloom.sources.live import LiveSources
from martloom.storage.tables import VersionedTable
from tests.support.compare import assert_frames_equal
from tests.support.deliveries import (
    catalog_service,
    make_rpc_error,
    make_sales_workbook,
    make_sheet_row,
    make_inventory_file,
    workbook,
)
from tests.support.tables import read_rows

RUN_TIME = datetime(2025, 7, 1, 7)
PRODUCTS = [{"product_code": f"P{n}"} for n in range(450)]


@pytest.fixture
def sources_of(spark, tmp_path):
    def make_sources(service, files):
        inbox = tmp_path / "inbox"
        inbox.mkdir()
        for name, content in files.items():
            (inbox / name).write_bytes(content)
        return LiveSources(spark, service, str(inbox), str(inbox))

    return make_sources


def test_folder_sources_match_table_sources_for_full_delivery(
    spark, medium_dir, sources_of, folder
):
    tables = {"xlsx": "sales_workbooks", "csv": "inventory_files"}
    files_by_suffix = {
        suffix: read_rows(medium_dir, table) for suffix, table in tables.items()
    }
    latest_run_date = max(file["run_date"] for file in files_by_suffix["csv"])
    files = {
        f"{file['file_id']:09d}.{suffix}": file["content"]
        for suffix, rows in files_by_suffix.items()
        for file in rows
        if file["run_date"] == latest_run_date
    }
    raw_feeds = sources_of(catalog_service(PRODUCTS), files).load(folder)
    readers = {
        "sales": scans.scan_sales_workbooks,
        "inventory": scans.scan_inventory_files,
    }
    for feed, scan in readers.items():
        expected_df = scan(spark, medium_dir).filter(col("run_date") == latest_run_date)
        assert_frames_equal(
            *(df.select(*FEEDS[feed].columns) for df in (raw_feeds[feed], expected_df))
        )


def test_failed_run_writes_summary_and_reports_all_rejected_inputs(sources_of, folder):
    files = {
        "a.xlsx": make_sales_workbook([]),
        "a.csv": make_inventory_file([]),
        "empty.xlsx": b"",
    }
    files |= {f"{n}.csv": b"warehouse\nW1" for n in range(15)}
    service = catalog_service(PRODUCTS, {200: make_rpc_error("store is busy")})
    summary = refresh_live(sources_of(service, files), RUN_TIME, folder)
    assert (summary.status, summary.retryable) == ("error", False)
    assert "store is busy" in summary.error

    (stored_summary,) = read_run_summaries(folder).collect()
    assert stored_summary.rejected_inputs == {"catalog": 1, "sales": 1, "inventory": 15}
    report = (
        VersionedTable(folder / "rejected_inputs" / "20250701_070000").read().collect()
    )
    rejected_names = {row.input_name for row in report if row.reason}
    assert rejected_names == {"page at offset 200", *files} - {"a.xlsx", "a.csv"}
    assert folder.names() == ["rejected_inputs", "run_summaries"]


def test_extra_columns_propagate_to_matching_tables_and_rows(sources_of, folder):
    records = [
        {"product_code": "P1", "colour": "red", "top_region": "clash", "": "nameless"},
        {"product_code": "p1", "colour": "dropped with its row"},
    ]
    sales_columns, inventory_columns = (
        FEEDS[feed].columns for feed in ("sales", "inventory")
    )
    header = make_sheet_row(
        1, ["src_order", "Category", "Note", "note", *sales_columns]
    )
    files = {
        "a.xlsx": workbook(
            header + make_sheet_row(2, ["own", "x", "y", "z", "T1", "P1"])
        ),
        "b.xlsx": make_sales_workbook([{"transaction_id": "T2", "product_code": "P1"}]),
        "a.csv": f"lot. no,{','.join(inventory_columns)}\n007,P1".encode(),
    }
    summary = refresh_live(
        sources_of(catalog_service(records), files), RUN_TIME, folder
    )
    assert summary.extras_left_out == {
        "catalog": [""],
        "sales_clean": ["Note", "note"],
        "unified_products": ["", "top_region"],
        "unified_transactions": ["Category", "Note", "note"],
    }

    def collect_extra_columns(dataset, num_standard_columns):
        df = PublishedTables(folder).read(dataset)
        assert Snapshots(folder, RUN_TIME).read(dataset).columns == df.columns
        extra_columns = df.columns[num_standard_columns:]
        return [
            {name: row[name] for name in extra_columns} for row in sorted(df.collect())
        ]

    assert collect_extra_columns("catalog", 8) == [
        {"colour": "red", "top_region": "clash"}
    ]
    assert collect_extra_columns("unified_products", 32) == [{"colour": "red"}]
    assert collect_extra_columns("unified_transactions", 20) == [
        {"src_order": "own"},
        {"src_order": None},
    ]
    assert collect_extra_columns("inventory_clean", 13) == [{"lot. no": "007"}]
