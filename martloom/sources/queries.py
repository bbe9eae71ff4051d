"""Predefined queries that read and validate the source inputs in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from martloom.feeds import CATALOG, INVENTORY, SALES
from martloom.sources.csv_files import scan_csv_files
from martloom.sources.drops import Drops, union_validation_results
from martloom.sources.lookups import resolve_lookups
from martloom.sources.rpc import explode_records, scan_pages
from martloom.sources.scans import report_rejected
from martloom.sources.tables import read_table
from martloom.sources.workbooks import scan_workbooks
from martloom.storage.scratch import output_folder


def validate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every delivered page and file before a run and return the status of each."""
    scans = Drops.from_tables(spark, data_dir).scan()
    return union_validation_results(
        scans, "input_id", "run_date", "status", "missing_columns"
    )


def parse_rpc_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse stored catalog service responses into records, errors and not-found results."""
    return explode_records(read_table(spark, data_dir, "catalog_responses"))


def scan_catalog_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assemble each day's raw catalog from its pages, and report the pages that failed."""
    scan = scan_pages(read_table(spark, data_dir, "catalog_responses"), keep=True)
    report_rejected(scan.rejected, output_folder(spark, output_dir) / "failed_pages")
    return scan.rows.select("run_date", "page_offset", "record_no", *CATALOG.columns)


def scan_sales_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the sales sheet of every workbook as strings, and report the rejected workbooks."""
    scan = scan_workbooks(read_table(spark, data_dir, "sales_workbooks"), keep=True)
    report_rejected(
        scan.rejected, output_folder(spark, output_dir) / "rejected_workbooks"
    )
    return scan.rows.select("file_id", "row_no", "run_date", *SALES.columns)


def scan_inventory_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read each inventory CSV file as strings using its header, and report the rejected files."""
    scan = scan_csv_files(read_table(spark, data_dir, "inventory_files"), keep=True)
    report_rejected(
        scan.rejected, output_folder(spark, output_dir) / "rejected_stock_files"
    )
    return scan.rows.select("file_id", "row_no", "run_date", *INVENTORY.columns)


def lookup_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve a table of single-product lookups against the raw catalog."""
    lookups = read_table(spark, data_dir, "product_lookups")
    return resolve_lookups(lookups, read_table(spark, data_dir, "catalog_extract"))
