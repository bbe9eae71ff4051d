"""Read the three feeds directly from their sources: the catalog service, workbooks and CSV files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from martloom.feeds import EXTRAS_COLUMN
from martloom.sources.csv_files import scan_csv_folder
from martloom.sources.drops import to_raw_tables, require_valid_delivery
from martloom.sources.files import list_files
from martloom.sources.scans import ScanResult
from martloom.sources.service import Transport, scan_service
from martloom.sources.workbooks import scan_workbooks
from martloom.storage.concurrency import run_concurrently
from martloom.storage.folders import Folder


@dataclass(frozen=True)
class LiveSources:
    """A catalog service transport, plus file or folder paths for workbooks and inventory files.

    For `split_csv`, see the `splittable` option of `scan_csv_folder`.
    """

    spark: SparkSession
    catalog_service: Transport
    workbooks: str
    stock_files: str
    split_csv: bool = False

    def scan(self) -> dict[str, ScanResult]:
        """Read and materialize every page and file, continuing even if some are rejected."""
        spark, splittable = self.spark, self.split_csv
        readers = {
            "catalog": lambda: scan_service(spark, self.catalog_service),
            "sales": lambda: scan_workbooks(
                list_files(spark, self.workbooks, ".xlsx"), keep=True
            ),
            "inventory": lambda: scan_csv_folder(
                spark, self.stock_files, splittable=splittable
            ),
        }
        return run_concurrently(spark, readers, lambda _, read: read())

    def load(self, report_folder: Folder) -> dict[str, DataFrame]:
        """Load the raw tables with extra source columns. See `require_valid_delivery` for errors."""
        scans = self.scan()
        require_valid_delivery(scans, report_folder)
        return to_raw_tables(scans, EXTRAS_COLUMN)
