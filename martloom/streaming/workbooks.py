"""Ingest and clean sales from workbooks that field offices resubmit daily."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from martloom.model.sales import CLEAN_SALES_COLUMNS, clean_sales
from martloom.sources.scans import OK
from martloom.sources.workbooks import scan_workbooks
from martloom.storage.folders import Folder
from martloom.storage.tables import AppendTable, UpsertTable, VersionedTable
from martloom.streaming.arrivals import process_available_batches


class WorkbookJob:
    """Loads sales from the latest readable version of each file name, regardless of arrival order.

    Each batch's raw rows are appended as is, and a manifest tracks the current version of each
    file name. Replacing a file therefore updates one manifest row without rewriting raw sales.
    The cleaned table is rebuilt at most once per `catch_up` call, rather than once per batch.
    """

    def __init__(self, folder: Folder, date_formats: Sequence[str] = ()):
        latest_first = [desc("run_date"), desc("file_id"), desc("batch")]
        self._folder = folder
        self._date_formats = date_formats
        self._rows = AppendTable(folder / "rows")
        self._sales = VersionedTable(folder / "sales")
        self._register = UpsertTable(
            folder / "current_files", ["file_name"], latest_first
        )
        self.quarantine = AppendTable(folder / "quarantine")

    def catch_up(self, file_stream: DataFrame) -> None:
        """Ingest new files and write the cleaned sales table as of the latest batch."""
        process_available_batches(file_stream, self._store, self._folder)
        if (
            last_batch_id := max(self._rows.loads(), default=None)
        ) != self._sales.version():
            self._sales.replace(self._current_sales(), version=last_batch_id)

    def read(self) -> DataFrame:
        """Return the cleaned sales from all current file versions, with their source `file_id`."""
        return self._sales.read()

    def _current_sales(self) -> DataFrame:
        manifest = self._register.read().select("file_id", "batch")
        batch_ids = [row.batch for row in manifest.select("batch").distinct().collect()]
        df = self._rows.read(batch_ids or None).join(
            manifest, ["file_id", "batch"], "left_semi"
        )
        sales = clean_sales(df, date_formats=self._date_formats)
        return sales.select(*CLEAN_SALES_COLUMNS, "file_id")

    def _store(self, files: DataFrame, batch_id: int) -> None:
        scan = scan_workbooks(files, keep=True)
        self._rows.append(scan.rows.withColumn("batch", lit(batch_id)), batch_id)
        self.quarantine.append(scan.rejected, batch_id)
        # Update the manifest last, so it never references rows that have not been written.
        self._register.upsert(
            scan.verdicts.filter(col("status") == OK).select(
                col("input_name").alias("file_name"),
                col("input_id").alias("file_id"),
                "run_date",
                lit(batch_id).alias("batch"),
            )
        )
