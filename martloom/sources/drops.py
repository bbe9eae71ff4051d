"""Daily data drops for all three feeds, in their source formats."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count_if, size

from martloom.feeds import FEEDS, SOURCE_ORDER_COLUMN, InputError
from martloom.operators.stacking import union_by_name, union_with_label
from martloom.sources.csv_files import scan_csv_files
from martloom.sources.rpc import scan_pages
from martloom.sources.scans import OK, ScanResult, report_rejected
from martloom.sources.tables import read_table
from martloom.sources.workbooks import scan_workbooks
from martloom.storage.concurrency import run_concurrently
from martloom.storage.folders import Folder

_TABLES = {
    "catalog": "catalog_responses",
    "sales": "sales_workbooks",
    "inventory": "inventory_files",
}
_SCANNERS = {
    "catalog": scan_pages,
    "sales": scan_workbooks,
    "inventory": scan_csv_files,
}


class InvalidDeliveryError(InputError):
    """A delivery has missing feeds (`absent`) or invalid inputs (counted by feed in `rejected`)."""

    def __init__(
        self,
        message: str,
        missing_feeds: Sequence[str],
        rejected_counts: Mapping[str, int],
    ):
        super().__init__(message)
        self.absent = missing_feeds
        self.rejected = rejected_counts


@dataclass(frozen=True)
class Drops:
    """Catalog responses, sales workbooks and inventory files. Each `run_date` is a full snapshot."""

    spark: SparkSession
    inputs: Mapping[str, DataFrame]

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "Drops":
        """Read archived drops from `catalog_responses`, `sales_workbooks` and `inventory_files`."""
        return cls(
            spark, {feed: read_table(spark, data_dir, _TABLES[feed]) for feed in FEEDS}
        )

    def days(self) -> list[date]:
        """Return the distinct run dates across all feeds, oldest first."""
        run_dates = union_by_name(
            df.select("run_date") for df in self.inputs.values()
        ).distinct()
        return sorted(row.run_date for row in run_dates.collect())

    def on(self, *run_dates: date) -> "Drops":
        """Filter the drops to the given run dates."""
        date_filter = col("run_date").isin(list(run_dates))
        return Drops(
            self.spark,
            {feed: df.filter(date_filter) for feed, df in self.inputs.items()},
        )

    def scan(self, *, keep: bool = False) -> dict[str, ScanResult]:
        """Scan each feed. With `keep`, materialize the results so inputs are decoded only once."""
        return run_concurrently(
            self.spark,
            self.inputs,
            lambda feed, inputs: _SCANNERS[feed](inputs, keep=keep),
        )

    def load(self, run_date: date, report_folder: Folder) -> dict[str, DataFrame]:
        """Load the three raw tables for a run date. See `require_valid_delivery` for errors."""
        scans = self.on(run_date).scan(keep=True)
        require_valid_delivery(scans, report_folder)
        return to_raw_tables(scans)


def require_valid_delivery(
    scans: Mapping[str, ScanResult], report_folder: Folder
) -> None:
    """Raise `InvalidDeliveryError` if any feed is missing or any input was rejected.

    Rejected inputs and their reasons are written to a table in `report_folder`.
    """
    counts_df = (
        union_validation_results(scans, "status")
        .groupBy("source")
        .agg(count_if(col("status") != OK))
    )
    rejected_counts = dict(counts_df.collect())
    missing_feeds = [feed for feed in FEEDS if feed not in rejected_counts]
    errors = [f"no {feed} input" for feed in missing_feeds]
    if any(rejected_counts.values()):
        report_columns = (
            col("input_id").cast("string"),
            "input_name",
            "run_date",
            "status",
            "reason",
        )
        validation_results = union_validation_results(scans, *report_columns)
        errors += report_rejected(
            validation_results.filter(col("status") != OK), report_folder
        )
    if errors:
        raise InvalidDeliveryError("; ".join(errors), missing_feeds, rejected_counts)


def union_validation_results(
    scans: Mapping[str, ScanResult], *columns: Column | str
) -> DataFrame:
    """Union `columns` from every feed's validation results, adding the feed name as `source`."""
    return union_with_label(
        "source", {feed: scan.verdicts.select(*columns) for feed, scan in scans.items()}
    )


def get_daily_readiness(scans: Mapping[str, ScanResult]) -> DataFrame:
    """Return the delivered `sources`, `rejected` input count and `is_ready` flag per run date.

    A date is ready if all feeds are present and no input was rejected. Tables built from a partial
    delivery would look complete but be incorrect.
    """
    return (
        union_validation_results(scans, "run_date", "status")
        .groupBy("run_date")
        .agg(
            collect_set("source").alias("sources"),
            count_if(col("status") != OK).alias("rejected"),
        )
        .withColumn(
            "is_ready", (size("sources") == len(FEEDS)) & (col("rejected") == 0)
        )
    )


def to_raw_tables(
    scans: Mapping[str, ScanResult], *passthrough_columns: str
) -> dict[str, DataFrame]:
    """Select the columns the cleaning stage expects from each scan, plus `passthrough_columns`."""
    return {
        feed: scan.rows.select(
            *FEEDS[feed].columns, SOURCE_ORDER_COLUMN, *passthrough_columns
        )
        for feed, scan in scans.items()
    }
