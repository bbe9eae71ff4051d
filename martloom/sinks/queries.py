"""Job entry points that write datasets built from a directory of extracts and read them back.

If `output_dir` is omitted, the job does a trial run in a scratch directory.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from martloom.feeds import quoted
from martloom.functions.aggregates import total
from martloom.model.datasets import (
    CONTROL_COLUMNS,
    build_datasets,
    count_datasets,
    count_rows,
    compute_control_totals,
)
from martloom.model.extracts import Extracts
from martloom.model.merge import TRANSACTION_COLUMNS
from martloom.operators.stacking import union_with_label
from martloom.sinks.publishing import (
    TABLE_CONTROL_COLUMNS,
    TABLE_NAMES,
    PublishedTables,
)
from martloom.sinks.rendering import render_table
from martloom.sinks.run_log import RunLog
from martloom.sinks.snapshots import Snapshots
from martloom.sources.tables import read_table
from martloom.storage.concurrency import run_concurrently
from martloom.storage.scratch import output_folder

# Default run timestamp (UTC): the morning after the extracts' reporting day.
EXTRACT_RUN_TIME = datetime(2025, 7, 1, 7)


def render_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the transaction table as strings for spreadsheet export."""
    return render_table(
        Extracts(spark, data_dir).transactions.select(*TRANSACTION_COLUMNS)
    )


def write_csv_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = EXTRACT_RUN_TIME,
) -> DataFrame:
    """Archive the five datasets as CSV and return read-back metrics with manifest row counts."""
    snapshots = Snapshots(output_folder(spark, output_dir), run_time)
    datasets = build_datasets(Extracts(spark, data_dir).raw_feeds())
    snapshots.write(datasets, count_rows(datasets))

    def compute_metrics(dataset: str, control_column: str) -> DataFrame:
        snapshot_df = snapshots.read(dataset)
        non_null_count = sum(count(quoted(name)) for name in snapshot_df.columns)
        return snapshot_df.agg(
            lit(snapshots.name_of(dataset)).alias("snapshot_name"),
            count("*").alias("rows_read"),
            (count("*") * len(snapshot_df.columns) - non_null_count).alias(
                "empty_cells"
            ),
            total(col(control_column).cast("double")).alias("control_total"),
        )

    metrics = union_with_label(
        "dataset", run_concurrently(spark, CONTROL_COLUMNS, compute_metrics)
    )
    manifest = snapshots.read_manifest().withColumnRenamed("row_count", "manifest_rows")
    return metrics.join(manifest, "dataset", "left").select(
        "dataset",
        "snapshot_name",
        "manifest_rows",
        "rows_read",
        "empty_cells",
        "control_total",
    )


def publish_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create or overwrite the four dashboard tables, then read them back for control totals."""
    published = PublishedTables(output_folder(spark, output_dir))
    published.publish(build_datasets(Extracts(spark, data_dir).raw_feeds()))

    dataset_by_table = {
        table_name: dataset for dataset, table_name in TABLE_NAMES.items()
    }
    tables = run_concurrently(
        spark, dataset_by_table, lambda _, dataset: published.read(dataset)
    )
    return compute_control_totals(tables, TABLE_CONTROL_COLUMNS, "table_name")


def append_run_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = EXTRACT_RUN_TIME,
) -> DataFrame:
    """Import `run_history`, then append this run's row counts twice to demonstrate idempotency."""
    run_log = RunLog(output_folder(spark, output_dir))
    run_log.adopt(read_table(spark, data_dir, "run_history"))
    row_counts = count_datasets(Extracts(spark, data_dir).raw_feeds())
    run_log.append(run_time, row_counts)
    run_log.append(run_time, row_counts)
    return run_log.read()
