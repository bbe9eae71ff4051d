"""Predefined end-to-end jobs. Without an `output_dir`, a job writes to scratch storage."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from martloom.feeds import FEEDS
from martloom.model.datasets import (
    CONTROL_COLUMNS,
    build_datasets,
    clean_feeds,
    compute_control_totals,
    merge_feeds,
)
from martloom.model.extracts import Extracts
from martloom.operators.literals import literal_table
from martloom.operators.stacking import union_with_label
from martloom.plans.changes import product_changes
from martloom.plans.daily import catch_up
from martloom.plans.dashboard import refresh_dashboard
from martloom.reports.dashboard import REPORT_CONTROL_COLUMNS
from martloom.sinks.publishing import RUN_VIEW, TABLE_CONTROL_COLUMNS, PublishedTables
from martloom.sinks.run_log import COUNT_COLUMNS, COUNTS_SCHEMA, SUCCESS
from martloom.sources.drops import Drops, to_raw_tables
from martloom.storage.scratch import output_folder
from martloom.storage.tables import replace_all

_SUMMARY_SCHEMA = (
    "run_timestamp timestamp_ntz, status string, error string, "
    f"raw_catalog_rows bigint, raw_sales_rows bigint, raw_inventory_rows bigint, {COUNTS_SCHEMA}"
)
_SERVED_TABLE_SCHEMA = "run_date date, table_name string, served_run_date date, row_count bigint, control_total double"


def daily_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process each daily drop in order, continuing after failures, and return one row per day."""
    return catch_up(
        Drops.from_tables(spark, data_dir), output_folder(spark, output_dir)
    )


def serve_published_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run each daily refresh and report the published views' row counts and control totals."""
    drops = Drops.from_tables(spark, data_dir)
    output = output_folder(spark, output_dir)
    database = database or f"trial_{uuid4().hex}"
    rows = []
    for day in drops.days():
        catch_up(drops.on(day), output, database=database)
        if not spark.catalog.tableExists(f"{database}.{RUN_VIEW}"):
            rows += [(day, name, None, None, None) for name in TABLE_CONTROL_COLUMNS]
            continue
        served_run_date = (
            spark.table(f"{database}.{RUN_VIEW}").first().run_timestamp.date()
        )
        views = {
            name: spark.table(f"{database}.{name}") for name in TABLE_CONTROL_COLUMNS
        }
        for totals in compute_control_totals(
            views, TABLE_CONTROL_COLUMNS, "name"
        ).collect():
            rows.append(
                (
                    day,
                    totals.name,
                    served_run_date,
                    totals.row_count,
                    totals.control_total,
                )
            )
    return literal_table(spark, rows, _SERVED_TABLE_SCHEMA)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products added, removed or changed between consecutive successful days."""
    return product_changes(Drops.from_tables(spark, data_dir))


def unified_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and merge the extracts, write the five datasets, and count input and output rows."""
    raw_feeds = Extracts(spark, data_dir).raw_feeds()
    stored = replace_all(
        output_folder(spark, output_dir) / "datasets", build_datasets(raw_feeds)
    )
    totals_by_stage = {
        "raw": compute_control_totals(raw_feeds, {}, "dataset"),
        "clean": compute_control_totals(stored, CONTROL_COLUMNS, "dataset"),
    }
    return union_with_label("stage", totals_by_stage).drop("column_count")


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish products and transactions, rebuild the seven reports, and return control totals."""
    output = output_folder(spark, output_dir)
    datasets = build_datasets(Extracts(spark, data_dir).raw_feeds())
    PublishedTables(output).publish(
        {name: datasets[name] for name in ("unified_products", "unified_transactions")}
    )
    return compute_control_totals(
        refresh_dashboard(output), REPORT_CONTROL_COLUMNS, "report"
    ).drop("column_count")
