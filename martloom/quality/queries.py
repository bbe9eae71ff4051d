"""Predefined audits of a data directory. Without an `output_dir`, they write to scratch storage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martloom.feeds import SOURCE_ORDER_COLUMN
from martloom.model.datasets import count_datasets, count_rows
from martloom.model.extracts import Extracts
from martloom.operators.literals import literal_table
from martloom.operators.stacking import union_with_label
from martloom.quality import cells, codes, counts, deliveries, runs, sales_lines
from martloom.quality.defects import TYPICAL_DEFECTS, DefectInjector
from martloom.quality.duplicates import duplicate_clusters
from martloom.quality.stock_lines import stock_line_issues
from martloom.sources.drops import Drops
from martloom.sources.tables import read_table
from martloom.storage.scratch import output_folder
from martloom.storage.tables import VersionedTable, replace_all


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's rows before and after cleaning, returns, duplicates and changed codes."""
    return counts.cleaning_audit(Extracts(spark, data_dir).raw_feeds())


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize join coverage across the three feeds."""
    extracts = Extracts(spark, data_dir)
    return counts.join_coverage(extracts.catalog, extracts.sales, extracts.inventory)


def dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the three raw feeds and the five datasets without writing them."""
    raw_feeds = Extracts(spark, data_dir).raw_feeds()
    stage_counts = {"raw": count_rows(raw_feeds), "clean": count_datasets(raw_feeds)}
    rows = [
        (stage, *entry)
        for stage, sizes in stage_counts.items()
        for entry in sizes.items()
    ]
    return literal_table(spark, rows, "stage string, dataset string, row_count bigint")


def inject_defects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 99
) -> DataFrame:
    """Write copies of sales and inventory with seeded defects, and return the affected cells."""
    raw_feeds = Extracts(spark, data_dir).raw_feeds(*TYPICAL_DEFECTS)
    injectors = {
        feed: DefectInjector(feed, defects, seed)
        for feed, defects in TYPICAL_DEFECTS.items()
    }
    corrupted_feeds = {
        feed: injectors[feed].apply(df) for feed, df in raw_feeds.items()
    }
    replace_all(output_folder(spark, output_dir) / "damaged", corrupted_feeds)
    changes = {feed: injectors[feed].changes(df) for feed, df in raw_feeds.items()}
    return union_with_label("source", changes)


def rejected_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine sales lines dropped by cleaning: returns and exact or conflicting duplicates."""
    quarantine = VersionedTable(output_folder(spark, output_dir) / "rejected_sales")
    quarantine.replace(
        sales_lines.rejected_lines(Extracts(spark, data_dir).raw("sales"))
    )
    return quarantine.read().select(
        SOURCE_ORDER_COLUMN, "transaction_id", "reason", "kept_src_order"
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source, transaction and product revenue by month."""
    extracts = Extracts(spark, data_dir)
    return sales_lines.revenue_reconciliation(extracts.raw("sales"), extracts.catalog)


def revenue_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned sales whose reported revenue is inconsistent with units, price and discount."""
    return sales_lines.revenue_mismatches(Extracts(spark, data_dir).sales)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales priced far from the product's median, e.g. due to a misplaced decimal point."""
    return sales_lines.price_outliers(Extracts(spark, data_dir).sales)


def currency_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each month's revenue has a foreign or missing currency."""
    return sales_lines.currency_exposure(Extracts(spark, data_dir).sales)


def missed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missed file deliveries that silently left daily runs incomplete."""
    return deliveries.missed_deliveries(Drops.from_tables(spark, data_dir))


def run_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with no successful run or with anomalous row counts."""
    return runs.run_log_audit(read_table(spark, data_dir, "run_history"))


def orphan_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List codes missing from the catalog, with revenue, stock value and a suggested match."""
    extracts = Extracts(spark, data_dir)
    return codes.orphan_codes(extracts.catalog, extracts.sales, extracts.inventory)


def product_code_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the crosswalk from each raw product code variant to its canonical code."""
    return codes.code_crosswalk(Extracts(spark, data_dir).raw_feeds())


def number_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List numeric cells altered by parsing, and flag those that may have been misparsed."""
    return cells.number_parse_audit(
        Extracts(spark, data_dir).raw_feeds("sales", "inventory")
    )


def date_parse_audit(
    spark: SparkSession, data_dir: str, date_formats: Sequence[str] = ("dd/MM/yyyy",)
) -> DataFrame:
    """List date strings that cleaning parses to null, with any dates that extra formats recover."""
    return cells.date_parse_audit(Extracts(spark, data_dir).raw_feeds(), date_formats)


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: null, blank and distinct counts, maximum length and mode."""
    return cells.column_profile(Extracts(spark, data_dir).raw_feeds())


def inventory_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inventory issues, e.g. unknown stock, stale flags, over-reservation and duplicates."""
    return stock_line_issues(Extracts(spark, data_dir).raw("inventory"))


def duplicate_product_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate products listed under different codes, and sum revenue per cluster."""
    return duplicate_clusters(Extracts(spark, data_dir).product_sales)
