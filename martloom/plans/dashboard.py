"""Precompute the dashboard reports so that viewing a chart does not rerun its query."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martloom.reports.dashboard import Selection, product_reports, sales_reports
from martloom.reports.stock import days_of_cover, dead_stock
from martloom.sinks.publishing import PublishedTables
from martloom.storage.folders import Folder
from martloom.storage.tables import replace_all


def refresh_dashboard(output_dir: Folder) -> dict[str, DataFrame]:
    """Overwrite each report in `reports` from the published tables and return the stored copies."""
    published = PublishedTables(output_dir)
    reports = product_reports(published.read("unified_products"))
    reports |= sales_reports(published.read("unified_transactions"))
    return replace_all(output_dir / "reports", reports)


def write_requested_reports(
    output_dir: Folder, request_name: str, selection: Selection, as_of: date
) -> dict[str, DataFrame]:
    """Write a selection's product and stock reports to `requests/<request_name>` and return them.

    Only the published tables are read. `as_of` is the sales cutoff date for the stock reports and
    does not affect the product reports.
    """
    published = PublishedTables(output_dir)
    products_df = selection.apply(published.read("unified_products"))
    month_filter = col("sale_year_month") <= as_of.isoformat()[:7]
    sales_df = published.read("unified_transactions").filter(month_filter)
    reports = product_reports(products_df) | {
        "days_of_cover": days_of_cover(products_df, sales_df, as_of),
        "dead_stock": dead_stock(products_df, sales_df, as_of),
    }
    return replace_all(output_dir / "requests" / request_name, reports)
