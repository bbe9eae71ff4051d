"""Report entry points that run against a directory of extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martloom.model.extracts import Extracts
from martloom.reports import dashboard, products, replenishment, stock, trends

# The as-of date of the extracts.
REPORTING_DAY = date(2025, 6, 30)

# The dashboard's saved filter: active products in core categories from the three main suppliers.
CORE_RANGE = dashboard.Selection(
    categories=("Garden", "Kitchen", "Cycling"),
    suppliers=("Orvandel Works", "Quillmarrow & Sons", "Tessarune Trading"),
    is_active=True,
)


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue per product category, in descending order."""
    return dashboard.revenue_by_category(Extracts(spark, data_dir).product_sales)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten product names by net revenue."""
    return dashboard.top_products(Extracts(spark, data_dir).product_sales)


def margin_by_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average gross margin percentage per subcategory."""
    return dashboard.margin_by_subcategory(Extracts(spark, data_dir).product_sales)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue per month."""
    return dashboard.monthly_revenue(Extracts(spark, data_dir).sales)


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's net revenue and share of the total."""
    return dashboard.revenue_by_region(Extracts(spark, data_dir).sales)


def inventory_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's stock position and turnover, with stock-outs first."""
    return dashboard.inventory_health(Extracts(spark, data_dir).product_figures)


def scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total products, total revenue, average margin and products below reorder point."""
    return dashboard.scorecards(Extracts(spark, data_dir).product_figures)


def filtered_report(
    spark: SparkSession, data_dir: str, selection: dashboard.Selection = CORE_RANGE
) -> DataFrame:
    """Return product chart data and scorecards filtered by category, supplier and active flag."""
    return dashboard.filtered_report(
        Extracts(spark, data_dir).product_figures, selection
    )


def dashboard_filter_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the four scorecards for every combination of dashboard filters."""
    return dashboard.scorecard_cube(Extracts(spark, data_dir).product_figures)


def category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per category with MoM and YoY ratios and the year-to-date total."""
    return trends.category_growth(Extracts(spark, data_dir).transactions)


def rolling_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing 7-day and 28-day revenue per product for each day with sales."""
    return trends.rolling_product_revenue(Extracts(spark, data_dir).sales)


def launch_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product revenue by launch quarter and months since launch."""
    extracts = Extracts(spark, data_dir)
    return trends.launch_cohorts(extracts.sales, extracts.catalog)


def daily_sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales counts per region, flagging outliers against the weekday baseline."""
    return trends.daily_sales_anomalies(Extracts(spark, data_dir).sales)


def abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    return products.abc_classes(Extracts(spark, data_dir).product_sales)


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare suppliers by product count, revenue, margin, stock value and stock-outs."""
    return products.supplier_scorecard(Extracts(spark, data_dir).product_figures)


def warehouse_summary(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Summarize products, stock, value, weight, shortages and overdue recounts per warehouse."""
    return stock.warehouse_summary(Extracts(spark, data_dir).inventory, as_of)


def days_of_cover(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Estimate how many days each product's available stock will last at its recent sales rate."""
    extracts = Extracts(spark, data_dir)
    return stock.days_of_cover(extracts.product_stock, extracts.sales, as_of)


def dead_stock(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Return in-stock products with no sales for at least 180 days, and their stock value."""
    extracts = Extracts(spark, data_dir)
    return stock.dead_stock(extracts.product_stock, extracts.sales, as_of)


def reorder_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suggested orders per product and warehouse, with supplier, cost and weight."""
    extracts = Extracts(spark, data_dir)
    return replenishment.reorder_list(extracts.inventory, extracts.catalog)


def stock_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest surplus stock transfers between warehouses to cover shortages before reordering."""
    return replenishment.stock_transfers(Extracts(spark, data_dir).inventory)


def reorder_point_review(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Compare each product's current reorder points with a suggested level based on demand."""
    extracts = Extracts(spark, data_dir)
    return replenishment.reorder_point_review(extracts.sales, extracts.inventory, as_of)
