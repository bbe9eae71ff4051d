"""Predefined queries that build the product model's tables from a folder of extracts."""

from pyspark.sql import DataFrame, SparkSession

from martloom.feeds import SOURCE_ORDER_COLUMN
from martloom.model import rollups
from martloom.model.extracts import Extracts


def catalog_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog with normalized codes, typed columns and one row per product."""
    return Extracts(spark, data_dir).catalog


def sales_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, deduplicated sales with imputed revenue, calendar labels and no returns."""
    return Extracts(spark, data_dir).sales.drop(SOURCE_ORDER_COLUMN)


def inventory_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed inventory rows with available stock and the reorder and stock-out flags."""
    return Extracts(spark, data_dir).inventory.drop(SOURCE_ORDER_COLUMN)


def sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales totals, averages, dates and regions per code, even if not in the catalog."""
    return rollups.sales_by_product(Extracts(spark, data_dir).sales)


def inventory_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock totals across warehouses per code, even if not in the catalog."""
    return rollups.inventory_by_product(Extracts(spark, data_dir).inventory)


def unified_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main dashboard table: every product with its sales, stock, margin and turnover."""
    return Extracts(spark, data_dir).products


def unified_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned sales enriched with product attributes from the catalog."""
    return Extracts(spark, data_dir).transactions.drop(SOURCE_ORDER_COLUMN)
