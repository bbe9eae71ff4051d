"""Predefined queries over catalog revisions, late sales, exchange rates and stock counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martloom.functions.dates import to_epoch_micros
from martloom.history import catalog, currency, late_sales, stock
from martloom.model.extracts import Extracts
from martloom.model.sales import clean_sales
from martloom.operators.loads import split_into_batches
from martloom.sources.tables import read_table
from martloom.storage.scratch import output_folder
from martloom.storage.tables import VersionedTable


def catalog_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Upsert revised and new records into the stored catalog in batches, and return the result."""
    stored_catalog = catalog.StoredCatalog(output_folder(spark, output_dir) / "catalog")
    stored_catalog.start_from(Extracts(spark, data_dir).catalog)
    revisions = read_table(spark, data_dir, "catalog_revisions")
    arrival_micros = to_epoch_micros(col("received_at"))
    for batch in split_into_batches(revisions, arrival_micros, loads).values():
        stored_catalog.merge(batch)
    return stored_catalog.read()


def catalog_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each product's attributes, with validity intervals."""
    revisions = read_table(spark, data_dir, "catalog_revisions")
    return catalog.catalog_versions(Extracts(spark, data_dir).catalog, revisions)


def margin_at_historic_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sale's margin using the unit cost as of the sale date."""
    extracts = Extracts(spark, data_dir)
    versions = catalog_versions(spark, data_dir)
    return catalog.compute_margin_at_historic_cost(
        extracts.sales, versions, extracts.sold_codes
    )


def late_sales_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Load sales in arrival order, partitioned by sale month, and return the restatements."""
    sales = clean_sales(read_table(spark, data_dir, "sales_extract"))
    folder = output_folder(spark, output_dir) / "sales_by_month"
    return late_sales.compute_restatements(
        late_sales.load_by_sale_month(sales, folder, loads)
    )


def sales_in_usd(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each sale's USD revenue at the rate as of its date, or the reason conversion failed."""
    table = VersionedTable(output_folder(spark, output_dir) / "sales_in_usd")
    quotes = read_table(spark, data_dir, "exchange_rates")
    table.replace(
        currency.convert_sales_to_usd(Extracts(spark, data_dir).sales, quotes)
    )
    return table.read()


def stock_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock per product, warehouse and count day, with the change between counts."""
    return stock.build_stock_readings(read_table(spark, data_dir, "inventory_counts"))


def stock_out_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock-out periods and their durations per product and warehouse."""
    return stock.stock_out_spells(stock_readings(spark, data_dir))


def sales_during_stock_outs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a product's sales for each period in which a warehouse was out of stock."""
    periods = stock_out_spells(spark, data_dir)
    return stock.aggregate_stock_out_sales(periods, Extracts(spark, data_dir).sales)


def month_end_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end stock and its value per warehouse, forward-filling the latest count."""
    return stock.month_end_stock(stock_readings(spark, data_dir))
