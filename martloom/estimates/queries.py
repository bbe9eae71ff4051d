"""Predefined estimation queries over a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martloom.estimates import forecast, imputation, pricing, risks, segments, sketches
from martloom.history.stock import build_stock_readings
from martloom.model.extracts import Extracts
from martloom.operators.sampling import stratified_sample
from martloom.sources.tables import read_table


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active products and reps by region and month, including totals."""
    return sketches.estimate_distinct_coverage(Extracts(spark, data_dir).sales)


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of net revenue per sale for each category."""
    return sketches.estimate_revenue_quantiles(Extracts(spark, data_dir).transactions)


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent product codes in the raw sales feed, with estimated row counts."""
    return sketches.find_frequent_products(Extracts(spark, data_dir).raw("sales"))


def transaction_sample(
    spark: SparkSession, data_dir: str, size: int = 10_000, seed: int = 99
) -> DataFrame:
    """Return a weighted, spreadsheet-sized sample of transactions, stratified by month."""
    extracts = Extracts(spark, data_dir)
    sample_df = stratified_sample(
        extracts.sales, "sale_year_month", "transaction_id", size, seed
    )
    categories = extracts.catalog.select("product_code", "category")
    return sample_df.join(categories, "product_code", "left").select(
        "transaction_id",
        "product_code",
        "category",
        "region",
        "sale_year_month",
        "net_revenue",
        "sample_weight",
    )


def monthly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly selling price index, controlling for product mix."""
    return pricing.monthly_price_index(Extracts(spark, data_dir).sales)


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of discounts on units per sale for each category."""
    extracts = Extracts(spark, data_dir)
    return pricing.estimate_discount_response(extracts.sales, extracts.catalog)


def product_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products with sales into six segments by revenue, volume, price and stock."""
    return segments.product_segments(Extracts(spark, data_dir).product_figures)


def demand_forecast(
    spark: SparkSession, data_dir: str, origin: date = date(2025, 6, 2)
) -> DataFrame:
    """Forecast weekly units per product for four weeks from `origin`, alongside actuals."""
    return forecast.forecast_demand(Extracts(spark, data_dir).sales, origin)


def impute_region(
    spark: SparkSession, data_dir: str, test_from: date = date(2025, 4, 1)
) -> DataFrame:
    """Predict the region for sales that lack one and for a test set of recent sales."""
    return imputation.impute_region(Extracts(spark, data_dir).sales, test_from)


def impute_unit_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every product's unit cost, including known costs for evaluating accuracy."""
    return imputation.impute_unit_cost(Extracts(spark, data_dir).product_sales)


def return_risk(
    spark: SparkSession, data_dir: str, score_from: date = date(2025, 4, 1)
) -> DataFrame:
    """Predict the probability that each recent sales line is a return."""
    extracts = Extracts(spark, data_dir)
    return risks.predict_return_risk(
        extracts.raw("sales"), extracts.catalog, score_from, extracts.sold_codes
    )


def stock_out_risk(
    spark: SparkSession, data_dir: str, score_from: date = date(2025, 5, 1)
) -> DataFrame:
    """Predict the probability that each location is out of stock at its next inventory count."""
    readings = build_stock_readings(read_table(spark, data_dir, "inventory_counts"))
    return risks.predict_stock_out_risk(readings, score_from)
