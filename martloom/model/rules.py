"""Predefined queries that show the inputs and output of each transformation rule in the model.

They explain how a value was derived by calling the same functions as the model. Use a row's
`src_order` or product code to trace it back to the extract.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from martloom.feeds import FEEDS, SOURCE_ORDER_COLUMN
from martloom.functions import dates, numbers, text
from martloom.model import catalog, inventory, merge, rollups, sales
from martloom.model.extracts import Extracts
from martloom.operators.stacking import union_with_label


def canonical_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw product code and its normalized form."""
    columns = dict.fromkeys(FEEDS, ["product_code"])
    return _apply_rule_to_columns(
        Extracts(spark, data_dir), columns, text.canonical_code
    )


def lenient_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw sales and inventory quantity and its parsed numeric value."""
    columns = {
        name: list(feed.quantities) for name, feed in FEEDS.items() if feed.quantities
    }
    return _apply_rule_to_columns(
        Extracts(spark, data_dir), columns, numbers.lenient_number
    )


def strict_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw catalog cost and, if it is a decimal literal, its parsed value."""
    return _apply_rule_to_columns(
        Extracts(spark, data_dir), {"catalog": ["unit_cost"]}, numbers.strict_number
    )


def lenient_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw date and its parsed timestamp, which is null if parsing fails."""
    columns = {name: [feed.date_column] for name, feed in FEEDS.items()}
    return _apply_rule_to_columns(
        Extracts(spark, data_dir), columns, dates.parse_timestamp
    )


def truthy_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw catalog active flag and its parsed boolean value."""
    return _apply_rule_to_columns(
        Extracts(spark, data_dir), {"catalog": ["is_active"]}, text.truthy_flag
    )


def default_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw region and the label it is reported under."""
    return _apply_rule_to_columns(
        Extracts(spark, data_dir),
        {"sales": ["region"]},
        lambda region: text.label_or_default(region, sales.UNKNOWN_REGION),
    )


def calendar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month, year and quarter of each sales row."""
    labelled_df = sales.add_calendar_labels(_read_typed_sales(spark, data_dir))
    return labelled_df.select(SOURCE_ORDER_COLUMN, "sale_date", *sales.CALENDAR_LABELS)


def round_scaled_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales row's discounted price, unrounded and rounded to two and four decimals."""
    price = col("unit_price") * (1 - col("discount_pct"))
    return _read_typed_sales(spark, data_dir).select(
        SOURCE_ORDER_COLUMN,
        price.alias("discounted_price"),
        numbers.round_scaled(price, 2).alias("two_decimals"),
        numbers.round_scaled(price, 4).alias("four_decimals"),
    )


def drop_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter returns out of the raw sales rows."""
    return sales.drop_returns(Extracts(spark, data_dir).raw("sales"))


def keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw sales by transaction ID, keeping the first row that is not a return."""
    return sales.deduplicate_transactions(drop_returns(spark, data_dir))


def repair_gross_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales row's gross revenue before and after imputing missing values."""
    sales_df = _read_typed_sales(spark, data_dir).withColumn(
        "stated_gross", col("gross_revenue")
    )
    return sales.fill_gross_revenue(sales_df).select(
        SOURCE_ORDER_COLUMN, "units_sold", "unit_price", "stated_gross", "gross_revenue"
    )


def repair_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales row's net revenue before and after imputing missing values."""
    sales_df = _read_typed_sales(spark, data_dir).withColumn(
        "stated_net", col("net_revenue")
    )
    return sales.fill_net_revenue(sales.fill_gross_revenue(sales_df)).select(
        SOURCE_ORDER_COLUMN,
        "gross_revenue",
        "discount_pct",
        "stated_net",
        "net_revenue",
    )


def fill_missing_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's on-hand and reserved stock before and after filling nulls with zero."""
    originals = {
        "stated_on_hand": col("stock_on_hand"),
        "stated_reserved": col("reserved_stock"),
    }
    parsed_df = inventory.parse_inventory(Extracts(spark, data_dir).raw("inventory"))
    return inventory.fill_missing_stock(parsed_df.withColumns(originals)).select(
        SOURCE_ORDER_COLUMN, *originals, "stock_on_hand", "reserved_stock"
    )


def available_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inventory row's available stock with its on-hand and reserved stock."""
    return Extracts(spark, data_dir).inventory.select(
        SOURCE_ORDER_COLUMN, "stock_on_hand", "reserved_stock", "available_stock"
    )


def stock_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inventory row's reorder and stock-out flags with its stock and reorder point."""
    return Extracts(spark, data_dir).inventory.select(
        SOURCE_ORDER_COLUMN,
        "stock_on_hand",
        "reorder_point",
        "below_reorder",
        "stock_out",
    )


def catalog_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product attributes used to enrich sales."""
    return catalog.select_sale_attributes(Extracts(spark, data_dir).catalog)


def distinct_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct sales regions for each product code."""
    totals = rollups.sales_by_product(Extracts(spark, data_dir).sales)
    return totals.select("product_code", "regions_sold_in")


def most_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent sales region for each product code."""
    totals = rollups.sales_by_product(Extracts(spark, data_dir).sales)
    return totals.select("product_code", "top_region")


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and list of distinct warehouses for each product code."""
    totals = rollups.inventory_by_product(Extracts(spark, data_dir).inventory)
    return totals.select("product_code", "warehouse_count", "warehouses")


def any_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each product is below its reorder point or out of stock in any warehouse."""
    totals = rollups.inventory_by_product(Extracts(spark, data_dir).inventory)
    return totals.select("product_code", "any_below_reorder", "any_stock_out")


def attach_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join sales totals to the catalog. Products with no sales get nulls."""
    extracts = Extracts(spark, data_dir)
    return merge.join_totals(extracts.catalog, rollups.sales_by_product(extracts.sales))


def attach_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join stock totals to the catalog. Products with no inventory rows get nulls."""
    return Extracts(spark, data_dir).product_stock


def revenue_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's net revenue per unit with its net revenue and units sold."""
    return Extracts(spark, data_dir).product_sales.select(
        "product_code", "total_net_revenue", "total_units_sold", "revenue_per_unit"
    )


def gross_margin_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's gross margin with its net revenue, unit cost and units sold."""
    return Extracts(spark, data_dir).product_sales.select(
        "product_code",
        "total_net_revenue",
        "unit_cost",
        "total_units_sold",
        "gross_margin_usd",
    )


def gross_margin_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's gross margin percentage with its margin in USD and net revenue."""
    return Extracts(spark, data_dir).product_sales.select(
        "product_code", "gross_margin_usd", "total_net_revenue", "gross_margin_pct"
    )


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's inventory turnover with its units sold and stock on hand."""
    return Extracts(spark, data_dir).product_figures.select(
        "product_code", "total_units_sold", "total_stock_on_hand", "inventory_turnover"
    )


def coverage_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each product has matching sales and inventory records."""
    products = Extracts(spark, data_dir).product_figures
    return products.select("product_code", "has_sales", "has_inventory")


def _read_typed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.cast_sales_columns(Extracts(spark, data_dir).raw("sales"))


def _apply_rule_to_columns(
    extracts: Extracts, columns: dict[str, list[str]], rule: Callable[[Column], Column]
) -> DataFrame:
    unpivoted = {
        feed: extracts.raw(feed).unpivot(
            SOURCE_ORDER_COLUMN, names, "column_name", "raw_text"
        )
        for feed, names in columns.items()
    }
    return union_with_label("source", unpivoted).withColumn(
        "cleaned", rule(col("raw_text"))
    )
