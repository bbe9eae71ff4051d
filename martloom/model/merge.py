"""Join the cleaned feeds into the product and transaction tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, try_divide

from martloom.functions.numbers import round_scaled
from martloom.model.catalog import SALE_ATTRIBUTES, select_sale_attributes
from martloom.model.sales import CLEAN_SALES_COLUMNS
from martloom.operators.joins import lookup_join

TRANSACTION_COLUMNS = (*CLEAN_SALES_COLUMNS, *SALE_ATTRIBUTES)


def unify_products(
    catalog: DataFrame,
    sales_totals: DataFrame,
    stock_totals: DataFrame,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return every catalog product with its sales totals, stock totals, margin and turnover.

    All three inputs have one row per product code and are already partitioned by it, so the joins
    have no skew and need no additional shuffle.
    """
    products = join_totals(
        join_totals(catalog, sales_totals, within), stock_totals, within
    )
    return add_coverage_flags(add_turnover(add_margins(products)))


def join_totals(
    products: DataFrame, totals: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Left join per-product totals. Unmatched products get nulls; unmatched totals are dropped."""
    return products.join(totals, [*within, "product_code"], "left")


def add_margins(products: DataFrame) -> DataFrame:
    """Add revenue per unit and gross margin (net revenue minus cost). A zero divisor gives null."""
    revenue = col("total_net_revenue")
    units = col("total_units_sold")
    margin = round_scaled(revenue - col("unit_cost") * units)
    return products.withColumns(
        {
            "revenue_per_unit": round_scaled(try_divide(revenue, units)),
            "gross_margin_usd": margin,
            "gross_margin_pct": round_scaled(try_divide(margin, revenue) * 100),
        }
    )


def add_turnover(products: DataFrame) -> DataFrame:
    """Add turnover: units sold / stock on hand (including reserved), or null with no stock."""
    turnover = try_divide("total_units_sold", "total_stock_on_hand")
    return products.withColumn("inventory_turnover", round_scaled(turnover))


def add_coverage_flags(products: DataFrame) -> DataFrame:
    """Flag whether each product has matching sales and inventory records."""
    return products.withColumns(
        {
            "has_sales": col("total_transactions").isNotNull(),
            "has_inventory": col("total_stock_on_hand").isNotNull(),
        }
    )


def enrich_sales(
    sales: DataFrame, catalog: DataFrame, census: DataFrame | None = None
) -> DataFrame:
    """Join product attributes onto each sale. They are null for codes missing from the catalog.

    An extra sales column whose name collides with an attribute is renamed to `sales_<name>`. For
    `census`, see `lookup_join`.
    """
    renames = {
        name: f"sales_{name}"
        for name in sales.columns
        if name.lower() in SALE_ATTRIBUTES
    }
    return lookup_join(
        sales.withColumnsRenamed(renames),
        select_sale_attributes(catalog),
        ["product_code"],
        spread_by=["transaction_id"],
        census=census,
    )


def flag_listed(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add `is_listed`, which is true if the product code is in the catalog.

    Expects `df` to be pre-aggregated to a few rows per product code.
    """
    catalog_codes = catalog.select("product_code", lit(True).alias("is_listed"))
    return df.join(catalog_codes, "product_code", "left").fillna({"is_listed": False})
