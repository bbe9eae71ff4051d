"""The dashboard's six charts, its scorecards and its filters."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    grouping,
    row_number,
    try_divide,
)

from martloom.functions.aggregates import exact_total, total
from martloom.operators.ordered import with_row_number
from martloom.operators.stacking import union_with_label
from martloom.storage.scratch import materialize

TOP_PRODUCTS = 10

# The column summed as a control total to verify that each stored report is complete.
REPORT_CONTROL_COLUMNS = {
    "revenue_by_category": "net_revenue",
    "top_products": "net_revenue",
    "margin_by_subcategory": "avg_gross_margin_pct",
    "inventory_health": "total_available_stock",
    "scorecards": "total_revenue",
    "monthly_revenue": "net_revenue",
    "revenue_by_region": "net_revenue",
    "days_of_cover": "daily_units",
    "dead_stock": "total_stock_value_usd",
}


@dataclass(frozen=True)
class Selection:
    """Values for the dashboard's three filters. Filters left as None are not applied."""

    categories: Collection[str] | None = None
    suppliers: Collection[str] | None = None
    is_active: bool | None = None

    def apply(self, products: DataFrame) -> DataFrame:
        states = None if self.is_active is None else [self.is_active]
        filters = {
            "category": self.categories,
            "supplier": self.suppliers,
            "is_active": states,
        }
        for column, values in filters.items():
            if values is not None:
                products = products.filter(col(column).isin(list(values)))
        return products


def product_reports(products: DataFrame) -> dict[str, DataFrame]:
    """Return the dashboard reports built from the product table, keyed by name."""
    return {
        "revenue_by_category": revenue_by_category(products),
        "top_products": top_products(products),
        "margin_by_subcategory": margin_by_subcategory(products),
        "inventory_health": inventory_health(products),
        "scorecards": scorecards(products),
    }


def sales_reports(transactions: DataFrame) -> dict[str, DataFrame]:
    """Return the dashboard reports built from the transaction table, keyed by name."""
    return {
        "monthly_revenue": monthly_revenue(transactions),
        "revenue_by_region": revenue_by_region(transactions),
    }


def revenue_by_category(products: DataFrame) -> DataFrame:
    """Return net revenue per category, with `sort_no` ranking by descending revenue."""
    revenue = materialize(_revenue_by(products, "category"))
    return with_row_number(
        revenue, [], _revenue_desc_order("category"), "sort_no"
    ).orderBy("sort_no")


def top_products(products: DataFrame, limit: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top product names by net revenue, aggregating products that share a name."""
    order = _revenue_desc_order("product_name")
    top_n = _revenue_by(products, "product_name").orderBy(*order).limit(limit)
    # The unpartitioned window is safe because it only processes the rows left after the limit.
    return top_n.withColumn(
        "sort_no", row_number().over(Window.orderBy(*order)).cast("long")
    )


def margin_by_subcategory(products: DataFrame) -> DataFrame:
    """Return the mean gross margin percentage per subcategory, not weighted by revenue."""
    return products.groupBy("subcategory").agg(
        avg("gross_margin_pct").alias("avg_gross_margin_pct"),
        count("gross_margin_pct").alias("products_with_margin"),
    )


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Return net revenue per sale month, oldest first. Undated sales sort last as a null month."""
    monthly_totals = sales.groupBy("sale_year_month").agg(
        total("net_revenue").alias("net_revenue")
    )
    return monthly_totals.orderBy(asc_nulls_last("sale_year_month"))


def revenue_by_region(sales: DataFrame) -> DataFrame:
    """Return each region's net revenue and its share of the total."""
    region_totals = sales.groupBy("region").agg(
        total("net_revenue").alias("net_revenue")
    )
    grand_total = region_totals.agg(F.sum("net_revenue")).scalar()
    return region_totals.withColumn(
        "revenue_share", try_divide("net_revenue", grand_total)
    )


def inventory_health(products: DataFrame) -> DataFrame:
    """Return product stock positions, stock-outs first and products with no inventory rows last."""
    positions = products.select(
        "product_code",
        "product_name",
        "category",
        "total_stock_on_hand",
        "total_available_stock",
        "any_below_reorder",
        "any_stock_out",
        "inventory_turnover",
    )
    # The flag has only three values, so sorting by it alone would skew all rows into three tasks.
    return positions.orderBy(desc_nulls_last("any_stock_out"), "product_code")


def scorecards(products: DataFrame) -> DataFrame:
    """Return the dashboard's four headline KPIs in a single row."""
    return products.agg(*_scorecard_aggregates())


def scorecard_cube(products: DataFrame) -> DataFrame:
    """Compute scorecards for every filter combination. `all_` flags mark unfiltered dimensions."""
    flags = {
        "category": "all_categories",
        "supplier": "all_suppliers",
        "is_active": "all_states",
    }
    cube = products.cube(*flags).agg(
        *((grouping(column) == 1).alias(flag) for column, flag in flags.items()),
        *_scorecard_aggregates(),
    )
    return cube.select(*flags.values(), *cube.drop(*flags.values()).columns)


def filtered_report(products: DataFrame, selection: Selection) -> DataFrame:
    """Return the filtered product charts and scorecards as (`report`, `label`, `figure`) rows."""
    dimensions = ("product_code", "product_name", "category", "subcategory")
    measures = ("total_net_revenue", "gross_margin_pct", "any_below_reorder")
    filtered_df = materialize(selection.apply(products).select(*dimensions, *measures))
    charts = {
        "revenue_by_category": _revenue_by(filtered_df, "category"),
        "top_products": top_products(filtered_df).drop("sort_no"),
        "margin_by_subcategory": margin_by_subcategory(filtered_df).drop(
            "products_with_margin"
        ),
        "scorecards": scorecards(filtered_df).unpivot([], None, "label", "figure"),
    }
    return union_with_label(
        "report",
        {name: chart.toDF("label", "figure") for name, chart in charts.items()},
    )


def _revenue_by(products: DataFrame, dimension: str) -> DataFrame:
    return products.groupBy(dimension).agg(
        exact_total("total_net_revenue").alias("net_revenue")
    )


def _revenue_desc_order(dimension: str) -> list[Column]:
    return [desc("net_revenue"), asc_nulls_last(dimension)]


def _scorecard_aggregates() -> list[Column]:
    return [
        # The product table has one row per code, so a distinct count is unnecessary.
        count("product_code").alias("total_products"),
        total("total_net_revenue").alias("total_revenue"),
        avg("gross_margin_pct").alias("avg_gross_margin_pct"),
        count_if("any_below_reorder").alias("products_below_reorder"),
    ]
