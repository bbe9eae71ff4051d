"""The product model over a folder of extracts, for queries that start from raw data."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martloom.feeds import FEEDS, SOURCE_ORDER_COLUMN
from martloom.functions.text import canonical_code
from martloom.model.catalog import clean_catalog
from martloom.model.inventory import clean_inventory
from martloom.model.merge import add_margins, join_totals, enrich_sales, unify_products
from martloom.model.rollups import (
    inventory_by_product,
    sales_by_product,
    sales_metrics_by_product,
)
from martloom.model.sales import clean_sales
from martloom.sources.tables import read_table


@dataclass(frozen=True)
class Extracts:
    """DataFrames over `catalog_extract`, `sales_extract` and `inventory_extract` in `data_dir`.

    Tables are opened lazily, only when a query needs them.
    """

    spark: SparkSession
    data_dir: str

    def raw(self, feed: str) -> DataFrame:
        """Read a feed's raw rows, keeping the source order column and dropping `received_at`."""
        return read_table(self.spark, self.data_dir, f"{feed}_extract").drop(
            "received_at"
        )

    def raw_feeds(self, *feeds: str) -> dict[str, DataFrame]:
        """Read the raw rows of the given feeds, or of all three by default."""
        return {feed: self.raw(feed) for feed in feeds or FEEDS}

    @cached_property
    def catalog(self) -> DataFrame:
        return clean_catalog(self.raw("catalog")).drop(SOURCE_ORDER_COLUMN)

    @cached_property
    def sales(self) -> DataFrame:
        return clean_sales(self._raw_sales)

    @cached_property
    def inventory(self) -> DataFrame:
        return clean_inventory(self.raw("inventory"))

    @cached_property
    def products(self) -> DataFrame:
        """The full product table."""
        stock_totals = inventory_by_product(self.inventory)
        return unify_products(self.catalog, sales_by_product(self.sales), stock_totals)

    @cached_property
    def product_figures(self) -> DataFrame:
        """The product table without its two region columns, which saves a shuffle."""
        stock_totals = inventory_by_product(self.inventory)
        return unify_products(
            self.catalog, sales_metrics_by_product(self.sales), stock_totals
        )

    @cached_property
    def product_sales(self) -> DataFrame:
        """The catalog with sales metrics and margins, for reports that don't need inventory."""
        return add_margins(
            join_totals(self.catalog, sales_metrics_by_product(self.sales))
        )

    @cached_property
    def product_stock(self) -> DataFrame:
        """The catalog with stock totals, for reports that don't need sales totals."""
        return join_totals(self.catalog, inventory_by_product(self.inventory))

    @cached_property
    def transactions(self) -> DataFrame:
        return enrich_sales(self.sales, self.catalog, census=self.sold_codes)

    @cached_property
    def sold_codes(self) -> DataFrame:
        """The normalized code of each raw sales row: a single-column scan to detect hot keys."""
        return self._raw_sales.select(
            canonical_code(col("product_code")).alias("product_code")
        )

    @cached_property
    def _raw_sales(self) -> DataFrame:
        return self.raw("sales")
