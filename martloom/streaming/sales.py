"""Tables maintained incrementally from a stream of raw sales lines.

If lines arrive in source order, each table matches its batch equivalent over the same input.
Otherwise, deduplication keeps the first line to arrive for each ID.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from martloom.feeds import SOURCE_ORDER_COLUMN
from martloom.functions.aggregates import total
from martloom.functions.dates import week_start
from martloom.model.merge import enrich_sales, unify_products
from martloom.model.rollups import (
    combine_subtotals,
    sales_subtotals,
    summarize_subtotals,
)
from martloom.model.sales import parse_sales
from martloom.operators.sizing import fits_broadcast
from martloom.storage.folders import Folder
from martloom.storage.scratch import materialize
from martloom.storage.tables import AppendTable, VersionedTable
from martloom.streaming.new_sales import process_new_sales

_SUBTOTAL_KEYS = ("product_code", "region")


class ProductJob:
    """Refreshes the product table from new sales without rescanning historical sales."""

    def __init__(self, folder: Folder, date_formats: Sequence[str] = ()):
        self._folder = folder
        self._date_formats = date_formats
        self._subtotals = VersionedTable(folder / "subtotals")
        self._products = VersionedTable(folder / "products")

    def catch_up(
        self, raw_stream: DataFrame, catalog: DataFrame, stock_totals: DataFrame
    ) -> None:
        """Ingest any new sales, then always rebuild the table with the given catalog and stock."""
        sales_table = AppendTable(
            self._folder / "sales", parse_sales(raw_stream).schema
        )
        process_new_sales(
            raw_stream, sales_table.append, self._folder, self._date_formats
        )
        sales_totals = summarize_subtotals(self._folded_subtotals(sales_table))
        self._products.replace(
            unify_products(catalog, sales_totals, stock_totals).drop(
                SOURCE_ORDER_COLUMN
            )
        )

    def read(self) -> DataFrame:
        return self._products.read()

    def _folded_subtotals(self, sales_table: AppendTable) -> DataFrame:
        """Merge pending batches into the stored subtotals, versioned by last merged batch ID."""
        last_batch_id = self._subtotals.version()
        pending_ids = [
            n for n in sales_table.loads() if last_batch_id is None or n > last_batch_id
        ]
        subtotals = sales_subtotals(sales_table.read(pending_ids), _SUBTOTAL_KEYS)
        if last_batch_id is not None:
            combined = subtotals.unionByName(self._subtotals.read())
            subtotals = combine_subtotals(combined, _SUBTOTAL_KEYS)
        if not pending_ids:
            return subtotals
        self._subtotals.replace(subtotals, version=pending_ids[-1])
        return self._subtotals.read()


class TransactionJob:
    """Appends each sale to the transaction table exactly once, enriched with product attributes."""

    def __init__(self, folder: Folder, date_formats: Sequence[str] = ()):
        self._folder = folder
        self._date_formats = date_formats
        self._transactions = AppendTable(folder / "transactions")

    def catch_up(self, raw_stream: DataFrame, catalog: DataFrame) -> None:
        def write_sales(sales: DataFrame, batch_id: int) -> bool:
            if self._transactions.has(batch_id):
                return False
            if not fits_broadcast(catalog):
                # The non-broadcast join reads the sales twice to detect skewed product keys.
                sales = materialize(sales)
            return self._transactions.append(
                enrich_sales(sales, catalog).drop(SOURCE_ORDER_COLUMN), batch_id
            )

        process_new_sales(raw_stream, write_sales, self._folder, self._date_formats)

    def read(self) -> DataFrame:
        return self._transactions.read()


class WeeklyRevenueJob:
    """Aggregates sales, units and revenue by region and week. Late data updates its sale week."""

    def __init__(self, folder: Folder, date_formats: Sequence[str] = ()):
        self._folder = folder
        self._date_formats = date_formats
        self._totals = VersionedTable(folder / "totals")

    def catch_up(self, raw_stream: DataFrame) -> None:
        process_new_sales(raw_stream, self._add, self._folder, self._date_formats)

    def read(self) -> DataFrame:
        return self._totals.read()

    def _add(self, sales: DataFrame, batch_id: int) -> bool:
        """Merge a batch into the stored totals, versioned by last merged batch ID."""
        last_batch_id = self._totals.version()
        if last_batch_id is not None and last_batch_id >= batch_id:
            return False
        df = sales.select(
            "region",
            week_start(col("sale_date")).alias("week_start"),
            lit(1).cast("long").alias("sales_count"),
            "units_sold",
            "net_revenue",
        )
        if last_batch_id is not None:
            df = df.unionByName(self._totals.read())
        totals = df.groupBy("region", "week_start").agg(
            F.sum("sales_count").alias("sales_count"),
            total("units_sold").alias("units_sold"),
            total("net_revenue").alias("net_revenue"),
        )
        self._totals.replace(totals, version=batch_id)
        return True
