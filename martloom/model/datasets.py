"""Build the five archived and published datasets from the three raw tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from martloom.feeds import FEEDS, SOURCE_ORDER_COLUMN
from martloom.functions.aggregates import total
from martloom.model.catalog import clean_catalog
from martloom.model.inventory import clean_inventory
from martloom.model.merge import enrich_sales, unify_products
from martloom.model.rollups import inventory_by_product, sales_by_product
from martloom.model.sales import clean_sales
from martloom.operators.literals import literal_table
from martloom.operators.stacking import union_with_label
from martloom.storage.concurrency import run_concurrently
from martloom.storage.scratch import materialize

Tables = Mapping[str, DataFrame]

# Maps each dataset to the column whose sum (control total) verifies that a copy is complete.
CONTROL_COLUMNS = {
    "catalog": "unit_cost",
    "sales_clean": "net_revenue",
    "inventory_clean": "available_stock",
    "unified_products": "total_net_revenue",
    "unified_transactions": "gross_revenue",
}

# Maps each dataset to the cleaned feed it matches row for row. The joins preserve row counts.
FEED_BY_DATASET = {
    "catalog": "catalog",
    "sales_clean": "sales",
    "inventory_clean": "inventory",
    "unified_products": "catalog",
    "unified_transactions": "sales",
}


def clean_feeds(
    raw_feeds: Tables, date_formats: Sequence[str] = (), *, stored: bool = False
) -> dict[str, DataFrame]:
    """Clean the raw `catalog`, `sales` and `inventory` tables and return them under the same keys.

    For `stored`, see `clean_sales`.
    """
    return {
        "catalog": clean_catalog(raw_feeds["catalog"], date_formats=date_formats),
        "sales": clean_sales(
            raw_feeds["sales"], date_formats=date_formats, stored=stored
        ),
        "inventory": clean_inventory(raw_feeds["inventory"], date_formats),
    }


def merge_feeds(cleaned: Tables) -> dict[str, DataFrame]:
    """Build the five datasets as query plans over the three cleaned feeds."""
    catalog = cleaned["catalog"]
    sales = cleaned["sales"]
    inventory = cleaned["inventory"]
    products = unify_products(
        catalog, sales_by_product(sales), inventory_by_product(inventory)
    )
    tables = (catalog, sales, inventory, products, enrich_sales(sales, catalog))
    return {
        name: df.drop(SOURCE_ORDER_COLUMN) for name, df in zip(CONTROL_COLUMNS, tables)
    }


def build_datasets(
    raw_feeds: Tables, date_formats: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Clean and join the raw `catalog`, `sales` and `inventory` tables into the five datasets.

    The cleaned feeds are materialized once in scratch space because each is used by several
    datasets. A missing required column raises an error naming it before any work starts; extra
    columns pass through.
    """
    return merge_feeds(
        materialize_all(clean_feeds(raw_feeds, date_formats, stored=True))
    )


def dataset_schemas(spark: SparkSession) -> dict[str, StructType]:
    """Return the standard schema of each of the five datasets."""
    empty_feeds = {
        name: literal_table(
            spark, [], f"{feed.text_schema}, {SOURCE_ORDER_COLUMN} bigint"
        )
        for name, feed in FEEDS.items()
    }
    return {
        name: df.schema for name, df in merge_feeds(clean_feeds(empty_feeds)).items()
    }


def count_datasets(raw_feeds: Tables) -> dict[str, int]:
    """Return the expected row count of each dataset, cleaning each feed only once."""
    counts = count_rows(clean_feeds(raw_feeds))
    return {dataset: counts[feed] for dataset, feed in FEED_BY_DATASET.items()}


def materialize_all(tables: Tables) -> dict[str, DataFrame]:
    """Materialize the tables concurrently in scratch space."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(spark, tables, lambda _, df: materialize(df))


def compute_control_totals(
    tables: Tables, control_columns: Mapping[str, str], label_column: str
) -> DataFrame:
    """Return one row per table with its row count, column count and control total, if any."""
    metrics = {}
    for name, df in tables.items():
        control_total = (
            total(control_columns[name]) if name in control_columns else lit(None)
        )
        metrics[name] = df.agg(
            count("*").alias("row_count"),
            lit(len(df.columns)).cast("long").alias("column_count"),
            control_total.cast("double").alias("control_total"),
        )
    return union_with_label(label_column, metrics)


def count_rows(tables: Tables) -> dict[str, int]:
    """Count the rows of each table in a single query."""
    if not tables:
        return {}
    counts = {
        row.name: row.row_count
        for row in compute_control_totals(tables, {}, "name").collect()
    }
    return {name: counts[name] for name in tables}
