"""Helpers for building raw input tables from inline test data."""

import csv
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from martloom.feeds import CATALOG, INVENTORY, SALES, FeedSpec

_ID, _MOMENT = pa.int64(), pa.timestamp("us")
_FILE_COLUMNS = {
    "file_id": _ID,
    "run_date": pa.date32(),
    "file_name": pa.string(),
    "content": pa.binary(),
}


def _string_columns(*names: str) -> dict[str, pa.DataType]:
    return dict.fromkeys(names, pa.string())


SCHEMAS = {
    "catalog_extract": {"src_order": _ID, **_string_columns(*CATALOG.columns)},
    "sales_extract": {
        "src_order": _ID,
        "received_at": _MOMENT,
        **_string_columns(*SALES.columns),
    },
    "inventory_extract": {"src_order": _ID, **_string_columns(*INVENTORY.columns)},
    "catalog_revisions": {
        "revision_id": _ID,
        "received_at": _MOMENT,
        **_string_columns(*CATALOG.columns),
    },
    "inventory_counts": {
        "count_id": _ID,
        "received_at": _MOMENT,
        **_string_columns(*INVENTORY.columns),
    },
    "product_lookups": {"lookup_id": _ID, **_string_columns("asked_code")},
    "catalog_responses": {
        "request_id": _ID,
        "run_date": pa.date32(),
        "page_offset": _ID,
        **_string_columns("method", "body"),
    },
    "sales_workbooks": _FILE_COLUMNS,
    "inventory_files": _FILE_COLUMNS,
    "exchange_rates": {
        "rate_id": _ID,
        "rate_date": pa.date32(),
        "currency": pa.string(),
        "usd_per_unit": pa.float64(),
    },
    "run_history": {
        "run_timestamp": _MOMENT,
        "catalog_rows": _ID,
        "sales_rows": _ID,
        "inventory_rows": _ID,
        "unified_product_rows": _ID,
        "transaction_rows": _ID,
        **_string_columns("status"),
    },
}


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of input table `name`. Missing columns are null."""
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[name]))


def frame(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def rows_of(text: str) -> list[dict]:
    """Parse indented CSV text into rows numbered by `src_order`. Empty fields become null."""
    records = csv.DictReader(line.lstrip() for line in text.strip().splitlines())
    return [
        {"src_order": position, **{name: cell or None for name, cell in record.items()}}
        for position, record in enumerate(records)
    ]


def make_raw_feed_df(spark: SparkSession, feed: FeedSpec, text: str) -> DataFrame:
    return frame(spark, f"{feed.name}_extract", rows_of(text)).drop("received_at")
