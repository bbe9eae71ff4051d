"""Detect changes in the product table between consecutive successful daily runs."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    current_date,
    lit,
    struct,
    when,
)

from martloom.feeds import SOURCE_ORDER_COLUMN
from martloom.functions.numbers import round_scaled
from martloom.model.catalog import clean_catalog
from martloom.model.datasets import dataset_schemas
from martloom.model.inventory import clean_inventory
from martloom.model.merge import unify_products
from martloom.model.rollups import inventory_by_product, sales_by_product
from martloom.model.sales import clean_sales
from martloom.operators.literals import literal_table
from martloom.operators.stacking import union_by_name
from martloom.sinks.rendering import parse_table
from martloom.sinks.snapshots import Snapshots, list_archived_runs
from martloom.sources.drops import Drops, to_raw_tables, get_daily_readiness
from martloom.storage.folders import Folder
from martloom.storage.scratch import materialize

_DAY_KEYS = ("run_date",)
_KEY = ["run_date", "product_code", "previous_run_date"]


def product_changes(drops: Drops) -> DataFrame:
    """Return the products added, removed or changed on each day that passes the readiness check.

    All days are cleaned and merged in one query plan, with `run_date` as part of every key.
    """
    scans = drops.scan(keep=True)
    run_dates = sorted(
        row.run_date for row in get_daily_readiness(scans).filter("is_ready").collect()
    )
    raw_dfs = {
        feed: df.filter(col("run_date").isin(run_dates))
        for feed, df in to_raw_tables(scans, *_DAY_KEYS).items()
    }
    products_df = unify_products(
        clean_catalog(raw_dfs["catalog"], _DAY_KEYS).drop(SOURCE_ORDER_COLUMN),
        sales_by_product(clean_sales(raw_dfs["sales"], _DAY_KEYS), _DAY_KEYS),
        inventory_by_product(clean_inventory(raw_dfs["inventory"]), _DAY_KEYS),
        _DAY_KEYS,
    )
    return compare_runs(
        materialize(products_df.filter(col("product_code").isNotNull())), run_dates
    )


def archived_changes(output_dir: Folder, since: date = date.min) -> DataFrame:
    """Like `product_changes`, but read the product snapshots archived under `output_dir`.

    Source data is not decoded or merged again. Uses the last run of each day from `since` onwards.
    """
    last_run_by_date = {
        run_time.date(): run_time for run_time in list_archived_runs(output_dir)
    }
    run_dates = [day for day in last_run_by_date if day < since][-1:] + [
        day for day in last_run_by_date if day >= since
    ]
    schema = dataset_schemas(output_dir.spark)["unified_products"]

    def read_snapshot(run_date: date) -> DataFrame:
        raw_df = (
            Snapshots(output_dir, last_run_by_date[run_date])
            .read("unified_products")
            .select(*schema.names)
        )
        return parse_table(raw_df, schema).withColumn("run_date", lit(run_date))

    empty_df = literal_table(output_dir.spark, [], schema).withColumn(
        "run_date", current_date()
    )
    products_df = union_by_name([empty_df, *map(read_snapshot, run_dates)])
    return compare_runs(products_df.filter(col("product_code").isNotNull()), run_dates)


def compare_runs(products_df: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Diff product snapshots, identified by `run_date`, for each consecutive pair of dates."""
    date_pairs_df = literal_table(
        products_df.sparkSession,
        pairwise(run_dates),
        "previous_run_date date, run_date date",
    )
    column_types = {
        name: dtype for name, dtype in sorted(products_df.dtypes) if name not in _KEY
    }
    compare_cols = [
        round_scaled(col(name), 6).alias(name) if dtype == "double" else name
        for name, dtype in column_types.items()
    ]

    def build_join_side(alias: str, date_col: str) -> DataFrame:
        run_date = col("run_date").alias(date_col)
        row_struct = struct(*compare_cols).alias(alias)
        return products_df.select(run_date, "product_code", row_struct).join(
            broadcast(date_pairs_df), date_col
        )

    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_cols = [
        when(~old[name].eqNullSafe(new[name]), name) for name in column_types
    ]
    return (
        build_join_side("old", "previous_run_date")
        .join(build_join_side("new", "run_date"), _KEY, "full")
        .filter(~old.eqNullSafe(new))
        .select(
            *_KEY,
            change_type.alias("change_type"),
            when(change_type == "changed", concat_ws("|", *changed_cols)).alias(
                "changed_columns"
            ),
            old["total_net_revenue"].alias("old_net_revenue"),
            new["total_net_revenue"].alias("new_net_revenue"),
        )
    )
