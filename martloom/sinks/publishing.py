"""Publish the tables that the dashboard reads.

Tables are published together as a versioned release, committed by a single rename. A release
contains the supplied tables and a manifest mapping each table to the release with its latest data.

For SQL clients, each table is also exposed as a database view with the same name. These view
definitions never change. They all select from the `Published` view, which is switched to a new
release in a single statement, so readers always see one complete run.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from martloom.feeds import quoted
from martloom.storage.concurrency import run_concurrently
from martloom.storage.folders import Folder
from martloom.storage.tables import VersionedTable

# Maps each published dataset to the table name used by the dashboard.
TABLE_NAMES = {
    "unified_products": "Unified_Products",
    "unified_transactions": "Sales_Transactions",
    "catalog": "Product_Catalog",
    "inventory_clean": "Inventory_Summary",
}

# The column summed as a control total to check each table's completeness.
TABLE_CONTROL_COLUMNS = {
    "Unified_Products": "total_net_revenue",
    "Sales_Transactions": "net_revenue",
    "Product_Catalog": "unit_cost",
    "Inventory_Summary": "available_stock",
}

# Single-row view that identifies the currently published run.
RUN_VIEW = "Published_Run"

_MANIFEST = "release.json"
_MONTH_COLUMN = "sale_year_month"


@dataclass(frozen=True)
class Release:
    """Staged tables that are fully written but not visible to readers until committed."""

    tables: Mapping[str, DataFrame]
    folder: Folder
    target: Folder


@dataclass(frozen=True)
class PublishedTables:
    """Typed Parquet tables stored in `<output>/tables`. Transactions are partitioned by month.

    Once a release has been published with a `database`, all later releases also update its views.
    """

    output: Folder
    database: str | None = None

    def version(self) -> int | None:
        """Return the current release version, or None if nothing has been published."""
        return self._releases.version()

    def run_time(self) -> datetime | None:
        """Return the timestamp of the published run, or None if none was recorded."""
        timestamp = self._manifest().get("run_time")
        return datetime.fromisoformat(timestamp) if timestamp else None

    def has(self, dataset: str) -> bool:
        return TABLE_NAMES[dataset] in self._manifest()["tables"]

    def read(self, dataset: str) -> DataFrame:
        name = TABLE_NAMES[dataset]
        if (entry := self._manifest()["tables"].get(name)) is None:
            raise FileNotFoundError(
                f"{name} has not been published in {self.output.path}"
            )
        folder = self._releases.folder_of(entry["release"]) / name
        return _read(folder, StructType.fromJson(entry["schema"]))

    def publish(
        self, datasets: Mapping[str, DataFrame], run_time: datetime | None = None
    ) -> None:
        """Atomically create or overwrite the tables for the given datasets."""
        self.commit(self.draft(datasets, run_time))

    def draft(
        self,
        datasets: Mapping[str, DataFrame],
        run_time: datetime | None = None,
        *,
        gather_months: bool = True,
    ) -> Release:
        """Write the datasets to a staging folder. This is the first phase of `publish`.

        If `gather_months` is False, skip the shuffle; each task then writes one file per month in
        its partition.
        """
        next_version = (self.version() or 0) + 1
        current_manifest = self._manifest()
        staging_folder = self._releases.folder.new_draft()
        datasets_to_publish = {
            name: df for name, df in datasets.items() if name in TABLE_NAMES
        }

        def write_table(name: str, df: DataFrame) -> DataFrame:
            return _write(df, staging_folder / TABLE_NAMES[name], gather_months)

        tables = run_concurrently(self.output.spark, datasets_to_publish, write_table)
        entries = {
            TABLE_NAMES[name]: {
                "release": next_version,
                "schema": df.schema.jsonValue(),
            }
            for name, df in tables.items()
        }
        manifest = {
            "run_time": run_time and run_time.isoformat(),
            "database": self.database or current_manifest.get("database"),
            "tables": current_manifest["tables"] | entries,
        }
        staging_folder.write_text(_MANIFEST, json.dumps(manifest, indent=2))
        return Release(tables, staging_folder, self._releases.folder_of(next_version))

    def commit(self, release: Release) -> None:
        """Rename the staging folder, then switch views. This is the second phase of `publish`."""
        release.folder.commit_as(release.target)
        if database := self._manifest()["database"]:
            self._switch_views(database)

    def serve(self) -> None:
        """Start maintaining views in `database` without waiting for the next run."""
        self.publish({}, self.run_time())

    def _switch_views(self, database: str) -> None:
        """Point the views at the current release, creating `database` and its views if missing."""
        manifest = self._manifest()
        sql = self.output.spark.sql
        quoted_db = quoted(database)
        table_names = list(manifest["tables"])

        def build_select(
            view_name: str, from_clause: str = "", row_expr: str = "NULL"
        ) -> str:
            projections = [
                f"{row_expr if name == view_name else 'NULL'} AS {name}"
                for name in [RUN_VIEW, *table_names]
            ]
            return f"SELECT '{view_name}' AS view_name, {', '.join(projections)} {from_clause}"

        run_time_expr = (
            f"try_cast('{manifest.get('run_time')}' AS TIMESTAMP_NTZ) AS run_timestamp"
        )
        selects = [build_select(RUN_VIEW, row_expr=f"struct({run_time_expr})")]
        for name, entry in manifest["tables"].items():
            location = (self._releases.folder_of(entry["release"]) / name).uri()
            column_exprs = [
                (
                    f"string({_MONTH_COLUMN}) AS {_MONTH_COLUMN}"
                    if column == _MONTH_COLUMN
                    else quoted(column)
                )
                for column in StructType.fromJson(entry["schema"]).names
            ]
            row_expr = f"struct({', '.join(column_exprs)})"
            selects.append(
                build_select(name, f"FROM parquet.{quoted(location)}", row_expr)
            )

        union_query = " UNION ALL ".join(selects)
        db_location = (self.output / "database").uri()
        sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted_db} LOCATION :home",
            {"home": db_location},
        )
        sql(f"CREATE VIEW IF NOT EXISTS {quoted_db}.Published AS {selects[0]}")
        sql(f"ALTER VIEW {quoted_db}.Published AS {union_query}")
        for name in [*table_names, RUN_VIEW]:
            if not self.output.spark.catalog.tableExists(f"{quoted_db}.{name}"):
                view_query = f"SELECT {name}.* FROM {quoted_db}.Published WHERE view_name = '{name}'"
                sql(
                    f"CREATE VIEW {quoted_db}.{name} WITH SCHEMA EVOLUTION AS {view_query}"
                )

    @property
    def _releases(self) -> VersionedTable:
        return VersionedTable(self.output / "tables")

    def _manifest(self) -> dict:
        if (version := self.version()) is None:
            return {"tables": {}}
        return json.loads(self._releases.folder_of(version).read_text(_MANIFEST))


def _write(df: DataFrame, folder: Folder, gather_months: bool) -> DataFrame:
    if _MONTH_COLUMN not in df.columns:
        df.write.parquet(folder.path)
        return _read(folder, df.schema)
    # Rebalancing compacts a small month into one file and splits a large month across tasks.
    output_df = df.hint("rebalance", _MONTH_COLUMN) if gather_months else df
    output_df.write.partitionBy(_MONTH_COLUMN).parquet(folder.path)
    written_df = _read(folder, df.schema)
    if not any(name.startswith(_MONTH_COLUMN) for name in folder.names()):
        # No partitions were written, so add an empty file from which SQL can infer the schema.
        written_df.write.mode("append").parquet(folder.path)
    return written_df


def _read(folder: Folder, schema: StructType) -> DataFrame:
    return (
        folder.spark.read.schema(schema)
        .parquet(folder.path)
        .select(*map(quoted, schema.names))
    )
