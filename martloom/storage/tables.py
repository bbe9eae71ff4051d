"""Parquet tables with replace, append and upsert semantics.

Every write goes to a staging folder and is committed with a single rename. Existing files are
never modified or deleted, so a failed job leaves the table intact and active readers are
unaffected. Each table assumes a single writer at a time.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from martloom.feeds import quoted
from martloom.operators.first_rows import keep_first
from martloom.operators.literals import literal_table
from martloom.storage.concurrency import run_concurrently
from martloom.storage.folders import Folder
from martloom.storage.scratch import write_and_read


@dataclass(frozen=True)
class StagedVersion:
    """A fully written table version that is not visible to readers until `commit` is called."""

    rows: DataFrame
    folder: Folder
    target: Folder

    def commit(self) -> None:
        self.folder.commit_as(self.target)


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as full snapshots in `v<number>` subfolders, the highest being current."""

    folder: Folder

    def version(self) -> int | None:
        """Return the current version, or None before the first write."""
        names = self.folder.names()
        return max(
            (int(n[1:]) for n in names if n[0] == "v" and n[1:].isdigit()), default=None
        )

    def exists(self) -> bool:
        return self.version() is not None

    def location(self) -> str:
        """Return the URI of the current version's Parquet folder."""
        version = self.version()
        if version is None:
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        return self.folder_of(version).uri()

    def read(self) -> DataFrame:
        return self.folder.spark.read.parquet(self.location())

    def draft(self, df: DataFrame, version: int | None = None) -> StagedVersion:
        """Stage `df` as `version` (the next version by default) without committing it."""
        if version is None:
            version = (self.version() or 0) + 1
        staging_dir = self.folder.new_draft()
        return StagedVersion(
            write_and_read(df, staging_dir), staging_dir, self.folder_of(version)
        )

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        self.draft(df, version).commit()

    def folder_of(self, version: int) -> Folder:
        return self.folder / f"v{version:08d}"


def replace_all(
    folder: Folder, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Replace each named versioned table under `folder` and read the results back."""

    def replace_table(name: str, df: DataFrame) -> DataFrame:
        table = VersionedTable(folder / name)
        table.replace(df)
        return table.read()

    return run_concurrently(folder.spark, tables, replace_table)


class AppendTable:
    """An append-only table that stores each load in a `load=<number>` subfolder.

    Providing a `schema` allows reads before the first load. Partitioned tables require one, since
    an empty load writes no file to infer the schema from.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by

    def loads(self) -> list[int]:
        names = self.folder.names()
        return sorted(
            int(n.removeprefix("load=")) for n in names if n.startswith("load=")
        )

    def has(self, load_id: int) -> bool:
        return self._folder_of(load_id).exists()

    def append(self, df: DataFrame, load_id: int) -> bool:
        """Append `df` as `load_id` unless that load exists. Return whether it was written."""
        if self.has(load_id):
            return False
        staging_dir = self.folder.new_draft()
        if self.partition_by:
            # Salted range partitioning writes small partitions as one file and splits large ones.
            salt = xxhash64(*map(quoted, df.columns))
            df = df.repartitionByRange(*self.partition_by, salt)
        df.write.partitionBy(*self.partition_by).parquet(staging_dir.path)
        staging_dir.commit_as(self._folder_of(load_id))
        return True

    def read(self, load_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given loads, or all loads by default."""
        return self.read_with_loads(load_ids).drop("load")

    def read_with_loads(self, load_ids: Sequence[int] | None = None) -> DataFrame:
        """Like `read`, but include each row's load ID in a `load` column."""
        spark = self.folder.spark
        paths = [
            self._folder_of(n).path
            for n in (self.loads() if load_ids is None else load_ids)
        ]
        reader = spark.read.option("basePath", self.folder.path)
        if self.schema is None:
            if not paths:
                raise FileNotFoundError(
                    f"nothing has been written to {self.folder.path}"
                )
            return reader.parquet(*paths)
        schema = StructType(list(self.schema)).add("load", "long")
        if not paths:
            return literal_table(spark, [], schema)
        return reader.schema(schema).parquet(*paths).select(*map(quoted, schema.names))

    def _folder_of(self, load_id: int) -> Folder:
        return self.folder / f"load={load_id}"


class UpsertTable:
    """A merge-on-read table with one row per key: the first by `precedence` across all upserts.

    An upsert writes only the incoming rows, so its cost scales with the load, not the table. Reads
    merge these changes with the base table, which is compacted every `compact_every` upserts.
    Precedence depends only on row values, so upserts are idempotent and may arrive out of order.
    """

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        precedence: Sequence[Column],
        compact_every: int = 8,
    ):
        self._base = VersionedTable(folder / "base")
        self._changes = AppendTable(folder / "changes")
        self._keys = keys
        self._precedence = precedence
        self._compact_every = compact_every

    def exists(self) -> bool:
        return self._last_load() > 0

    def upsert(self, df: DataFrame) -> None:
        load_id = self._last_load() + 1
        self._changes.append(keep_first(df, self._keys, self._precedence), load_id)
        if load_id - (self._base.version() or 0) >= self._compact_every:
            self._base.replace(self.read(), version=load_id)

    def read(self) -> DataFrame:
        base_version = self._base.version() or 0
        pending_ids = [
            load_id for load_id in self._changes.loads() if load_id > base_version
        ]
        if not pending_ids:
            return self._base.read()
        df = self._changes.read(pending_ids)
        if base_version:
            df = df.unionByName(self._base.read())
        return keep_first(df, self._keys, self._precedence)

    def _last_load(self) -> int:
        """Return the latest load ID. Check the base too, as compacted changes may have expired."""
        return max([self._base.version() or 0, *self._changes.loads()])
