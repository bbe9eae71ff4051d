"""Archive one timestamped CSV snapshot per dataset and run, with a manifest of row counts."""

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, xxhash64

from martloom.feeds import quoted
from martloom.operators.literals import literal_table
from martloom.sinks.rendering import render_table
from martloom.storage.concurrency import run_concurrently
from martloom.storage.folders import Folder

# Standard CSV options that preserve values exactly. By default, Spark trims values, quotes empty
# strings and escapes quotes with a backslash.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Values may contain line breaks, so files are not splittable even when uncompressed. Cap the
# records per file because each file is read by a single task.
_WRITE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 500_000,
}

_TAG_FORMAT = "%Y%m%d_%H%M%S"
_FOLDER_NAME = re.compile(r"(\d{8}_\d{6})(?:_r(\d+))?")


def run_tag(run_time: datetime) -> str:
    """The part of a snapshot's name that tells its run, such as `20250701_070000`."""
    return run_time.strftime(_TAG_FORMAT).zfill(len("20250701_070000"))


def list_archived_runs(output: Folder) -> dict[datetime, int]:
    """Map each archived run's timestamp to its latest revision number, oldest run first."""
    matches = filter(None, map(_FOLDER_NAME.fullmatch, (output / "snapshots").names()))
    return dict(
        sorted((datetime.strptime(m[1], _TAG_FORMAT), int(m[2] or 1)) for m in matches)
    )


@dataclass(frozen=True)
class Snapshots:
    """Snapshots of the run at `run_time` (UTC), stored in `<output>/snapshots/<tag>`.

    The folder contains `summary_<tag>.json` and one `<dataset>_<tag>` folder of gzipped CSV files
    per dataset. Uncompressed files can also be read. A rerun with different data writes a new
    revision to a sibling folder (`<tag>_r2` and so on). Reads use the latest revision.
    """

    output: Folder
    run_time: datetime

    @property
    def folder(self) -> Folder:
        return self._revision(self._revisions())

    def name_of(self, dataset: str) -> str:
        return f"{dataset}_{run_tag(self.run_time)}"

    def has(self, dataset: str) -> bool:
        return (self.folder / self.name_of(dataset)).exists()

    def write(
        self, datasets: Mapping[str, DataFrame], row_counts: Mapping[str, int]
    ) -> None:
        """Atomically archive the datasets, unless the run's latest revision has the same data."""
        latest_revision = self._revisions()
        if (
            latest_revision
            and self.row_counts() == row_counts
            and self._holds(datasets)
        ):
            return
        staging_folder = (self.output / "snapshots").new_draft()

        def write_csv(name: str, df: DataFrame) -> None:
            writer = render_table(df).write.options(**_CSV_OPTIONS, **_WRITE_OPTIONS)
            writer.csv((staging_folder / self.name_of(name)).path)

        run_concurrently(self.output.spark, datasets, write_csv)
        staging_folder.write_text(self._manifest_name, json.dumps(row_counts, indent=2))
        staging_folder.commit_as(self._revision(latest_revision + 1))

    def read(self, dataset: str) -> DataFrame:
        """Read a dataset's snapshot as string columns, treating empty values as null."""
        reader = self.output.spark.read.options(**_CSV_OPTIONS, multiLine=True)
        return reader.csv((self.folder / self.name_of(dataset)).path)

    def row_counts(self) -> dict[str, int]:
        """Return the manifest's row counts, or an empty dict if the manifest is missing."""
        folder, name = self.folder, self._manifest_name
        return json.loads(folder.read_text(name)) if (folder / name).exists() else {}

    def read_manifest(self) -> DataFrame:
        """Return the manifest as a DataFrame with `dataset` and `row_count` columns."""
        schema = "dataset string, row_count bigint"
        return literal_table(self.output.spark, self.row_counts().items(), schema)

    @property
    def _manifest_name(self) -> str:
        return f"{self.name_of('summary')}.json"

    def _revisions(self) -> int:
        return list_archived_runs(self.output).get(
            self.run_time.replace(microsecond=0, tzinfo=None), 0
        )

    def _revision(self, revision: int) -> Folder:
        suffix = f"_r{revision}" if revision > 1 else ""
        return self.output / "snapshots" / (run_tag(self.run_time) + suffix)

    def _holds(self, datasets: Mapping[str, DataFrame]) -> bool:
        def is_archived(name: str, df: DataFrame) -> bool:
            return self.has(name) and _compute_checksum(
                self.read(name)
            ) == _compute_checksum(render_table(df))

        return all(run_concurrently(self.output.spark, datasets, is_archived).values())


def _compute_checksum(df: DataFrame) -> tuple:
    """Return the column names and a checksum of all values that is independent of row order."""
    columns = (coalesce(quoted(name), lit("")) for name in df.columns)
    return (
        df.columns,
        df.agg(F.sum(xxhash64(*columns).cast("decimal(20,0)"))).first()[0],
    )
