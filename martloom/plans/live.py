"""Refresh directly from the live sources and persist a summary of each run."""

from dataclasses import astuple
from datetime import datetime

from pyspark.sql import DataFrame

from martloom.operators.literals import literal_table
from martloom.plans.refresh import RunOptions, RunSummary, refresh
from martloom.sources.live import LiveSources
from martloom.storage.folders import Folder
from martloom.storage.tables import AppendTable

_SCHEMA = (
    "attempt bigint, run_timestamp timestamp_ntz, status string, duration_sec double, "
    "error string, raw_rows map<string, bigint>, dataset_rows map<string, bigint>, "
    "figures map<string, bigint>, extras_left_out map<string, array<string>>, "
    "rejected_inputs map<string, bigint>, absent_feeds array<string>, retryable boolean"
)


def refresh_live(
    sources: LiveSources,
    run_time: datetime,
    output_dir: Folder,
    options: RunOptions = RunOptions(),
) -> RunSummary:
    """Run one `refresh` and persist its summary, whatever its status.

    Unlike archived drops, live sources change over time, so the summary cannot be recomputed later.
    """
    summary = refresh(sources.load, run_time, output_dir, options)
    table = _summary_table(output_dir)
    attempt = max(table.loads(), default=0) + 1
    table.append(
        literal_table(output_dir.spark, [(attempt, *astuple(summary))], _SCHEMA),
        attempt,
    )
    return summary


def read_run_summaries(output_dir: Folder) -> DataFrame:
    """Return the `RunSummary` fields of every live run, numbered sequentially by `attempt`."""
    return _summary_table(output_dir).read()


def _summary_table(output_dir: Folder) -> AppendTable:
    return AppendTable(output_dir / "run_summaries", _SCHEMA)
