"""Backfill unprocessed daily drops, one refresh per day, oldest first."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from martloom.functions.aggregates import total
from martloom.operators.literals import literal_table
from martloom.plans.refresh import RunOptions, refresh_day
from martloom.sinks.publishing import PublishedTables
from martloom.sinks.run_log import COUNT_COLUMNS, COUNTS_SCHEMA
from martloom.sources.drops import Drops
from martloom.storage.folders import Folder
from martloom.storage.tables import AppendTable

logger = logging.getLogger(__name__)

_JOURNAL_SCHEMA = (
    f"run_timestamp timestamp_ntz, status string, error string, {COUNTS_SCHEMA}, "
    "published_net_revenue double"
)


def catch_up(
    drops: Drops,
    output_dir: Folder,
    date_formats: Sequence[str] = (),
    database: str | None = None,
) -> DataFrame:
    """Run a refresh for each unprocessed day and return the full run journal.

    A day with invalid input is recorded in the journal and does not block later days. The journal
    entry is written last, so after an interruption or cluster failure the job resumes from the
    first day without one. A drop that arrives after a later day was published is validated,
    archived and journalled as usual, but not published, to keep stale data off the dashboard.
    """
    journal = AppendTable(output_dir / "daily_journal", _JOURNAL_SCHEMA)
    for run_date in drops.days():
        load_id = int(f"{run_date:%Y%m%d}")
        if journal.has(load_id):
            continue
        published_run_time = PublishedTables(output_dir).run_time()
        if (
            is_late := published_run_time is not None
            and published_run_time.date() > run_date
        ):
            logger.warning(
                "Only archiving the drop of %s: the run of %s is published",
                run_date,
                published_run_time,
            )
        options = RunOptions(is_late, date_formats, database)
        summary = refresh_day(drops, run_date, output_dir, options).unless_retryable()
        row_counts = (summary.dataset_rows.get(dataset) for dataset in COUNT_COLUMNS)
        entry = (
            summary.run_timestamp,
            summary.status,
            summary.error,
            *row_counts,
            _read_published_revenue(output_dir),
        )
        journal.append(literal_table(drops.spark, [entry], _JOURNAL_SCHEMA), load_id)
    return journal.read()


def _read_published_revenue(output_dir: Folder) -> float | None:
    published = PublishedTables(output_dir)
    if not published.has("unified_transactions"):
        return None
    return published.read("unified_transactions").agg(total("net_revenue")).first()[0]
