"""Restore published tables from an archived run, to recover lost data or roll back a bad run."""

from martloom.feeds import InputError
from martloom.model.datasets import count_rows, dataset_schemas
from martloom.operators.sizing import fits_broadcast
from martloom.sinks.publishing import PublishedTables
from martloom.sinks.rendering import parse_table
from martloom.sinks.snapshots import Snapshots
from martloom.storage.concurrency import run_concurrently


def restore(snapshots: Snapshots, published: PublishedTables) -> dict[str, int]:
    """Publish the four tables using only a run's snapshots, and return the row counts.

    Cleaning and merging are not rerun, and the archive is not modified. Empty strings are restored
    as null, and doubles keep only the six decimal places that were written. If a snapshot is
    missing or its row count differs from the manifest, an `InputError` identifying it is raised
    and nothing is published.
    """
    spark = snapshots.output.spark
    schemas = dataset_schemas(spark)
    if missing := [name for name in schemas if not snapshots.has(name)]:
        raise InputError(
            f"the run of {snapshots.run_time} has no snapshot of {', '.join(missing)}"
        )

    snapshot_dfs = run_concurrently(
        spark, schemas, lambda name, _: snapshots.read(name)
    )
    counts = count_rows(snapshot_dfs)
    expected_counts = snapshots.row_counts()
    errors = [
        f"{name} has {count} records, but the manifest states {expected_counts.get(name)}"
        for name, count in counts.items()
        if count != expected_counts.get(name)
    ]
    if errors:
        raise InputError("; ".join(errors))
    typed_dfs = {
        name: parse_table(df, schemas[name]) for name, df in snapshot_dfs.items()
    }
    # Writing a few extra files per month is much cheaper than reshuffling a large archive.
    is_broadcastable = fits_broadcast(snapshot_dfs["unified_transactions"])
    published.commit(
        published.draft(typed_dfs, snapshots.run_time, gather_months=is_broadcastable)
    )
    return counts
