"""Handle extra source columns that are not part of a feed's standard schema.

Extras pass through cleaning and joins in a single map column, so they stay with their row and
cannot cause name collisions. They are expanded into columns only in the final datasets.
"""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, map_keys

from martloom.feeds import EXTRAS_COLUMN, InputError, quoted
from martloom.model.datasets import FEED_BY_DATASET, Tables

_MAX_EXTRA_COLUMNS = 2000


def expand_extra_columns(
    datasets: Tables, raw_feeds: Tables
) -> tuple[dict[str, DataFrame], dict[str, list[str]]]:
    """Expand the extras from each dataset's source feed into string columns.

    Returns the expanded datasets and the skipped column names per dataset. An extra is skipped if
    its name is empty or collides case-insensitively with another column.
    """
    extras_by_feed = {
        feed: _collect_extra_column_names(feed, raw_df)
        for feed, raw_df in raw_feeds.items()
        if EXTRAS_COLUMN in raw_df.columns
    }
    expanded, skipped = dict(datasets), {}
    for dataset, df in datasets.items():
        if (extras := extras_by_feed.get(FEED_BY_DATASET[dataset])) is None:
            continue
        base_columns = [name for name in df.columns if name != EXTRAS_COLUMN]
        name_counts = Counter(name.lower() for name in ["", *base_columns, *extras])
        extra_columns = [
            col(EXTRAS_COLUMN)[name].alias(name)
            for name in extras
            if name_counts[name.lower()] == 1
        ]
        expanded[dataset] = df.select(*map(quoted, base_columns), *extra_columns)
        if invalid_names := [name for name in extras if name_counts[name.lower()] > 1]:
            skipped[dataset] = invalid_names
    return expanded, skipped


def _collect_extra_column_names(feed: str, df: DataFrame) -> list[str]:
    key_rows = (
        df.select(explode(map_keys(EXTRAS_COLUMN)))
        .distinct()
        .limit(_MAX_EXTRA_COLUMNS + 1)
        .collect()
    )
    if len(key_rows) > _MAX_EXTRA_COLUMNS:
        raise InputError(
            f"{feed} has more than {_MAX_EXTRA_COLUMNS} different extra columns"
        )
    return sorted(name for (name,) in key_rows)
