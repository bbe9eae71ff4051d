"""Tables maintained incrementally from a stream of raw stock counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, struct, when

from martloom.history.stock import is_valid_stock_count, usable_counts
from martloom.model.inventory import CLEAN_INVENTORY_COLUMNS, LOCATION_KEY
from martloom.operators.ordered import max_preceding, with_window_aggregates
from martloom.storage.folders import Folder
from martloom.storage.tables import AppendTable, UpsertTable
from martloom.streaming.arrivals import process_available_batches


def _latest_count_table(folder: Folder) -> UpsertTable:
    return UpsertTable(folder, LOCATION_KEY, [desc("count_day"), desc("count_id")])


class CurrentStockJob:
    """Tracks the latest count per location. Late counts for earlier days never overwrite it."""

    def __init__(self, folder: Folder, date_formats: Sequence[str] = ()):
        self._folder = folder
        self._date_formats = date_formats
        self._stock = _latest_count_table(folder / "stock")
        self.set_aside = AppendTable(folder / "incomplete_counts")

    def catch_up(self, raw_stream: DataFrame) -> None:
        process_available_batches(raw_stream, self._store, self._folder)

    def read(self) -> DataFrame:
        return self._stock.read().select(*CLEAN_INVENTORY_COLUMNS, "count_id")

    def _store(self, raw_counts: DataFrame, batch_id: int) -> None:
        self._stock.upsert(usable_counts(raw_counts, self._date_formats))
        self.set_aside.append(
            raw_counts.filter(~is_valid_stock_count(self._date_formats)), batch_id
        )


class ReorderAlertJob:
    """Emits a `raised` alert when a location falls below its reorder point, `cleared` on recovery.

    Counts must arrive in `count_id` order. Duplicates and counts dated before the location's
    latest count are ignored.
    """

    def __init__(self, folder: Folder, date_formats: Sequence[str] = ()):
        self._folder = folder
        self._date_formats = date_formats
        self._latest = _latest_count_table(folder / "latest_counts")
        self._alerts = AppendTable(folder / "alerts")

    def catch_up(self, raw_stream: DataFrame) -> None:
        process_available_batches(raw_stream, self._store, self._folder)

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _store(self, raw_counts: DataFrame, batch_id: int) -> None:
        stock_columns = ("stock_on_hand", "reorder_point", "below_reorder")
        counts = (
            usable_counts(raw_counts, self._date_formats)
            .filter(col("reorder_point").isNotNull())
            .select(*LOCATION_KEY, "count_id", "count_day", *stock_columns)
        )
        # Write alerts first, so a replay skips them rather than deriving them from updated state.
        previous = self._latest.read() if self._latest.exists() else counts.limit(0)
        self._alerts.append(reorder_alerts(counts, previous), batch_id)
        self._latest.upsert(counts)


def reorder_alerts(counts: DataFrame, previous: DataFrame) -> DataFrame:
    """Return the alerts triggered by new counts, given each location's `previous` latest count.

    A location's state is its latest count so far, ordered by day and ID. Computing it as a running
    maximum avoids iterating over a location's counts and can be parallelized across tasks.
    """
    baseline = previous.join(
        counts.select(*LOCATION_KEY).distinct(), list(LOCATION_KEY), "left_semi"
    )
    timeline = baseline.withColumn("is_new", lit(False)).unionByName(
        counts.distinct().withColumn("is_new", lit(True))
    )
    is_low_stock = col("below_reorder")
    state = col("state")
    stock_count = struct("count_day", "count_id", "below_reorder")
    is_accepted = col("is_new") & (state.isNull() | (stock_count > state))
    return (
        with_window_aggregates(
            timeline,
            LOCATION_KEY,
            ["is_new", "count_id"],
            {"state": max_preceding(stock_count)},
        )
        .filter(
            is_accepted & (is_low_stock != coalesce(state["below_reorder"], lit(False)))
        )
        .select(
            "count_id",
            *LOCATION_KEY,
            "count_day",
            when(is_low_stock, "raised").otherwise("cleared").alias("alert"),
            "stock_on_hand",
            "reorder_point",
        )
    )
