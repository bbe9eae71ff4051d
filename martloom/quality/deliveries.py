"""Audit of expected source files that were not delivered."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, lead

from martloom.operators.literals import literal_table
from martloom.operators.stacking import union_with_label
from martloom.sources.drops import Drops


def missed_deliveries(drops: Drops) -> DataFrame:
    """Return one row per gap of consecutive drops missing a previously delivered file name.

    A refresh rejects malformed files but cannot detect missing ones. `next_delivered` is null if
    delivery has not resumed. File contents are not read.
    """
    days = drops.days()
    calendar = literal_table(
        drops.spark, enumerate(days), "drop_no long, run_date date"
    )
    files_by_feed = {
        feed: drops.inputs[feed].select("file_name", "run_date")
        for feed in ("sales", "inventory")
    }
    delivery_window = Window.partitionBy("source", "file_name").orderBy("run_date")
    next_drop_no = lead("drop_no", default=len(days)).over(delivery_window)
    return (
        union_with_label("source", files_by_feed)
        .distinct()
        .join(broadcast(calendar), "run_date")
        .select(
            "source",
            "file_name",
            col("run_date").alias("last_delivered"),
            lead("run_date").over(delivery_window).alias("next_delivered"),
            (next_drop_no - col("drop_no") - 1).alias("drops_missed"),
        )
        .filter(col("drops_missed") > 0)
    )
