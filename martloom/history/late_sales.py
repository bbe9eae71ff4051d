"""Incremental loading and restatements for sales that arrive after their month was reported."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from martloom.functions.aggregates import total
from martloom.functions.dates import to_epoch_micros, month_label
from martloom.operators.loads import split_into_batches
from martloom.storage.folders import Folder
from martloom.storage.scratch import materialize, scratch_scope
from martloom.storage.tables import AppendTable


def load_by_sale_month(sales: DataFrame, folder: Folder, loads: int = 1) -> DataFrame:
    """Append cleaned sales whose transaction id is not yet stored, and return the full table.

    New sales are split into `loads` batches in arrival order. Each batch writes only to the month
    partitions it has rows for, however old. New rows are detected by id, not by a watermark, so
    late data is never dropped, reruns are idempotent, and an interrupted run can be resumed.
    """
    table = AppendTable(folder, sales.schema, partition_by=["sale_year_month"])
    stored_ids = table.read().select(col("transaction_id").alias("_stored_id"))
    new_sales = sales.join(
        stored_ids, col("transaction_id").eqNullSafe(col("_stored_id")), "anti"
    )
    with scratch_scope():
        batches = split_into_batches(
            materialize(new_sales), to_epoch_micros(col("received_at")), loads
        )
        for batch_id, batch in enumerate(
            batches.values(), start=max(table.loads(), default=0) + 1
        ):
            table.append(batch, batch_id)
    return table.read()


def compute_restatements(sales: DataFrame) -> DataFrame:
    """Aggregate sales by sale month and arrival month, with cumulative revenue per sale month."""
    cumulative_window = Window.partitionBy("sale_year_month").orderBy("arrival_month")
    return (
        sales.groupBy(
            "sale_year_month", month_label(col("received_at")).alias("arrival_month")
        )
        .agg(
            count("*").alias("added_sales"), total("net_revenue").alias("added_revenue")
        )
        .withColumn("restated_revenue", F.sum("added_revenue").over(cumulative_window))
    )
