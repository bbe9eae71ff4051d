"""Streaming deduplication of sales by transaction ID over unbounded history.

A watermark would evict old IDs, and `dropDuplicates` would keep an arbitrary row and shuffle every
duplicate of a hot key to one task. Instead, the state store holds a running count per ID, which
allows partial aggregation before the shuffle. An ID is new if all its occurrences are in the
current batch. The cost of a batch is independent of the number of sales already stored.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, min_by, struct

from martloom.feeds import SOURCE_ORDER_COLUMN
from martloom.model.sales import drop_returns, parse_sales, transaction_key
from martloom.storage.folders import Folder
from martloom.streaming.arrivals import process_available_batches


def process_new_sales(
    raw_stream: DataFrame,
    write_sales: Callable[[DataFrame, int], bool],
    job_folder: Folder,
    date_formats: Sequence[str] = (),
) -> None:
    """Call `write_sales` with each batch's cleaned, previously unseen sales and its batch ID.

    `write_sales` must write them in a single action, and return False if the batch already exists.
    """
    lines = drop_returns(raw_stream)
    duplicate_counts = (
        lines.groupBy("transaction_id")
        .agg(count("*").alias("_ever_seen"))
        .filter(col("_ever_seen") > 1)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not write_sales(
            parse_sales(_get_first_occurrences(batch_df), date_formats), batch_id
        ):
            # Force evaluation, since the state store is only updated when the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    process_available_batches(
        lines.unionByName(duplicate_counts, allowMissingColumns=True),
        write_batch,
        job_folder,
    )


def _get_first_occurrences(batch_df: DataFrame) -> DataFrame:
    """Return the first line for each new ID, given a batch of sales lines and duplicate counts."""
    line = struct(*batch_df.drop("_ever_seen").columns)
    count_in_batch = count_if(col("_ever_seen").isNull())
    return (
        batch_df.groupBy(*transaction_key())
        .agg(
            min_by(line, SOURCE_ORDER_COLUMN).alias("line"),
            (count_in_batch == coalesce(F.max("_ever_seen"), lit(1))).alias("is_new"),
        )
        .filter("is_new")
        .select("line.*")
    )
