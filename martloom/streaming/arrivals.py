"""Streaming file sources and a runner that processes all available micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from martloom.feeds import INVENTORY, SALES, SOURCE_ORDER_COLUMN
from martloom.session import temporary_settings
from martloom.sources.files import as_file_table, suffix_pattern
from martloom.storage.folders import Folder
from martloom.storage.scratch import scratch_scope

SALES_LINE_SCHEMA = f"{SOURCE_ORDER_COLUMN} bigint, {SALES.text_schema}"
STOCK_COUNT_SCHEMA = f"count_id bigint, {INVENTORY.text_schema}"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Use RocksDB with changelog checkpointing, since state may far exceed executor memory.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def arriving_rows(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream rows from the Parquet files under `path`, oldest file first."""
    return _build_stream_reader(spark, schema, files_per_batch).parquet(path)


def read_file_stream(
    spark: SparkSession, path: str, suffix: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files under `path` that match `suffix`, using the file table schema.

    Spark processes each path only once, so a redelivered file must land in a new subfolder. Spark
    also skips empty and hidden files, which only `list_files` reports.
    """
    reader = _build_stream_reader(spark, _BINARY_FILE_SCHEMA, files_per_batch)
    return as_file_table(
        reader.load(path, "binaryFile", pathGlobFilter=suffix_pattern(suffix))
    )


def process_available_batches(
    stream: DataFrame, write_batch: Callable[[DataFrame, int], None], job_folder: Folder
) -> None:
    """Call `write_batch(batch_df, batch_id)` for each micro-batch the job has not yet committed."""

    def write_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            write_batch(batch_df, batch_id)

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_and_clean_up)
        .option("checkpointLocation", (job_folder / "progress").path)
        .trigger(availableNow=True)
    )
    # A query copies the session config on start, so the caller's settings can then be restored.
    with temporary_settings(stream.sparkSession, _STATE_SETTINGS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _build_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    # The default maxFileAge silently skips files more than a week older than the newest file.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
