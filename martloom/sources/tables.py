"""Stored input tables."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`. The table may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
