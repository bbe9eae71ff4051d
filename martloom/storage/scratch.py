"""Scratch space for intermediate results, on shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from martloom.session import is_local
from martloom.storage.folders import Folder

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the scratch folders that were created within this context."""
    with ExitStack() as exit_stack:
        exit_stack.callback(_scope.reset, _scope.set(exit_stack))
        yield


def scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """A new folder under `spark.checkpoint.dir` that lasts as long as its scope or application.

    Only a local session may go without that setting, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="martloom-"))
        root = sc.getCheckpointDir()
    return Folder(spark, root).new_temporary(prefix, _scope.get())


def output_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return the job's output folder: `output_dir` if set, or scratch space for a trial run."""
    return Folder(spark, output_dir) if output_dir else scratch_folder(spark, "output")


def write_and_read(df: DataFrame, folder: Folder) -> DataFrame:
    """Write `df` to a new Parquet folder and read it back."""
    df.write.parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to scratch space to avoid recomputation in plans that reuse it.

    Using Parquet gives each reader column pruning and gives joins accurate size statistics.
    """
    return write_and_read(df, scratch_folder(df.sparkSession, "stage") / "rows")
