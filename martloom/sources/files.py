"""Parse a table of source files, each with its own header, into one DataFrame of strings.

A file table has the columns `file_id` (delivery order), `run_date`, `file_name` and `content`.
Spark distributes the files across tasks, where a decoder parses each one into records.
"""

from collections.abc import Callable, Collection, Iterator, Sequence
from functools import lru_cache, partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, substring_index, transform_values
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martloom.feeds import (
    EXTRAS_COLUMN,
    SOURCE_ORDER_COLUMN,
    FeedSpec,
    InputError,
    quoted,
)
from martloom.functions.text import null_if_token
from martloom.operators.literals import literal_table
from martloom.operators.sizing import repartition_evenly
from martloom.sources.scans import MISSING_COLUMN, OK, UNREADABLE, ScanResult
from martloom.storage.folders import Folder
from martloom.storage.scratch import materialize

# A decoder yields a file's records with their row numbers, starting with the header.
Record = tuple[int, Sequence[str | None]]
Decoder = Callable[[bytes], Iterator[Record]]

FILE_SCHEMA = "file_id bigint, run_date date, file_name string, content binary"

SKIPPED_FILE_REASON = "file is empty, or its name or folder starts with _ or . so that Spark cannot open it"

_FILE_ID_COLUMNS = ("file_id", "run_date", "file_name")
_VALIDATION_COLUMNS = ("status", "missing_columns", "reason")
_RESULT_SCHEMA = "status string, missing_columns string, reason string, row_no bigint"
_ROWS_PER_BATCH = 10_000


class RejectedFileError(Exception):
    """A file is invalid. All of its rows are discarded, including those before the error."""

    def __init__(self, status: str, reason: str, missing_columns: str | None = None):
        super().__init__(reason)
        self.verdict = {
            "status": status,
            "reason": reason,
            "missing_columns": missing_columns,
        }


def list_files(spark: SparkSession, path: str, suffix: str) -> DataFrame:
    """Return a file table of all files at or under `path` ending in `suffix` (case-insensitive).

    Files that Spark skips are included so that they also get a validation result.
    """
    readable, skipped = _list_readable_and_skipped(spark, path, suffix)
    return readable.unionByName(skipped)


def list_skipped_files(spark: SparkSession, path: str, suffix: str) -> DataFrame:
    """Return the empty and hidden files that Spark's readers silently skip, with null content."""
    return _list_readable_and_skipped(spark, path, suffix)[1]


def _list_readable_and_skipped(
    spark: SparkSession, path: str, suffix: str
) -> tuple[DataFrame, DataFrame]:
    """Return two file tables: the files Spark reads and the files it skips."""
    all_paths = Folder(spark, path).leaves()
    if not all_paths:
        raise InputError(f"{path} does not exist")
    matching_paths = [(name,) for name in all_paths if name.lower().endswith(suffix)]
    readable = _read_binary_files(spark, path, suffix)
    skipped = literal_table(spark, matching_paths, "path string").join(
        readable.select("path"), "path", "anti"
    )
    skipped = readable.limit(0).unionByName(skipped, allowMissingColumns=True)
    return as_file_table(readable), as_file_table(skipped)


def suffix_pattern(suffix: str) -> str:
    """Build a case-insensitive glob for file names ending in `suffix`."""
    return "*" + "".join(f"[{char.lower()}{char.upper()}]" for char in suffix)


def as_file_table(binary_files: DataFrame) -> DataFrame:
    """Convert `binaryFile` rows to a file table, with path as `file_id` and mtime as `run_date`."""
    return binary_files.select(
        col("path").alias("file_id"),
        col("modificationTime").cast("date").alias("run_date"),
        substring_index("path", "/", -1).alias("file_name"),
        "content",
    )


def scan_files(
    files: DataFrame,
    feed: FeedSpec,
    decoder: Decoder,
    null_tokens: Collection[str],
    keep: bool,
) -> ScanResult:
    """Decode files and map their columns to the feed schema by exact name, using the first match.

    Columns outside the schema are collected in the `EXTRAS_COLUMN` map.

    Set `keep` to materialize the result, so using both rows and validation results decodes once.
    """
    decoded_schema = StructType.fromDDL(
        f"{_RESULT_SCHEMA}, {feed.text_schema}, {EXTRAS_COLUMN} map<string, string>"
    )
    schema = StructType(
        files.select(*_FILE_ID_COLUMNS).schema.toNullable().fields
        + decoded_schema.fields
    )
    decode = partial(
        _decode_files, decoder, feed.columns, feed.required, to_arrow_schema(schema)
    )
    decoded = repartition_evenly(
        files.select(*_FILE_ID_COLUMNS, "content"), "file_id"
    ).mapInArrow(decode, schema)
    if keep:
        decoded = materialize(decoded)

    rows = decoded.where(col("status").isNull()).select(
        *_FILE_ID_COLUMNS,
        "row_no",
        *_replace_null_tokens(feed.columns, tuple(null_tokens)),
        struct("file_id", "row_no").alias(SOURCE_ORDER_COLUMN),
        transform_values(
            EXTRAS_COLUMN, lambda _, cell: null_if_token(cell, null_tokens)
        ).alias(EXTRAS_COLUMN),
    )
    validation_results = decoded.where(col("status").isNotNull()).select(
        col("file_id").alias("input_id"),
        col("file_name").alias("input_name"),
        "run_date",
        "status",
        "missing_columns",
        "reason",
    )
    return ScanResult(rows, validation_results)


def _read_binary_files(spark: SparkSession, path: str, suffix: str) -> DataFrame:
    pattern = suffix_pattern(suffix)
    return spark.read.load(
        path, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )


@lru_cache
def _replace_null_tokens(
    names: tuple[str, ...], null_tokens: tuple[str, ...]
) -> tuple[Column, ...]:
    """Build expressions that replace `null_tokens` with null in the named columns."""
    return tuple(
        null_if_token(col(quoted(name)), null_tokens).alias(name) for name in names
    )


def _decode_files(
    decoder: Decoder,
    columns: Sequence[str],
    required: Sequence[str],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the data rows of valid files, plus one validation result row for every file.

    Small files are batched together because per-batch overhead outweighs the cost of a few rows.
    """
    for files in filter(len, batches):
        file_metadata, results, buffer, file_indices = (
            files.select(_FILE_ID_COLUMNS),
            [],
            [],
            [],
        )
        for index, content in enumerate(files["content"]):
            chunks, result = _decode(decoder, content.as_py(), columns, required)
            results.append(result)
            for chunk in chunks:
                buffer.append(chunk)
                file_indices += [index] * len(chunk["row_no"])
                if len(file_indices) >= _ROWS_PER_BATCH:
                    yield _to_record_batch(
                        file_metadata.take(file_indices), buffer, schema
                    )
                    buffer, file_indices = [], []
        if buffer:
            yield _to_record_batch(file_metadata.take(file_indices), buffer, schema)
        validation_chunk = {
            name: pa.array([r.get(name) for r in results], pa.string())
            for name in _VALIDATION_COLUMNS
        }
        yield _to_record_batch(file_metadata, [validation_chunk], schema)


def _to_record_batch(
    file_metadata: pa.RecordBatch,
    chunks: Sequence[dict[str, pa.Array]],
    schema: pa.Schema,
) -> pa.RecordBatch:
    """Concatenate chunks, attach per-row file metadata and fill missing columns with nulls."""
    sizes = [len(next(iter(chunk.values()))) for chunk in chunks]

    def build_column(name: str, data_type: pa.DataType) -> pa.Array:
        if name in _FILE_ID_COLUMNS:
            return file_metadata[name]
        if not any(name in chunk for chunk in chunks):
            return pa.nulls(len(file_metadata), data_type)
        arrays = [
            c[name] if name in c else pa.nulls(n, data_type)
            for c, n in zip(chunks, sizes)
        ]
        return pa.concat_arrays(arrays)

    return pa.RecordBatch.from_pydict(
        {f.name: build_column(f.name, f.type) for f in schema}, schema
    )


def _decode(
    decoder: Decoder,
    content: bytes | None,
    columns: Sequence[str],
    required: Sequence[str],
) -> tuple[list[dict[str, pa.Array]], dict[str, str | None]]:
    if content is None:
        return [], {"status": UNREADABLE, "reason": SKIPPED_FILE_REASON}
    try:
        return list(_bind_columns(decoder(content), columns, required)), {"status": OK}
    except RejectedFileError as exc:
        return [], exc.verdict
    except MemoryError:
        raise
    except Exception as exc:
        # Corrupt files can raise many different exceptions from the zip, XML and text libraries.
        return [], {"status": UNREADABLE, "reason": f"{type(exc).__name__}: {exc}"}


def _bind_columns(
    records: Iterator[Record], columns: Sequence[str], required: Sequence[str]
) -> Iterator[dict[str, pa.Array]]:
    _, header = next(records)
    column_indices = {name: header.index(name) for name in columns if name in header}
    extra_indices = {
        name or "": header.index(name) for name in header if name not in column_indices
    }
    while chunk := list(islice(records, _ROWS_PER_BATCH)):
        row_numbers, rows = zip(*chunk)
        arrays = {"row_no": pa.array(row_numbers, pa.int64())} | {
            name: pa.array(
                [row[i] if i < len(row) else None for row in rows], pa.string()
            )
            for name, i in column_indices.items()
        }
        if extra_indices:
            extras = [
                [(name, row[i]) for name, i in extra_indices.items() if i < len(row)]
                for row in rows
            ]
            arrays[EXTRAS_COLUMN] = pa.array(extras, pa.map_(pa.string(), pa.string()))
        yield arrays
    # Check required columns last so that parse errors take precedence over missing columns.
    if missing := sorted(set(required) - column_indices.keys()):
        raise RejectedFileError(
            MISSING_COLUMN, f"header lacks {', '.join(missing)}", "|".join(missing)
        )
