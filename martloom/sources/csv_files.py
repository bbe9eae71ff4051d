"""CSV sources. Every column is read as an untrimmed string."""

import csv
import io
from collections.abc import Collection, Iterator
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    get,
    is_valid_utf8,
    lit,
    map_from_arrays,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    struct,
    transform,
    url_decode,
    when,
)

from martloom.feeds import EXTRAS_COLUMN, INVENTORY, SOURCE_ORDER_COLUMN, FeedSpec
from martloom.functions.text import NULL_TOKENS, null_if_token
from martloom.operators.joins import lookup_join
from martloom.sources.files import (
    SKIPPED_FILE_REASON,
    Record,
    RejectedFileError,
    list_files,
    scan_files,
    suffix_pattern,
)
from martloom.sources.scans import MISSING_COLUMN, OK, UNREADABLE, ScanResult
from martloom.storage.scratch import materialize

_SUFFIX = ".csv"

# Appended after a file's last line to detect unclosed quotes. It cannot occur in valid UTF-8, so
# it is parsed as a separate record if and only if every quote in the file is closed.
_EOF_SENTINEL = "\ud800"

# Match a field and its trailing comma. A field that starts with a quote must also close it.
_QUOTED = r'"((?:[^"]++|"")*+)"'
_FIELD = rf'((?:{_QUOTED}|(?!"))[^,]*+),'


def scan_csv_folder(
    spark: SparkSession,
    path: str,
    feed: FeedSpec = INVENTORY,
    *,
    splittable: bool = False,
    null_tokens: Collection[str] = NULL_TOKENS,
) -> ScanResult:
    """Read, validate and materialize every CSV file at or under `path`, using each file's header.

    By default, each file is read by a single task. With `splittable`, files of any size are split
    across tasks at line boundaries. The same rules apply, except that files with multiline fields
    are rejected, and rows have a source order but no `row_no`.
    """
    files = list_files(spark, path, _SUFFIX)
    if not splittable:
        return scan_csv_files(files, feed, null_tokens=null_tokens, keep=True)

    records = materialize(_split_lines(spark, path))
    layouts = records.groupBy("file_id").agg(
        min_by("cells", "place").alias("header"),
        F.min("place").alias("header_place"),
        F.max(size("cells")).alias("widest"),
        F.min("fault").alias("fault"),
    )
    validated = materialize(
        _validate_layouts(files.drop("content").join(layouts, "file_id", "left"), feed)
    )

    def get_cell(name: Column) -> Column:
        return null_if_token(
            get("cells", array_position("header", name) - 1), null_tokens
        )

    extra_columns = array_except("header", lit(list(feed.columns)))
    valid_files = validated.filter(col("status") == OK)
    rows = (
        lookup_join(records, valid_files, ["file_id"], spread_by=["place"], how="inner")
        .filter(col("place") != col("header_place"))
        .select(
            "file_id",
            "run_date",
            "file_name",
            *(get_cell(lit(name)).alias(name) for name in feed.columns),
            struct("file_id", "place").alias(SOURCE_ORDER_COLUMN),
            map_from_arrays(extra_columns, transform(extra_columns, get_cell)).alias(
                EXTRAS_COLUMN
            ),
        )
    )
    validation_results = validated.withColumnsRenamed(
        {"file_id": "input_id", "file_name": "input_name"}
    )
    return ScanResult(rows, validation_results.drop("header", "header_place"))


def scan_csv_files(
    files: DataFrame,
    feed: FeedSpec = INVENTORY,
    *,
    null_tokens: Collection[str] = NULL_TOKENS,
    keep: bool = False,
) -> ScanResult:
    """Parse and validate a table of CSV files whose headers may differ. See `scan_files`."""
    return scan_files(files, feed, _parse_csv_records, null_tokens, keep)


def _parse_csv_records(content: bytes) -> Iterator[Record]:
    csv.field_size_limit(max(csv.field_size_limit(), len(content) + 1))
    lines = io.TextIOWrapper(io.BytesIO(content), encoding="utf-8-sig", newline="")
    records = filter(None, csv.reader(chain(lines, ["\n", _EOF_SENTINEL])))
    header = next(records)
    if header == [_EOF_SENTINEL]:
        raise RejectedFileError(UNREADABLE, "file has no header")
    yield 1, header
    record = header
    for row_no, record in enumerate(records, start=2):
        if record[-1].endswith(_EOF_SENTINEL):
            break
        if len(record) > len(header):
            raise RejectedFileError(
                UNREADABLE, f"record {row_no} is longer than the header"
            )
        yield row_no, record
    if record != [_EOF_SENTINEL]:
        raise RejectedFileError(UNREADABLE, "file ends inside quotes")


def _split_lines(spark: SparkSession, path: str) -> DataFrame:
    """Parse each non-empty line into `file_id`, `place`, `cells` and `fault` (null if valid)."""

    def unquote(field: Column) -> Column:
        quoted_part, remainder = (
            regexp_extract(field, rf"(?s)\A{_QUOTED}(.*)", n) for n in (1, 2)
        )
        unescaped = concat(replace(quoted_part, lit('""'), lit('"')), remainder)
        return when(field.startswith('"'), unescaped).otherwise(field)

    lines = spark.read.text(
        path, pathGlobFilter=suffix_pattern(_SUFFIX), recursiveFileLookup=True
    )
    line = concat("value", lit(","))
    has_unclosed_quote = line.contains('"') & ~line.rlike(rf"\A(?:{_FIELD})*+\z")
    parse_error = when(~is_valid_utf8("value"), "file is not UTF-8").when(
        has_unclosed_quote,
        "a line ends inside quotes, which a split read cannot follow",
    )
    return lines.filter(col("value") != "").select(
        url_decode(replace("_metadata.file_path", lit("+"), lit("%2B"))).alias(
            "file_id"
        ),
        struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "place"
        ),
        transform(regexp_extract_all(line, lit(rf"\G{_FIELD}")), unquote).alias(
            "cells"
        ),
        parse_error.alias("fault"),
    )


def _validate_layouts(layouts: DataFrame, feed: FeedSpec) -> DataFrame:
    read_error = coalesce(
        when(col("header").isNull(), SKIPPED_FILE_REASON),
        "fault",
        when(col("widest") > size("header"), "a record is longer than the header"),
    )
    missing_names = array_join(array_except(lit(sorted(feed.required)), "header"), "|")
    missing_columns = when(read_error.isNull() & (missing_names != ""), missing_names)
    status = when(read_error.isNotNull(), UNREADABLE).when(
        missing_columns.isNotNull(), MISSING_COLUMN
    )
    header_error = concat(
        lit("header lacks "), replace(missing_columns, lit("|"), lit(", "))
    )
    return layouts.select(
        "file_id",
        "file_name",
        "run_date",
        status.otherwise(OK).alias("status"),
        missing_columns.alias("missing_columns"),
        coalesce(read_error, header_error).alias("reason"),
        "header",
        "header_place",
    )
