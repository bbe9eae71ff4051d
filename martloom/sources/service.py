"""Fetch catalog pages in parallel from the JSON-RPC service.

The caller supplies a transport: a picklable function that maps a request body to a response body.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import islice
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    format_string,
    lit,
    posexplode,
    size,
    when,
)

from martloom.feeds import CATALOG, EXTRAS_COLUMN, SOURCE_ORDER_COLUMN, InputError
from martloom.operators.literals import literal_table
from martloom.sources.rpc import PAGE_METHOD, page_error_reason, unwrap_responses
from martloom.sources.scans import API_ERROR, OK, UNREADABLE, ScanResult
from martloom.sources.verbatim_json import as_text, parse_verbatim
from martloom.storage.scratch import materialize

Transport = Callable[[str], str | None]

PAGE_SIZE = 100

_RECORDS_PER_BATCH = 5_000
_STANDARD_FIELDS = frozenset(CATALOG.columns)
_RESPONSE_SCHEMA = (
    f"page_offset long, body string, {EXTRAS_COLUMN} array<map<string, string>>"
)
_ERROR_SCHEMA = "page_offset long, status string, reason string"


class _InvalidPageError(Exception):
    """An invalid page was found while counting pages. The arguments form an `_ERROR_SCHEMA` row."""


@dataclass(frozen=True)
class HttpTransport:
    """Posts each request to `url`. If one fails, Spark retries the task that sent it."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_sec: float = 60.0

    def __call__(self, body: str) -> str:
        headers = {"Content-Type": "application/json", **self.headers}
        request = Request(self.url, body.encode(), headers)
        with urlopen(request, timeout=self.timeout_sec) as response:
            return response.read().decode()


def fetch_catalog(
    spark: SparkSession,
    transport: Transport,
    page_size: int = PAGE_SIZE,
    readers: int | None = None,
) -> DataFrame:
    """Fetch all catalog records as strings, with each record's position as `record_offset`.

    Any invalid page raises an `InputError` with the service's message. See `scan_service`.
    """
    scan = scan_service(spark, transport, page_size, readers)
    if failed_page := scan.rejected.orderBy("input_id").first():
        raise InputError(
            f"catalog page at {failed_page.input_id} failed: {failed_page.reason}"
        )
    return scan.rows.select(
        col(SOURCE_ORDER_COLUMN).alias("record_offset"), *CATALOG.columns
    )


def scan_service(
    spark: SparkSession,
    transport: Transport,
    page_size: int = PAGE_SIZE,
    readers: int | None = None,
) -> ScanResult:
    """Fetch and materialize all pages, returning the records and a validation result per page.

    The service reports no total, so an exponential search first finds the page count in about
    2 log2(pages) requests. Pages are then split evenly across `readers` tasks (one per core by
    default), which limits the load on the service. The catalog must not change during the read.

    Any incomplete page except the last is rejected, since it would silently drop records. If the
    search itself hits an invalid page, the page count is unknown and no records are read.
    """
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    try:
        page_count, search_errors = max(_count_pages(transport, page_size), 1), []
    except _InvalidPageError as exc:
        page_count, search_errors = 0, [exc.args]
    num_partitions = max(
        1, min(page_count, readers or spark.sparkContext.defaultParallelism)
    )
    offsets = spark.range(0, page_count * page_size, page_size, num_partitions)
    responses = offsets.mapInArrow(
        partial(_request_pages, transport, page_size), _RESPONSE_SCHEMA
    )

    offset = col("page_offset")
    has_wrong_size = (offset < (page_count - 1) * page_size) & (
        size("records") != page_size
    )
    reason = coalesce(
        page_error_reason(),
        when(has_wrong_size, f"it does not hold {page_size} records"),
    )
    status = when(reason.isNull(), OK).when(col("outcome") == "error", API_ERROR)
    validation_columns = {"status": status.otherwise(UNREADABLE), "reason": reason}
    pages = materialize(unwrap_responses(responses).withColumns(validation_columns))

    exploded = posexplode(arrays_zip("records", EXTRAS_COLUMN)).alias("place", "entry")
    rows = (
        pages.filter(col("status") == OK)
        .select(offset, exploded)
        .select(
            "entry.records.*",
            (offset + col("place")).alias(SOURCE_ORDER_COLUMN),
            f"entry.{EXTRAS_COLUMN}",
        )
    )
    page_statuses = pages.select(offset, *validation_columns).union(
        literal_table(spark, search_errors, _ERROR_SCHEMA)
    )
    validation_results = page_statuses.select(
        offset.alias("input_id"),
        format_string("page at offset %d", offset).alias("input_name"),
        lit(None).cast("date").alias("run_date"),
        "status",
        lit(None).cast("string").alias("missing_columns"),
        "reason",
    )
    return ScanResult(rows, validation_results)


def _build_page_request(offset: int, limit: int) -> str:
    params = {"offset": offset, "limit": limit}
    return json.dumps(
        {"jsonrpc": "2.0", "id": offset, "method": PAGE_METHOD, "params": params}
    )


def _count_pages(transport: Transport, page_size: int) -> int:
    def is_past_end(page_index: int) -> bool:
        offset = page_index * page_size
        try:
            response = json.loads(
                transport(_build_page_request(offset, page_size)) or ""
            )
        except (OSError, ValueError) as exc:
            raise _InvalidPageError(
                offset, UNREADABLE, f"{type(exc).__name__}: {exc}"
            ) from exc
        match response:
            case {"error": {"message": message}} | {"error": message} if (
                message is not None
            ):
                raise _InvalidPageError(offset, API_ERROR, str(message))
            case {"result": list(records)}:
                return not records
        raise _InvalidPageError(offset, UNREADABLE, "the response holds no page")

    low, high = 0, 0
    while not is_past_end(high):
        low, high = high + 1, 2 * high + 1
    return bisect_left(range(high), True, lo=low, key=is_past_end)


def _request_pages(
    transport: Transport, page_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    offsets = (offset for batch in batches for offset in batch["id"].to_pylist())
    while batch_offsets := list(
        islice(offsets, max(_RECORDS_PER_BATCH // page_size, 1))
    ):
        bodies = [
            transport(_build_page_request(offset, page_size))
            for offset in batch_offsets
        ]
        extras = pa.array(
            map(_extract_extra_fields, bodies),
            pa.list_(pa.map_(pa.string(), pa.string())),
        )
        yield pa.record_batch(
            {
                "page_offset": batch_offsets,
                "body": pa.array(bodies, pa.string()),
                EXTRAS_COLUMN: extras,
            }
        )


def _extract_extra_fields(body: str | None) -> list[list[tuple[str, str | None]]]:
    """Return each record's non-standard fields, or an empty list if `body` is not a page."""
    try:
        return [
            [
                (as_text(name), as_text(record[name]))
                for name in record
                if name not in _STANDARD_FIELDS
            ]
            for record in parse_verbatim(body)["result"]
        ]
    except (ValueError, TypeError, KeyError, AttributeError):
        return []
