"""Parse stored JSON-RPC responses from the catalog service with Spark's built-in JSON functions.

A response table has the columns `request_id` (increasing over time), `run_date`, `method`,
`page_offset` and `body`.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    desc,
    forall,
    format_string,
    from_json,
    get,
    lit,
    posexplode,
    posexplode_outer,
    regexp_replace,
    size,
    struct,
    when,
)

from martloom.feeds import CATALOG, SOURCE_ORDER_COLUMN
from martloom.operators.first_rows import keep_first
from martloom.sources.scans import API_ERROR, OK, UNREADABLE, ScanResult
from martloom.storage.scratch import materialize

PAGE_METHOD = "catalog.getProducts"

# Spark's JSON parsers normalize numbers (`12.50` becomes `12.5`), so quote them first. Each match
# resumes where the previous one ended and skips punctuation and strings up to the next number.
_UP_TO_NEXT_NUMBER = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,}\]])"
)

_RECORD_SCHEMA = f"struct<{CATALOG.text_schema}>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def unwrap_responses(responses: DataFrame) -> DataFrame:
    """Replace `body` with `outcome`, `error_code`, `error_message` and an array of `records`.

    The outcome is `page` (an array of records), `record`, `not_found`, `error` or `malformed`.
    Record fields are strings. Numbers and booleans keep their original formatting.
    """
    for step in _unwrapping_steps():
        responses = responses.withColumns(step)
    return responses.drop("body", "_text", "_page", "_record", "_other")


@cache
def _unwrapping_steps() -> tuple[dict[str, Column], ...]:
    """Build projections that parse a body as a page, falling back to a record, then any result."""
    body, text, page, record, other = map(
        col, ("body", "_text", "_page", "_record", "_other")
    )
    outcome = (
        when(
            coalesce(page["error"], record["error"], other["error"]).isNotNull(),
            "error",
        )
        .when(forall(page["result"], lambda entry: entry.isNotNull()), "page")
        .when(record.isNotNull(), "record")
        .when(page.isNotNull() & page["result"].isNull(), "not_found")
        .otherwise("malformed")
    )
    records = when(col("outcome") == "page", page["result"]).when(
        col("outcome") == "record", array(record["result"])
    )

    def get_error_field(name: str, data_type: str) -> Column:
        value = from_json(body, f"error struct<{name}: {data_type}>")["error"][name]
        return when(col("outcome") == "error", value)

    # Wrap the body to detect content after its first JSON value, which Spark would ignore.
    wrapped = concat(lit('{"values":['), body, lit('],"complete":true}'))
    return (
        {"_text": regexp_replace(wrapped, _UP_TO_NEXT_NUMBER, '$1"$2"')},
        {"_page": _parse_envelope(text, f"array<{_RECORD_SCHEMA}>")},
        {"_record": _parse_envelope(when(page.isNull(), text), _RECORD_SCHEMA)},
        {
            "_other": _parse_envelope(
                when(page.isNull() & record.isNull(), text), "string"
            )
        },
        {"outcome": outcome},
        {
            "error_code": get_error_field("code", "bigint"),
            "error_message": get_error_field("message", "string"),
            "records": records,
        },
    )


def _parse_envelope(wrapped: Column, result_type: str) -> Column:
    """Parse `result` and `error`; null unless the body is one object with a `result_type` result."""
    values_schema = f"array<struct<result: {result_type}, error: string>>"
    parsed = from_json(
        wrapped,
        f"values {values_schema}, complete boolean, fault string",
        _STRICT_JSON_OPTIONS,
    )
    is_valid = (
        parsed["fault"].isNull() & parsed["complete"] & (size(parsed["values"]) == 1)
    )
    return when(is_valid, get(parsed["values"], 0))


def explode_records(responses: DataFrame) -> DataFrame:
    """Return one row per record, numbered from 1, or one row numbered 0 if a response has none."""
    outcome_columns = ("outcome", "error_code", "error_message")
    return (
        unwrap_responses(responses)
        .select(
            "request_id",
            *outcome_columns,
            posexplode_outer("records").alias("place", "record"),
        )
        .select(
            "request_id",
            coalesce(col("place") + 1, lit(0)).cast("long").alias("record_no"),
            *outcome_columns,
            "record.*",
        )
    )


def page_error_reason() -> Column:
    """Return a parsed response's error, preferring the service's message; null for a valid page."""
    outcome = col("outcome")
    reason = coalesce("error_message", concat(lit("the response is "), outcome))
    return when(outcome != "page", reason)


def scan_pages(responses: DataFrame, *, keep: bool = False) -> ScanResult:
    """Assemble each day's catalog from its pages, preserving the service's record order.

    Pages are deduplicated to their latest attempt before parsing. Set `keep` to materialize the
    result, so using both rows and validation results parses each page only once.
    """
    attempts = responses.filter(col("method") == PAGE_METHOD).select(
        "request_id",
        "run_date",
        coalesce("page_offset", lit(0)).alias("page_offset"),
        "body",
    )
    pages = unwrap_responses(
        keep_first(attempts, ["run_date", "page_offset"], [desc("request_id")])
    )
    if keep:
        pages = materialize(pages)

    outcome = col("outcome")
    exploded = posexplode(when(outcome == "page", col("records"))).alias(
        "place", "record"
    )
    rows = (
        pages.select("run_date", "page_offset", exploded)
        .withColumn("record_no", col("place").cast("long") + 1)
        .select("run_date", "page_offset", "record_no", "record.*")
        .withColumn(SOURCE_ORDER_COLUMN, struct("page_offset", "record_no"))
    )
    status = (
        when(outcome == "page", OK)
        .when(outcome == "error", API_ERROR)
        .otherwise(UNREADABLE)
    )
    validation_results = pages.select(
        col("request_id").alias("input_id"),
        format_string("page at offset %d", "page_offset").alias("input_name"),
        "run_date",
        status.alias("status"),
        lit(None).cast("string").alias("missing_columns"),
        page_error_reason().alias("reason"),
    )
    return ScanResult(rows, validation_results)
