"""Cell-level audits of the raw feeds: column profiling and number and date parsing checks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, when

from martloom.feeds import FEEDS, SOURCE_ORDER_COLUMN
from martloom.functions.aggregates import top_label_by_score, sum_counts
from martloom.functions.dates import parse_date, parse_timestamp
from martloom.functions.numbers import lenient_number
from martloom.functions.text import is_blank
from martloom.operators.literals import literal_table
from martloom.operators.stacking import union_by_name, union_with_label

_PLAIN_NUMBER = r"\A-?[0-9]++(?:\.[0-9]++)?\z"

# Formats that lenient parsing misreads: accounting-style negatives, percentages, scientific
# notation, and commas that are not thousands separators.
_SUSPECT_NUMBER = r"[(%]|[0-9][eE][0-9]|,(?![0-9]{3}(?![0-9]))"


def number_parse_audit(raw_feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Classify numeric cells that are not plain numbers as `unparsed`, `suspect` or `stripped`."""
    cells_by_feed = {
        feed: df.unpivot(
            SOURCE_ORDER_COLUMN, list(FEEDS[feed].quantities), "column_name", "raw_text"
        )
        for feed, df in raw_feeds.items()
    }
    raw_text = col("raw_text")
    verdict = (
        when(col("parsed_value").isNull(), "unparsed")
        .when(raw_text.rlike(_SUSPECT_NUMBER), "suspect")
        .otherwise("stripped")
    )
    return (
        union_with_label("source", cells_by_feed)
        .filter(~raw_text.rlike(_PLAIN_NUMBER))
        .withColumn("parsed_value", lenient_number(raw_text))
        .withColumn("verdict", verdict)
    )


def date_parse_audit(
    raw_feeds: Mapping[str, DataFrame], date_formats: Sequence[str]
) -> DataFrame:
    """Return date strings that cleaning parses to null, with any dates `date_formats` recovers."""
    raw_text = col("raw_text")
    dates_by_feed = {
        feed: df.select(col(FEEDS[feed].date_column).alias("raw_text"))
        for feed, df in raw_feeds.items()
    }
    return (
        union_with_label("source", dates_by_feed)
        .filter(raw_text.isNotNull() & parse_timestamp(raw_text).isNull())
        .groupBy("source", "raw_text")
        .agg(count("*").alias("row_count"))
        .withColumn("recovered_date", parse_date(raw_text, date_formats))
    )


def column_profile(raw_feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each raw column: null, blank and distinct counts, maximum length and mode.

    Each feed is scanned once to compute value frequencies, from which all metrics are derived.
    """
    value, frequency = col("value"), col("copies")
    cells_by_feed = {
        feed: df.unpivot([], list(FEEDS[feed].columns), "column_name", "value")
        for feed, df in raw_feeds.items()
    }
    value_counts = (
        union_with_label("source", cells_by_feed)
        .groupBy("source", "column_name", "value")
        .agg(count("*").alias("copies"))
    )
    # Ensure the columns of an empty feed still appear in the profile.
    all_columns = literal_table(
        value_counts.sparkSession,
        [(feed, name) for feed in raw_feeds for name in FEEDS[feed].columns],
        "source string, column_name string",
    )
    non_null_frequency = when(value.isNotNull(), frequency)
    return (
        union_by_name([value_counts, all_columns])
        .groupBy("source", "column_name")
        .agg(
            sum_counts(frequency).alias("row_count"),
            sum_counts(when(value.isNull(), frequency)).alias("null_count"),
            sum_counts(when(is_blank(value), frequency)).alias("blank_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).cast("long").alias("max_length"),
            top_label_by_score(value, non_null_frequency, value).alias("top_value"),
            coalesce(F.max(non_null_frequency), lit(0)).alias("top_count"),
        )
    )
