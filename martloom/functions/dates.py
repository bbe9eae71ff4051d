"""Date parsing and calendar labels. All results are independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    concat,
    date_from_unix_date,
    date_sub,
    lit,
    month,
    quarter,
    substring,
    timestamp_diff,
    try_to_date,
    weekday,
    when,
    year,
)

_ISO_DATE_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)


def parse_timestamp(text: Column, date_formats: Sequence[str] = ()) -> Column:
    """Parse `yyyy-MM-dd` with an optional `HH:mm:ss`, falling back to `date_formats`, then null.

    Formats are never inferred from other rows, so the result does not depend on partitioning.
    """
    iso = when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("timestamp_ntz"))
    if not date_formats:
        return iso
    return coalesce(iso, parse_date(text, date_formats).cast("timestamp_ntz"))


def parse_date(text: Column, date_formats: Sequence[str]) -> Column:
    """Parse a date with the first of `date_formats` that round-trips exactly, or return null."""
    candidates = []
    for date_format in date_formats:
        parsed = try_to_date(text, date_format)
        is_exact = (F.date_format(parsed, date_format) == text) & year(parsed).between(
            1, 9999
        )
        candidates.append(when(is_exact, parsed))
    return coalesce(*candidates, lit(None).cast("date"))


def month_label(moment: Column) -> Column:
    """Format the month, e.g. `2024-05`."""
    return substring(moment.cast("date").cast("string"), 1, 7)


def quarter_label(moment: Column) -> Column:
    """Format the quarter, e.g. `Q2 2024`."""
    return concat(
        lit("Q"), quarter(moment).cast("string"), lit(" "), year(moment).cast("string")
    )


def to_epoch_month(moment: Column) -> Column:
    """Convert to months since January 1970, so that months can be subtracted and enumerated."""
    return (year(moment) - 1970) * 12 + month(moment) - 1


def from_epoch_month(epoch_month: Column) -> Column:
    """Return the first day of the month for a `to_epoch_month` value."""
    return add_months(date_from_unix_date(lit(0)), epoch_month)


def week_start(moment: Column) -> Column:
    """Return the Monday on or before the given date."""
    day = moment.cast("date")
    return date_sub(day, weekday(day))


def to_epoch_micros(moment: Column) -> Column:
    """Convert a `timestamp_ntz` to microseconds since the Unix epoch."""
    return timestamp_diff(
        "MICROSECOND", lit("1970-01-01").cast("timestamp_ntz"), moment
    )
