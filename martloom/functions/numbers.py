"""Parsing and rounding of quantities and monetary amounts."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, rint, when

from martloom.functions.text import contains_only

# Matches everything except digits, dots and hyphens. Non-ASCII digits are kept so that the cast
# returns null, which is safer than dropping them and parsing the remainder.
_NON_NUMERIC_PATTERN = r"[^\p{Nd}.-]"

_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def lenient_number(text: Column) -> Column:
    """Parse a number from formatted text such as `$1,200.50` or `3 kg`; null if unparseable.

    Parsing is lossy: `(8.5)` gives 8.5 and `1e3` gives 13. The number audit flags such values.
    """
    stripped = regexp_replace(text, _NON_NUMERIC_PATTERN, "")
    return (
        when(contains_only(text, "0123456789.-"), text)
        .otherwise(stripped)
        .try_cast("double")
    )


def strict_number(text: Column) -> Column:
    """Parse decimal literals only. A plain cast would also accept `14d` and `NaN`."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def round_scaled(value: Column, digits: int = 2) -> Column:
    """Round a double by scaling it, rounding half to even, and scaling back.

    This matches array libraries such as NumPy: 0.575 gives 0.57, whereas Spark's `round` and
    `bround` use the decimal representation and give 0.58. Adding zero normalizes negative zero.
    """
    scale = 10.0**digits
    return rint(value * scale) / scale + 0.0


def is_positive_finite(value: Column) -> Column:
    """Check whether the value is positive and finite, and therefore has a finite logarithm."""
    return (value > 0) & (value < float("inf"))
