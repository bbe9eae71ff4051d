"""Normalization of codes, labels and flags that arrive as free text."""

import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_replace,
    trim,
    upper,
    when,
)

# Strings that represent a missing value in spreadsheets and their exports.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Lowercase strings that parse as true.
TRUE_TOKENS = ("true", "1", "yes")

# The code points with the Unicode White_Space property.
_SPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "".join(map(chr, _SPACE_CODE_POINTS))

# Characters allowed in a product code, and separators that are normalized to hyphens.
_CODE_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789-"
_CODE_SEPARATOR_PATTERN = r"(?U)[_.\s]+"


def contains_only(text: Column, characters: str) -> Column:
    """Check whether the text contains only `characters`, so most values can skip normalization.

    The JVM matches explicitly listed characters with a lookup table, many times faster than ranges.
    """
    return text.rlike(rf"\A[{re.escape(characters)}]*\z")


def strip_space(text: Column) -> Column:
    """Trim Unicode whitespace. A plain `trim` would leave tabs and non-breaking spaces."""
    return btrim(text, lit(WHITESPACE))


def normalize_whitespace(text: Column) -> Column:
    """Trim the text and collapse consecutive whitespace into a single space."""
    return trim(regexp_replace(text, r"(?U)\s+", " "))


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return ltrim(text, lit(WHITESPACE)) == ""


def canonical_code(code: Column) -> Column:
    """Normalize a product code to the cross-feed join key: ` art_7 ` and `art..7` give `ART-7`.

    Existing hyphens are not collapsed, nulls are preserved, and the operation is idempotent.
    """
    hyphenated = regexp_replace(upper(strip_space(code)), _CODE_SEPARATOR_PATTERN, "-")
    normalized = regexp_replace(hyphenated, f"[^{_CODE_CHARACTERS}]", "")
    return when(contains_only(code, _CODE_CHARACTERS), code).otherwise(normalized)


def label_or_default(label: Column, default: str) -> Column:
    """Return the trimmed label, or `default` if null. A blank label becomes an empty string."""
    return coalesce(strip_space(label), lit(default))


def normalize_currency_code(currency: Column) -> Column:
    """Trim and uppercase a currency code, returning null if it is blank."""
    return nullif(upper(strip_space(currency)), lit(""))


def truthy_flag(flag: Column) -> Column:
    """Check whether the untrimmed text is in `TRUE_TOKENS`, ignoring case. Null is false."""
    return coalesce(lower(flag).isin(*TRUE_TOKENS), lit(False))


def null_if_token(cell: Column, tokens: Collection[str] = NULL_TOKENS) -> Column:
    """Replace values that exactly match one of `tokens` with null."""
    return when(~cell.isin(*tokens), cell)
