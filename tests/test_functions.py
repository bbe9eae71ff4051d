"""Table-driven tests for the column functions. The malformed strings are synthetic."""

from datetime import date, datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martloom.functions import aggregates, dates, numbers, text
from martloom.operators.literals import literal_table

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def apply(spark, rule, values, data_type="string"):
    df = literal_table(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(rule(F.col("value"))).collect()]


def assert_rule_outputs(spark, rule, cases, data_type="string"):
    assert dict(zip(cases, apply(spark, rule, cases, data_type))) == cases


def test_canonical_code(spark):
    variants = [
        "PRD_1010",
        "prd.1010",
        " prd 1010 ",
        "PRD__1010",
        "\tPRD-1010\xa0",
        "PRD-1010\n",
    ]
    cases = dict.fromkeys(variants, "PRD-1010") | {
        "PRD - 1010": "PRD---1010",
        "PRD/1010": "PRD1010",
        "PRD–1010": "PRD1010",
        "PRD-1010.": "PRD-1010-",
        "maß": "MASS",
        "###": "",
        None: None,
    }
    assert_rule_outputs(spark, text.canonical_code, cases)


@few_examples
@given(codes=st.lists(st.text(max_size=12), min_size=20, max_size=40))
def test_canonical_code_is_idempotent(spark, codes):
    normalized = apply(spark, text.canonical_code, codes)
    assert apply(spark, text.canonical_code, normalized) == normalized


def test_lenient_number(spark):
    parseable = {"1,234.50 USD": 1234.5, "1.": 1, ".5": 0.5, "-5": -5, "3 kg": 3}
    lossy = {"(12.50)": 12.5, "1e3": 13, "15%": 15, "1.234,50": 1.2345, "Rs. 50": 0.5}
    unparseable = dict.fromkeys(
        ["", "-", ".", "1.2.3", "5-", "1e-05", "1２", "Infinity", None]
    )
    assert_rule_outputs(spark, numbers.lenient_number, parseable | lossy | unparseable)


def test_strict_number(spark):
    unparseable = dict.fromkeys(
        ["$12.50", "12d", "1f", "0x1p3", "1_0", "NaN", "inf", "5\n", None]
    )
    assert_rule_outputs(
        spark,
        numbers.strict_number,
        {"12.5": 12.5, "1e3": 1000, " +.5 ": 0.5} | unparseable,
    )


def test_round_scaled_rounds_the_scaled_double(spark):
    cases = {
        0.125: 0.12,
        0.575: 0.57,
        1.015: 1.01,
        2.665: 2.66,
        2.675: 2.68,
        None: None,
    }
    assert_rule_outputs(spark, numbers.round_scaled, cases, "double")
    assert str(apply(spark, numbers.round_scaled, [-0.001], "double")) == "[0.0]"


@pytest.mark.parametrize("digits", [2, 4])
def test_round_scaled_matches_numpy(spark, digits):
    values = (np.arange(-1000, 1000) + 0.5) / 10**digits
    result = apply(
        spark, lambda value: numbers.round_scaled(value, digits), values, "double"
    )
    assert result == values.round(digits).tolist()


def test_parse_timestamp(spark):
    out_of_range = [
        "2024-02-30",
        "2024-01-05 24:00:00",
        "2024-01-05 23:59:60",
        "0000-01-01",
    ]
    malformed = [
        "2024-1-5",
        " 2024-01-05",
        "2024-01-05\n",
        "2024",
        "05/01/2024",
        "now",
        None,
    ]
    cases = dict.fromkeys(out_of_range + malformed) | {
        "2024-01-05": datetime(2024, 1, 5),
        "2024-01-05T10:11:12": datetime(2024, 1, 5, 10, 11, 12),
        "2024-02-29 00:00:01": datetime(2024, 2, 29, 0, 0, 1),
    }
    assert_rule_outputs(spark, dates.parse_timestamp, cases)


def test_custom_date_formats_require_full_match(spark):
    unparseable = [
        "5/3/2024",
        "31/02/2024",
        "05/03/24",
        "05/03/2024 ",
        "05/03/20245",
        "05/03/0000",
    ]
    cases = {"05/03/2024": date(2024, 3, 5), "5.3.2024": date(2024, 3, 5)}
    formats = ["dd/MM/yyyy", "d.M.yyyy"]
    assert_rule_outputs(
        spark,
        lambda col: dates.parse_date(col, formats),
        cases | dict.fromkeys(unparseable),
    )


def test_calendar_functions(spark):
    timestamp = datetime(2024, 5, 1, 23, 59)
    assert_rule_outputs(
        spark, dates.month_label, {timestamp: "2024-05", None: None}, "timestamp_ntz"
    )
    assert_rule_outputs(
        spark, dates.quarter_label, {timestamp: "Q2 2024", None: None}, "timestamp_ntz"
    )
    assert_rule_outputs(
        spark, dates.week_start, {timestamp: date(2024, 4, 29)}, "timestamp_ntz"
    )
    month_starts = {
        date(2024, 12, 31): date(2024, 12, 1),
        date(1969, 1, 9): date(1969, 1, 1),
    }
    assert_rule_outputs(
        spark,
        lambda col: dates.from_epoch_month(dates.to_epoch_month(col)),
        month_starts,
        "date",
    )


def test_truthy_flag(spark):
    falsy_cases = dict.fromkeys(["y", "1.0", " true", "False", "", None], False)
    assert_rule_outputs(
        spark, text.truthy_flag, dict.fromkeys(["True", "YES", "1"], True) | falsy_cases
    )


def test_label_or_default(spark):
    cases = {None: "Unknown", "\xa0West  End\t": "West  End", "   ": ""}
    assert_rule_outputs(
        spark, lambda label: text.label_or_default(label, "Unknown"), cases
    )


def test_strips_all_unicode_whitespace_and_nothing_else(spark):
    characters = list(map(chr, range(0x3100)))
    whitespace_flags = apply(
        spark, lambda character: character.rlike(r"\p{IsWhite_Space}"), characters
    )
    padded = [f"{character}x{character}" for character in characters]
    expected = [
        "x" if is_whitespace else value
        for value, is_whitespace in zip(padded, whitespace_flags)
    ]
    assert apply(spark, text.strip_space, padded) == expected
    assert apply(spark, text.is_blank, characters) == whitespace_flags


def test_null_tokens_match_exactly(spark):
    unchanged = {value: value for value in (" NA", "na", "none", "0")}
    assert_rule_outputs(
        spark, text.null_if_token, dict.fromkeys(text.NULL_TOKENS) | unchanged
    )


@few_examples
@given(amounts=st.lists(st.decimals(-(10**7), 10**7, places=6), max_size=60))
def test_exact_total_matches_decimal_sum(spark, amounts):
    values = [None, *map(float, amounts)]
    assert apply(spark, aggregates.exact_total, values, "double") == [
        float(sum(amounts))
    ]


def test_exact_total_does_not_overflow(spark):
    assert apply(spark, aggregates.exact_total, [1e40, 1e40], "double") == [
        pytest.approx(2e40)
    ]
