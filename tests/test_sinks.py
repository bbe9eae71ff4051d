"""Tests for text rendering, snapshots, published tables and the run log."""

import json
import re
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, raise_error, xxhash64

from martloom.model.datasets import count_rows
from martloom.operators.literals import literal_table
from martloom.session import temporary_settings
from martloom.sinks.publishing import PublishedTables
from martloom.sinks.rendering import parse_table, render_table
from martloom.sinks.run_log import RunLog
from martloom.sinks.snapshots import Snapshots
from tests.support.compare import assert_frames_equal, assert_rows_equal

MONDAY = datetime(2025, 6, 30, 7)
TUESDAY = datetime(2025, 7, 1, 7)

FORMATTING_CASES = {
    "double": {
        5.0: "5.0",
        100.0: "100.0",
        0.0001: "0.0001",
        12345678.9: "12345678.9",
        0.1234567: "0.123457",
        -1e-9: "0.0",
        1e40: f"1{'0' * 40}.0",
    },
    "bigint": {2024: "2024"},
    "boolean": {True: "True", False: "False"},
    "date": {date(2024, 5, 1): "2024-05-01"},
    "timestamp_ntz": {
        datetime(2024, 5, 1): "2024-05-01",
        datetime(2024, 3, 10, 2, 30): "2024-03-10 02:30:00",
    },
    "string": {" =1+1 ": " =1+1 "},
}


@pytest.mark.parametrize("kind", FORMATTING_CASES)
def test_renders_values_as_strings(spark, kind):
    cases = FORMATTING_CASES[kind] | {None: ""}
    with temporary_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        rendered_df = render_table(
            literal_table(spark, [(value,) for value in cases], f"cell {kind}")
        )
        assert [row.cell for row in rendered_df.collect()] == list(cases.values())


def test_render_and_parse_round_trip(spark):
    rows = [
        (float("-inf"), True, datetime(7, 1, 1)),
        (1e40, False, datetime(2024, 3, 10, 2, 30)),
    ]
    typed_df = literal_table(
        spark, rows, "amount double, flag boolean, moment timestamp_ntz"
    )
    assert_frames_equal(parse_table(render_table(typed_df), typed_df.schema), typed_df)


def test_snapshot_round_trip_preserves_special_characters(spark, folder):
    texts = [
        " x ",
        "a,b",
        '"',
        '\\"',
        "\\",
        "a\nb",
        "a\r\nb",
        "x\r",
        "#x",
        "é😀",
        "NULL",
        "x",
        "x",
    ]
    snapshots = Snapshots(folder, MONDAY)
    rows = [(text, text) for text in (*texts, None)]
    datasets = {"odd": literal_table(spark, [*rows, ("", "")], "a string, b string")}
    snapshots.write(datasets, count_rows(datasets))
    assert_rows_equal(snapshots.read("odd").collect(), [*rows, (None, None)])


def test_snapshots_are_immutable_and_named_by_run_time(spark, folder):
    for run_time, start_id in (
        (MONDAY, 0),
        (TUESDAY, 5),
        (MONDAY, 0),
        (MONDAY, 7),
        (MONDAY, 7),
    ):
        datasets = {
            "full": spark.range(start_id, start_id + 3),
            "empty": spark.range(0),
        }
        Snapshots(folder, run_time).write(datasets, count_rows(datasets))

    archive = folder / "snapshots"
    assert archive.names()[:-1] == [
        "20250630_070000",
        "20250630_070000_r2",
        "20250701_070000",
    ]
    original = archive / "20250630_070000"
    names = [
        "empty_20250630_070000",
        "full_20250630_070000",
        "summary_20250630_070000.json",
    ]
    assert original.names() == names
    assert json.loads(Path(original.path, names[-1]).read_text()) == {
        "full": 3,
        "empty": 0,
    }
    assert min(spark.read.csv((original / names[1]).path, header=True).collect()) == (
        "0",
    )
    revised = Snapshots(folder, MONDAY)
    assert (min(revised.read("full").collect()), revised.read("empty").columns) == (
        ("7",),
        ["id"],
    )


def test_publish_atomically_replaces_only_given_tables(spark, folder):
    published = PublishedTables(folder)

    def get_row_counts():
        return (
            published.read("catalog").count(),
            published.read("inventory_clean").count(),
        )

    published.publish({"catalog": spark.range(5), "inventory_clean": spark.range(4)})
    published.publish({"catalog": spark.range(2), "sales_clean": spark.range(9)})
    assert get_row_counts() == (2, 4)
    assert not published.has("unified_products")

    failing_df = spark.range(1).select(
        raise_error("made to fail").cast("long").alias("id")
    )
    with pytest.raises(PySparkException):
        published.publish({"catalog": spark.range(7), "inventory_clean": failing_df})
    assert get_row_counts() == (2, 4)


def test_views_reflect_committed_releases_and_schema_changes(spark, folder):
    PublishedTables(folder, "served").publish({"catalog": spark.range(5)}, MONDAY)
    assert spark.table("served.Product_Catalog").count() == 5

    evolved_df = spark.range(1).withColumn("lot. no", lit("x"))
    release = PublishedTables(folder).draft(
        {"catalog": evolved_df, "inventory_clean": evolved_df}, TUESDAY
    )
    assert spark.table("served.Published_Run").collect() == [(MONDAY,)]
    PublishedTables(folder).commit(release)
    assert spark.table("served.Published_Run").collect() == [(TUESDAY,)]
    for view_name in ("Product_Catalog", "Inventory_Summary"):
        assert spark.table(f"served.{view_name}").first().asDict() == {
            "id": 0,
            "lot. no": "x",
        }


@pytest.mark.parametrize("months", [["2025-01", "2025-02", None], [None], []])
def test_transactions_are_partitioned_by_month(spark, folder, capsys, months):
    sales_df = literal_table(
        spark, zip(months, range(3)), "sale_year_month string, id long"
    )
    published = PublishedTables(folder, "monthly")
    published.publish({"unified_transactions": sales_df})
    view_df = spark.table("monthly.Sales_Transactions")
    assert_frames_equal(published.read("unified_transactions"), sales_df)
    assert_frames_equal(view_df, sales_df)
    if any(months):
        view_df.filter("sale_year_month = '2025-02'").explain("formatted")
        assert re.search(r"PartitionFilters: .*2025-02", capsys.readouterr().out)


def test_run_log_append_is_idempotent_in_non_utc_time_zone(spark, folder):
    with temporary_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        log = RunLog(folder)
        assert log.read().isEmpty()
        log.append(MONDAY, {"catalog": 3})
        log.append(TUESDAY, {"unified_transactions": 8})
        log.append(MONDAY, {"catalog": 4})
        assert sorted(log.read().collect()) == [
            (MONDAY, 3, 0, 0, 0, 0, "success"),
            (TUESDAY, 0, 0, 0, 0, 8, "success"),
        ]


def test_typical_amounts_use_fast_path_and_match_format_number(spark, monkeypatch):
    digits = xxhash64("id") % F.pow(lit(10), col("id") % 15 + 1).cast("long")
    number = digits / F.pow(lit(10), col("id") % 8)
    numbers_df = (
        spark.range(500_000).select(number.alias("cell")).filter(F.abs("cell") > 5e-7)
    )
    expected_df = numbers_df.select(expr("format_number(cell, '0.0#####')"))
    assert render_table(numbers_df).exceptAll(expected_df).isEmpty()

    monkeypatch.setattr(F, "call_function", lambda *_: lit("formatted"))
    amounts_df = literal_table(spark, [(19.99,), (1 / 3,)], "ordinary_amount double")
    assert render_table(amounts_df).collect() == [("19.99",), ("formatted",)]
