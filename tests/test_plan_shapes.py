"""Tests for physical plan properties that only appear on large tables."""

import re

import pytest

from martloom.ready_made import QUERIES
from martloom.session import temporary_settings

pytestmark = pytest.mark.usefixtures("as_if_large")

EXPECTED_SHUFFLES = {
    "inventory_clean": 0,
    "parse_rpc_envelopes": 0,
    "catalog_clean": 1,
    "sales_clean": 1,
    "inventory_by_product": 1,
    "sales_by_product": 3,
    "unified_products": 5,
    "top_products": 4,
    "stock_out_spells": 2,
}


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain_query(name):
        QUERIES[name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_plan_has_no_extra_shuffles_python_udfs_or_cross_joins(plan_of, name):
    plan = plan_of(name)
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == EXPECTED_SHUFFLES[name]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("name", ["catalog_versions", "revenue_by_category"])
def test_row_numbering_uses_one_shuffle_when_subtotals_are_small(spark, plan_of, name):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert len(re.findall(r"\(\d+\) Exchange", plan_of(name))) == 1


def test_sales_are_partially_deduplicated_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 1, Partial", plan_of("sales_clean"))


def test_report_scan_prunes_unused_columns(plan_of):
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan_of("monthly_revenue"))
    assert not {"product_code", "region", "sales_rep", "currency"} & set(
        re.split("[:,]", schema)
    )
