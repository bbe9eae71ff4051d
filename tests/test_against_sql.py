"""Check that built-in queries return the same columns, types and rows as their reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from martloom import plain_sql
from martloom.ready_made import QUERIES
from tests.support.compare import assert_matches_sql, assert_tables_equal, run_sql
from tests.support.tables import write_tables

QUERIES_WITH_SQL = sorted(set(QUERIES) & set(plain_sql.names()))


@pytest.fixture(scope="module")
def data_dirs(small_dir, awkward_dir):
    return {"typical": small_dir, "awkward": awkward_dir}


@pytest.fixture(scope="class")
def results(request, spark, data_dirs):
    """Yield a future per selected case, run concurrently because a small query leaves cores idle."""

    def run_query(name, tables):
        return QUERIES[name](spark, data_dirs[tables]).toArrow()

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.cls is request.cls
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


class TestEveryStatedQuery:
    @pytest.mark.parametrize("tables", ["typical", "awkward"])
    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches(self, results, data_dirs, name, tables):
        expected = run_sql(plain_sql.build_statement(name), data_dirs[tables])
        assert_tables_equal(results[name, tables].result(), expected)


@pytest.mark.parametrize(
    "name",
    [
        "unified_datasets",
        "write_csv_snapshots",
        "filtered_report",
        "late_sales_restatement",
    ],
)
def test_query_matches_sql_on_empty_tables(spark, tmp_path, name):
    empty_dir = write_tables(tmp_path)
    assert_matches_sql(
        QUERIES[name](spark, empty_dir), plain_sql.build_statement(name), empty_dir
    )


def test_cleaning_audit_counts_match_sql(spark, awkward_dir):
    audit_df = QUERIES["cleaning_audit"](spark, awkward_dir)
    assert_matches_sql(
        audit_df.drop("notes"),
        plain_sql.build_statement("cleaning_counts"),
        awkward_dir,
    )
