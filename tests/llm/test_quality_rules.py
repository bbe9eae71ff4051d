"""Test quality signals against brute force and the rejection bound against exact binomial sums."""

import math
from fractions import Fraction
from itertools import accumulate, takewhile

import numpy as np
import pytest
from pyspark.sql.functions import col

from martloom.llm import queries
from martloom.llm.quality_rules import (
    QualityRule,
    max_allowed_failures,
    calibrate_cutoffs,
    evaluate_quality,
)
from martloom.operators.literals import literal_table
from tests.llm import brute_force
from tests.llm.corpora import TextGenerator
from tests.support.compare import assert_rows_equal
from tests.support.tables import read_rows


def test_base_signals_match_brute_force(spark, any_dir, docs):
    rows = queries.quality_verdicts(spark, any_dir).collect()
    assert_rows_equal([row[:7] for row in rows], brute_force.base_quality(docs))
    # These datasets have too few labels to bound the false rejection rate, so only base rules apply.
    assert all(row.kept != row.base_failed for row in rows)


def test_calibrated_rules_reject_only_low_quality_documents(spark, medium_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(medium_dir, "labels")}
    rejected_df = queries.quality_verdicts(spark, medium_dir).filter(
        "NOT base_failed AND NOT kept"
    )
    rejected_labels = [
        labels[row.doc_id] for row in rejected_df.collect() if row.doc_id in labels
    ]
    assert len(rejected_labels) >= 10 and not any(rejected_labels)


@pytest.mark.parametrize("level", [0.05, 1e-5])
def test_binomial_bound_is_exact(spark, level):
    def compute_max_failures(trials):
        terms = (math.comb(trials, k) * 19 ** (trials - k) for k in range(trials + 1))
        bound = Fraction(level) * 20**trials
        return (
            sum(1 for _ in takewhile(lambda tail: tail <= bound, accumulate(terms))) - 1
        )

    sizes = [0, 1, 58, 59, 224, 225, 1000, 20_000]
    df = literal_table(spark, zip(sizes), "n long")
    result = df.select("n", max_allowed_failures(col("n"), 0.05, level))
    assert result.collect() == [(size, compute_max_failures(size)) for size in sizes]


def test_cutoffs_are_calibrated_independently_per_stratum(spark):
    generator = TextGenerator(13)

    def make_text(kind):
        words = generator.words(30, "south")
        return {"plain": " ", "symbols": "### "}[kind].join(words)

    # Symbols indicate low quality in prose but are normal in code. The "rare" stratum has too few
    # labels to calibrate a cutoff.
    groups = [
        (None, "plain", 1, 400, True),
        (None, "symbols", 0, 50, False),
        ("code", "symbols", 1, 400, True),
        ("code", "symbols", 0, 900, True),
        ("rare", "plain", 1, 20, True),
        ("rare", "symbols", 0, 20, True),
    ]
    rows = [
        (lang, make_text(kind), *rest)
        for lang, kind, *rest in groups
        for _ in range(rest[1])
    ]
    schema = (
        "doc_id long, lang string, text string, quality int, size int, expected boolean"
    )
    docs_df = literal_table(spark, [(n, *row) for n, row in enumerate(rows)], schema)
    results = (
        evaluate_quality(docs_df, docs_df.filter("doc_id % 10 > 0"))
        .join(docs_df, "doc_id")
        .collect()
    )
    assert len(results) == len(rows) and all(
        row.kept == row.expected for row in results
    )
    assert {tuple(row.failed_rules) for row in results} == {(), ("symbol_share",)}


def test_false_rejection_rate_is_bounded_when_classes_overlap(spark):
    rng = np.random.default_rng(3)
    n_strata = 30
    size = 1500
    # Good documents are uniform on [0, 1], so cutoff c has a false rejection rate of exactly 1 - c.
    values = np.concatenate(
        [rng.random(n_strata * size), rng.uniform(0.8, 1, n_strata * size)]
    )
    rows = [
        (n, str(n % n_strata), False, float(value), 1) for n, value in enumerate(values)
    ]
    schema = "doc_id long, stratum string, base_failed boolean, odd double, total long"
    signals_df = literal_table(spark, rows, schema)
    labels_df = signals_df.select(
        "doc_id", (col("doc_id") < n_strata * size).alias("quality")
    )
    rule = QualityRule(
        "oddness", "odd", "total", tuple(n / 100 for n in range(80, 100))
    )
    cutoffs = [
        row.oddness
        for row in calibrate_cutoffs(signals_df, labels_df, 0.1, 0.95, [rule]).collect()
    ]
    assert len(cutoffs) == n_strata and 0.9 <= min(cutoffs) and max(cutoffs) <= 0.95
