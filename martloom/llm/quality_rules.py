"""Quality rules with statistically calibrated cutoffs, using only DataFrame operations.

Each rule has a fixed grid of cutoffs, and a configuration selects one cutoff, or none, per rule.
For each stratum and configuration, the labelled holdout tests the null hypothesis that it rejects
more than `max_false_rejection` of the stratum's good documents. This is an exact binomial test with
a weighted Bonferroni correction over all strata and configurations (Angelopoulos et al., 2021). The
error budget is split evenly by number of active rules, so simple configurations can be validated
with few labels.

At the given `confidence`, all passing configurations meet the bound in all strata simultaneously,
so it is valid to select the one with the fewest errors. The guarantee covers good documents that
pass the base rules, and assumes the labelled ones are a random sample of them.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    count_if,
    exp,
    explode,
    floor,
    get,
    greatest,
    lit,
    log,
    max_by,
    sequence,
    size,
    struct,
    when,
)

from martloom.llm.quality_signals import compute_quality_signals
from martloom.llm.staging import store
from martloom.operators.joins import lookup_join


@dataclass(frozen=True)
class QualityRule:
    """Rejects documents whose `count` / `per` ratio exceeds a cutoff. Cutoffs must be ascending."""

    name: str
    count: str
    per: str
    cutoffs: tuple[float, ...]

    @property
    def value(self) -> Column:
        return col(self.count) / greatest(self.per, lit(1))


QUALITY_RULES = (
    QualityRule("symbol_share", "n_symbols", "word_chars", (0.02, 0.05, 0.1, 0.2)),
    QualityRule("capital_share", "n_capitals", "word_chars", (0.2, 0.35, 0.6)),
    QualityRule("digit_share", "n_digits", "word_chars", (0.2, 0.35, 0.6)),
    QualityRule("repeated_line_share", "n_dup_lines", "n_lines", (0.2, 0.35, 0.6)),
    QualityRule("mean_word_length", "word_chars", "n_words", (10.0, 15.0, 30.0)),
)


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Return each row's quality signals, `failed_rules` and `kept` flag.

    A document is kept if it passes the base rules and its stratum's cutoffs from
    `calibrate_cutoffs`. A value equal to a cutoff passes. Null is a separate stratum, and a stratum
    with too few labels for any guarantee uses only the base rules, which null text fails. Rows
    without an id have no label but are still evaluated, as is each duplicate row. Other columns
    are ignored, and empty input returns no rows.
    """
    signals = store(compute_quality_signals(docs, stratum))
    cutoffs = store(
        calibrate_cutoffs(signals, labels, max_false_rejection, confidence, rules)
    )
    return apply_cutoffs(signals, cutoffs, rules)


def calibrate_cutoffs(
    signals: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Return each rule's cutoff (null if disabled) and holdout metrics per labelled `stratum`.

    `labels` has `doc_id` and `quality`, 1 for good and 0 for junk. Null labels are ignored. Each
    document counts once and is good if any of its labels is positive. Among equally accurate
    configurations, the most lenient is selected.
    """
    if not (0 < max_false_rejection < 1 and 0.5 < confidence < 1):
        raise ValueError(
            "max_false_rejection must be in (0, 1) and confidence in (0.5, 1)"
        )
    rule_names = [rule.name for rule in rules]
    histogram = store(_build_holdout_histogram(signals, labels, rules))

    stratum_alpha = (1 - confidence) / max(
        histogram.select("stratum").distinct().count(), 1
    )
    rejection_limits = [
        max_allowed_failures(col("n_good"), max_false_rejection, stratum_alpha * weight)
        for weight in _allocate_error_budget(rules)
    ]
    totals = (
        histogram.groupBy(col("stratum").alias("own_stratum"))
        .agg(F.sum("good").alias("n_good"), F.sum("junk").alias("n_junk"))
        .withColumn("allowed", array(lit(0), *rejection_limits))
    )

    # A histogram bin passes every configuration at or above its own cutoff index for each rule.
    passing = histogram
    for rule in rules:
        cutoff_indices = sequence(col(rule.name), lit(len(rule.cutoffs)))
        passing = passing.withColumn(rule.name, explode(cutoff_indices))
    n_active_rules = sum(
        (col(rule.name) < len(rule.cutoffs)).cast("int") for rule in rules
    )
    valid_configs = (
        passing.groupBy("stratum", *rule_names)
        .agg(F.sum("good").alias("good_kept"), F.sum("junk").alias("junk_kept"))
        .join(totals, col("stratum").eqNullSafe(col("own_stratum")))
        .withColumn("allowed", col("allowed")[n_active_rules])
        .withColumn("good_rejected", col("n_good") - col("good_kept"))
        .filter(col("good_rejected") <= col("allowed"))
    )
    n_errors = col("good_rejected") + col("junk_kept")
    ranking_key = struct(-n_errors, "good_kept", sum(map(col, rule_names)), *rule_names)
    metric_cols = ["n_good", "n_junk", "good_rejected", "junk_kept", "allowed"]
    cutoffs = [get(lit(list(r.cutoffs)), col(r.name)).alias(r.name) for r in rules]
    best = max_by(struct(*cutoffs, *metric_cols), ranking_key).alias("best")
    return valid_configs.groupBy("stratum").agg(best).select("stratum", "best.*")


def apply_cutoffs(
    signals: DataFrame, cutoffs: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
) -> DataFrame:
    """Apply stored cutoffs to the signals of any corpus, adding `failed_rules` and `kept`."""
    joined = lookup_join(
        signals, cutoffs, ["stratum"], spread_by=["doc_id"], match_nulls=True
    )
    failed_rules = array_compact(
        array(*(when(r.value > col(r.name), r.name) for r in rules))
    )
    passes_rules = ~col("base_failed") & (size(failed_rules) == 0)
    return joined.select(
        *signals.columns, failed_rules.alias("failed_rules"), passes_rules.alias("kept")
    )


def max_allowed_failures(trials: Column, rate: float, alpha: float) -> Column:
    """Return the largest k with P(Binomial(trials, rate) <= k) <= alpha, or -1 if none exists.

    Assumes `alpha` is below 0.5.
    """

    def make_state(log_pmf: Column, cdf: Column, max_failures: Column) -> Column:
        return struct(
            log_pmf.alias("log_term"), cdf.alias("tail"), max_failures.alias("allowed")
        )

    def add_term(acc: Column, k: Column) -> Column:
        cdf = acc.tail + exp(acc.log_term)
        next_log_pmf = acc.log_term + log((trials - k) / (k + 1) * (rate / (1 - rate)))
        return make_state(
            next_log_pmf, cdf, when(cdf <= alpha, k).otherwise(acc.allowed)
        )

    initial_state = make_state(
        trials * math.log1p(-rate), lit(0.0), lit(-1).cast("long")
    )
    return aggregate(
        sequence(lit(0), floor(trials * rate)), initial_state, add_term
    ).allowed


def _allocate_error_budget(rules: Sequence[QualityRule]) -> list[float]:
    """Return the Bonferroni weight of a single configuration with 1, 2, ... active rules.

    The weights sum to 1 across all configurations.
    """
    config_counts = Counter(
        map(sum, product(*([0, *[1] * len(rule.cutoffs)] for rule in rules)))
    )
    return [
        1 / (len(rules) * config_counts[n_active])
        for n_active in range(1, len(rules) + 1)
    ]


def _build_holdout_histogram(
    signals: DataFrame, labels: DataFrame, rules: Sequence[QualityRule]
) -> DataFrame:
    """Count `good` and `junk` documents by stratum and each rule's lowest passing cutoff index."""
    doc_labels = (
        labels.filter(col("quality").isNotNull())
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(col("quality").cast("int") > 0).alias("is_good"))
    )
    cutoff_indices = [
        sum((r.value > c).cast("int") for c in r.cutoffs).alias(r.name) for r in rules
    ]
    return (
        signals.filter(~col("base_failed"))
        .select("doc_id", "stratum", *cutoff_indices)
        .join(doc_labels, "doc_id")
        .distinct()
        .groupBy("stratum", *(rule.name for rule in rules))
        .agg(count_if("is_good").alias("good"), count_if(~col("is_good")).alias("junk"))
    )
