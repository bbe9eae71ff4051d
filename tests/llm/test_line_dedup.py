"""Test fuzzy line deduplication against exact all-pairs Jaccard similarity."""

import pytest
from pyspark.sql.functions import array, col, count, greatest, lit, xxhash64

from martloom.llm import line_dedup, queries
from martloom.llm.line_dedup import LineSimilarity, dedup_lines
from martloom.llm.staging import store
from martloom.session import temporary_settings
from tests.llm import brute_force
from tests.llm.corpora import TextGenerator, docs_table
from tests.support.compare import assert_rows_equal
from tests.support.tables import read_rows


@pytest.mark.parametrize("tables", ["small_dir", "empty_dir"])
def test_line_dedup_matches_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    docs = [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
    result = queries.fuzzy_line_dedup(spark, data_dir)
    assert_rows_equal(result.collect(), brute_force.dedup_lines(docs))


def test_handles_similarity_chains_skewed_buckets_and_edge_cases(spark, monkeypatch):
    monkeypatch.setattr("martloom.llm.line_dedup._LINES_PER_SLICE", 2)
    generator = TextGenerator(4)
    source = generator.letters(600)
    prefix = generator.letters(150)
    long_line = generator.letters(100_000)
    chain = [source[start : start + 200] for start in range(0, 160, 10)]
    variants = [
        prefix + generator.letters(generator.choice([1, 2, 3, 90])) for _ in range(60)
    ]
    docs = [
        *enumerate(
            generator.sample(chain, len(chain)) + variants + [variants[-1] + "!"],
            start=10,
        ),
        (1, None),
        (2, "a\n\n \nb\na\n\nA"),
        (3, f"b\n{long_line}\nc"),
        (4, f"{long_line}!"),
        (None, "c\nd"),
    ]
    same_id_docs = [(5, "e\na"), (5, "e\na"), (5, "b\nf")]
    expected = [
        *brute_force.dedup_lines(docs),
        (5, "e", 2, 1),
        (5, "e", 2, 1),
        (5, "f", 2, 1),
    ]
    assert_rows_equal(
        dedup_lines(docs_table(spark, docs + same_id_docs)).collect(), expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_finds_near_duplicates_when_bucket_pivot_matches_neither(spark, monkeypatch):
    def assign_single_bucket(lines_df, _):
        counts_df = lines_df.groupBy("line_id").agg(count("*").alias("copies"))
        return counts_df.withColumns(
            {"weight": col("copies"), "buckets": array(lit(0))}
        )

    monkeypatch.setattr("martloom.llm.line_dedup._signatures", assign_single_bucket)
    monkeypatch.setattr("martloom.llm.line_dedup._LINES_PER_SLICE", 30)
    generator = TextGenerator(15)
    originals = [generator.letters(generator.choice([52, 97, 907])) for _ in range(50)]
    edits = [
        (line, (len(line) - 7) // 9 + generator.randrange(2)) for line in originals
    ]
    variants = [
        line[:-n_changed] + generator.letters(n_changed) for line, n_changed in edits
    ]
    docs = list(enumerate(["pivot"] * 50 + originals + variants))
    assert_rows_equal(
        dedup_lines(docs_table(spark, docs)).collect(), brute_force.dedup_lines(docs)
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    generator = TextGenerator(5)
    docs = []
    expected_ids = set()
    for doc_id in range(1500):
        line = generator.letters(generator.choice([40, 100, 400, 1500]))
        n_changed = round((len(line) - 7) * generator.uniform(0.09, 0.12))
        variant = line[:-n_changed] + generator.letters(n_changed)
        docs.append((doc_id, f"{line}\n{variant}"))
        if brute_force.jaccard(*map(brute_force.shingles, (line, variant))) >= 0.8:
            expected_ids.add(doc_id)
    modified_df = (
        dedup_lines(docs_table(spark, docs)).filter("n_removed > 0").select("doc_id")
    )
    actual_ids = {row.doc_id for row in modified_df.collect()}
    assert 500 < len(expected_ids) < 1300 and actual_ids <= expected_ids
    assert len(actual_ids) >= 0.98 * len(expected_ids)


def test_recall_at_exact_threshold_for_short_and_long_lines(spark):
    generator, docs = TextGenerator(17), []
    for doc_id in range(2000):
        n_changed = generator.choice([1, 2, 5, 40])
        line = generator.letters(7 + 9 * n_changed)
        variant = line[:-n_changed] + "".join(
            generator.choices("0123456789", k=n_changed)
        )
        assert brute_force.jaccard(*map(brute_force.shingles, (line, variant))) == 0.8
        docs.append((doc_id, f"{line}\n{variant}"))
    assert dedup_lines(docs_table(spark, docs)).filter(
        "n_removed = 1"
    ).count() >= 0.998 * len(docs)


def test_deduplicates_repetitive_lines_regardless_of_length_and_offset(spark):
    # The repeated phrases are synthetic test data.
    generator, docs = TextGenerator(16), []
    for doc_id in range(100):
        phrase = generator.letters(generator.choice([8, 20, 70]))
        longer_line = (phrase * generator.choice([3, 30, 300]))[
            generator.randrange(8) :
        ]
        assert brute_force.shingles(phrase * 2) == brute_force.shingles(longer_line)
        docs.append((doc_id, f"{phrase * 2}\n{longer_line}"))
    assert_rows_equal(
        dedup_lines(docs_table(spark, docs)).collect(), brute_force.dedup_lines(docs)
    )


def test_signature_size_must_be_power_of_two():
    with pytest.raises(ValueError, match="power of two"):
        LineSimilarity(bands=5)


def test_singleton_buckets_are_filtered_before_join(spark, monkeypatch):
    join_row_counts = []
    original_join = line_dedup.join_stored

    def spy_join(facts_df, *args):
        join_row_counts.append(facts_df.count())
        return original_join(facts_df, *args)

    monkeypatch.setattr(line_dedup, "join_stored", spy_join)
    buckets = array(xxhash64(greatest("id", lit(2)))).alias("buckets")
    signatures_df = (
        spark.range(5000)
        .select("id", "id", buckets)
        .toDF("line_id", "weight", "buckets")
    )
    members_df = line_dedup._get_bucket_members(signatures_df).select(
        "line_id", "size", "pivot"
    )
    assert_rows_equal(members_df.collect(), [(0, 3, 2), (1, 3, 2), (2, 3, 2)])
    assert join_row_counts == [3]


def test_duplicate_lines_are_shingled_once(spark):
    lines_df = spark.createDataFrame(
        [(1, TextGenerator(18).letters(1007))] * 50, "line_id long, line string"
    )
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        signatures_df = line_dedup._signatures(lines_df, LineSimilarity())
        rows = signatures_df.collect()
    node = signatures_df._jdf.queryExecution().executedPlan()
    downstream_nodes = []
    while node.nodeName() != "Generate":
        downstream_nodes.append(node.nodeName())
        node = node.children().head()
    assert node.metrics().apply("numOutputRows").value() == 1000
    assert "Exchange" not in downstream_nodes
    assert max(row.copies for row in rows) == 50
    assert sum(row.weight for row in rows) == 50 * 1000


def test_signature_computation_aggregates_far_fewer_rows_than_shingles(spark):
    lines_df = spark.createDataFrame(
        [(1, TextGenerator(19).letters(3207))], "line_id long, line string"
    )
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        signatures_df = line_dedup._signatures(lines_df, LineSimilarity())
        assert sum(row.weight for row in signatures_df.collect()) == 3200
    node = signatures_df._jdf.queryExecution().executedPlan()
    n_aggregated = 0
    feeds_aggregate = False
    while node.children().nonEmpty():
        if node.metrics().contains("numOutputRows"):
            n_aggregated += (
                feeds_aggregate * node.metrics().apply("numOutputRows").value()
            )
            feeds_aggregate = node.nodeName().endswith("Aggregate")
        node = node.children().head()
    assert 0 < n_aggregated < 200


def test_buckets_depend_only_on_shingle_set(spark):
    # The repeated phrases are synthetic test data.
    generator = TextGenerator(20)
    phrases = [
        generator.letters(n) for n in (8, 16, 17, 31, 32, 33, 34, 40, 41, 70, 500)
    ]
    variants = [line for phrase in phrases for line in (phrase * 2, (phrase * 9)[5:])]
    lines_df = spark.createDataFrame(
        list(enumerate(variants)), "line_id long, line string"
    )
    buckets = [set() for _ in variants]
    for row in line_dedup._signatures(lines_df, LineSimilarity()).collect():
        buckets[row.line_id] |= set(row.buckets) - {None}
    assert all(buckets) and buckets[::2] == buckets[1::2]


def test_deduplicates_very_short_lines_with_low_threshold(spark):
    generator, docs = TextGenerator(21), []
    for doc_id in range(200):
        line = generator.letters(generator.choice([9, 10, 11, 12]))
        docs.append((doc_id, f"{line}\n{line}0"))
    result = dedup_lines(docs_table(spark, docs), LineSimilarity(threshold=0.6))
    assert result.filter("n_removed = 1").count() == len(docs)


@pytest.mark.usefixtures("as_if_large")
def test_non_singleton_buckets_retain_all_members(spark, monkeypatch):
    monkeypatch.setattr("martloom.llm.line_dedup._BYTES_PER_LIST", 500)
    sizes = [1, 2, 3, 7] * 100 + [5000]
    rows = list(enumerate(n for n, size in enumerate(sizes) for _ in range(size)))
    signatures_df = spark.createDataFrame(rows, "line_id long, n long").select(
        "line_id",
        col("line_id").alias("weight"),
        array(xxhash64("n"), lit(None)).alias("buckets"),
    )
    pivot_by_bucket = {n: line_id for line_id, n in rows}
    expected = [
        (line_id, sizes[n], pivot_by_bucket[n]) for line_id, n in rows if sizes[n] > 1
    ]
    members_df = line_dedup._get_bucket_members(store(signatures_df)).select(
        "line_id", "size", "pivot"
    )
    assert_rows_equal(members_df.collect(), expected)
