"""Test word- and byte-level substring deduplication against a brute-force index of all windows."""

import numpy as np
import pytest

from martloom.llm import parcels, plain_sql, queries
from martloom.llm.substring_dedup import remove_repeated_passages
from martloom.llm.suffix_dedup import find_duplicate_suffixes, remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpora import TextGenerator, docs_table
from tests.support.compare import assert_matches_sql, assert_rows_equal


def test_passage_dedup_matches_brute_force(spark, any_dir, docs):
    result = queries.repeated_passages(spark, any_dir)
    assert_rows_equal(result.collect(), brute_force.repeated_passages(docs))


def test_passage_dedup_matches_sql(spark, medium_dir):
    result = queries.repeated_passages(spark, medium_dir)
    assert_matches_sql(result, plain_sql.REPEATED_PASSAGES, medium_dir)


def test_byte_dedup_matches_brute_force(spark, any_dir, docs):
    result = queries.repeated_bytes(spark, any_dir)
    assert_rows_equal(result.collect(), brute_force.repeated_bytes(docs))


@pytest.fixture
def tangled(as_if_large, monkeypatch):
    """Return overlapping excerpts of one text, a third of which are exact duplicates.

    Also lowers the `parcels` limits to force small batches and a multi-stage shuffle.
    """
    monkeypatch.setattr(parcels, "_LOAD_BYTES", 3000)
    monkeypatch.setattr(parcels, "_MOST_DIRECT_BUCKETS", 16)
    generator = TextGenerator(6)
    source = generator.choices(["a", "b", "é", "\0"], k=400)
    excerpts = [
        source[start : start + generator.randrange(90)] + generator.words(3)
        for start in generator.choices(range(400), k=60)
    ]
    texts = [" ".join(words) for words in [*excerpts, *[source[:70]] * 30]]
    return list(zip(generator.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize(("length", "seed_words"), [(1, 13), (21, 2), (50, 25)])
def test_passage_dedup_with_varying_lengths_and_seed_sizes(
    spark, tangled, length, seed_words
):
    result = remove_repeated_passages(
        docs_table(spark, tangled), length, seed_words, 500
    )
    expected = brute_force.removal_masks(
        [(n, tuple(t.split(" "))) for n, t in tangled], length
    )
    assert_rows_equal(
        [
            (row.doc_id, row.n_removed, brute_force.words(row.text))
            for row in result.collect()
        ],
        [
            (doc_id, sum(mask), retained_words)
            for doc_id, mask, retained_words in expected
        ],
    )


@pytest.mark.parametrize(
    ("length", "bucket_bytes"), [(1, 9000), (17, 9000), (50, 100), (130, 9000)]
)
def test_byte_dedup_with_varying_lengths_and_anchor_skew(
    spark, tangled, length, bucket_bytes
):
    result = remove_repeated_bytes(docs_table(spark, tangled), length, bucket_bytes)
    expected = brute_force.removal_masks(
        [(n, text.encode()) for n, text in tangled], length
    )
    assert_rows_equal(
        [(row.doc_id, row.n_removed, list(row.kept)) for row in result.collect()],
        [
            (doc_id, sum(mask), retained_bytes)
            for doc_id, mask, retained_bytes in expected
        ],
    )


def test_passage_dedup_preserves_whitespace_in_remaining_text(spark):
    docs_df = docs_table(
        spark, [(2, "Title\n\nb  c\nd\tThe end\n"), (1, "a b c d"), (3, "b c")]
    )
    assert sorted(remove_repeated_passages(docs_df, min_words=3).collect()) == [
        (1, "a b c d", [], 0),
        (2, "Title\n\nThe end\n", [(1, 4)], 3),
        (3, "b c", [], 0),
    ]


def test_radix_sort_distinguishes_windows_by_last_byte():
    windows = np.full((5, 50), 255, np.uint8)
    windows[1, -1] = windows[2, 0] = 0
    duplicates = find_duplicate_suffixes(
        windows, np.zeros(5, np.int64), np.array([7, 9, 9, 3, 3])
    )
    assert duplicates.tolist() == [0]
