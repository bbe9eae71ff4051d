"""Test the positional index and contamination detection against a brute-force scan."""

import pytest

from martloom.llm import plain_sql, queries
from martloom.llm.positional_index import PositionalIndex
from martloom.operators.literals import literal_table
from tests.llm import brute_force
from tests.llm.corpora import TextGenerator, docs_table
from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.tables import read_rows


def test_contamination_matches_brute_force(spark, any_dir, docs):
    items = [(row["item_id"], row["text"]) for row in read_rows(any_dir, "benchmark")]
    expected = brute_force.contamination(docs, items)
    assert_rows_equal(
        queries.benchmark_contamination(spark, any_dir).collect(), expected
    )
    assert not docs or {row[-1] for row in expected} == {True, False}


def test_contamination_matches_sql(spark, medium_dir):
    result = queries.benchmark_contamination(spark, medium_dir)
    assert_matches_sql(result, plain_sql.BENCHMARK_CONTAMINATION, medium_dir)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("slack", [0, 2])
def test_persisted_index_finds_phrase_and_proximity_matches(spark, folder, slack):
    generator = TextGenerator(3)
    docs = {n: generator.choices("aaaaabbcdefg", k=60) for n in range(20)}
    phrases = {n: generator.choices("abcdefg", k=n % 6) for n in range(24)} | {
        99: ["a", "unknown"]
    }

    def matches_at(terms, words, start):
        return words[start] == terms[0] and all(
            term in words[max(start + offset - slack, 0) : start + offset + slack + 1]
            for offset, term in enumerate(terms)
        )

    expected = [
        (phrase_id, doc_id, start)
        for phrase_id, terms in phrases.items()
        for doc_id, words in docs.items()
        for start in range(len(words))
        if terms and matches_at(terms, words, start)
    ]
    texts = [(doc_id, " ".join(words)) for doc_id, words in docs.items()]
    PositionalIndex.build(docs_table(spark, texts), folder.path)
    phrases_df = literal_table(
        spark, phrases.items(), "phrase_id long, terms array<string>"
    )
    matches_df = PositionalIndex.open(spark, folder.path).find(phrases_df, slack)
    assert_rows_equal(matches_df.collect(), expected)
