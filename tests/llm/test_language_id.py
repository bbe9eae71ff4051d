"""Test CRF forward-backward against enumeration and language ID against held-out labels."""

import zlib
from itertools import product

import numpy as np
import pytest

from martloom.llm import crf, queries
from martloom.llm.language_id import fit_language_model, identify_languages, label_words
from martloom.operators.literals import literal_table
from tests.llm.corpora import (
    SYLLABLES,
    TextGenerator,
    docs_table,
    make_edge_case_documents,
    write_corpus,
)
from tests.support.tables import read_rows


@pytest.fixture(scope="module")
def labelled():
    generator = TextGenerator(7)
    return [
        (n, generator.prose(80, lang), lang) for n, lang in enumerate([*SYLLABLES] * 20)
    ]


@pytest.fixture(scope="module")
def model(spark, labelled):
    rows = [
        *labelled,
        (None, None, "north"),
        (1, "unlabelled", None),
        (2, "123", "digits"),
    ]
    return fit_language_model(
        literal_table(spark, rows, "doc_id long, text string, lang string")
    )


@pytest.mark.parametrize("segment", [2, 128])
def test_marginals_and_gradients_match_exhaustive_enumeration(monkeypatch, segment):
    monkeypatch.setattr(crf, "_SEGMENT", segment)
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(7, 3))
    transitions = 3 * rng.normal(size=(3, 3))
    starts = np.isin(np.arange(7), [0, 5])
    true_labels = rng.integers(3, size=7)

    def count_features(labels):
        one_hot = np.eye(3)[list(labels)]
        return one_hot, one_hot[:-1][~starts[1:]].T @ one_hot[1:][~starts[1:]]

    unary, pairwise = map(
        np.array, zip(*map(count_features, product(range(3), repeat=7)))
    )
    weights = np.exp(
        (unary * scores).sum(axis=(1, 2)) + (pairwise * transitions).sum(axis=(1, 2))
    )
    expected = [
        np.average(counts, axis=0, weights=weights) for counts in (unary, pairwise)
    ]
    assert crf.compute_marginals(scores, transitions, starts) == pytest.approx(
        expected[0], abs=1e-4
    )
    gradients = crf.compute_gradients(scores, transitions, starts, true_labels)
    for gradient, observed, mean in zip(
        gradients, count_features(true_labels), expected
    ):
        assert gradient == pytest.approx(observed - mean, abs=1e-4)


def test_held_out_accuracy(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(medium_dir, "documents")
    }
    rows = queries.document_languages(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path, labelled):
    held_out = {n for n, _, _ in labelled if zlib.crc32(str(n).encode()) % 5 == 0}
    docs = [
        (n, text, "secret" if n in held_out else lang) for n, text, lang in labelled
    ]
    rows = queries.document_languages(
        spark, write_corpus(spark, tmp_path, docs)
    ).collect()
    assert sorted(row[:3] for row in rows) == [
        (n, n in held_out, lang) for n, _, lang in labelled
    ]


def test_labels_words_in_code_switched_text(spark, model):
    generator = TextGenerator(8)
    true_labels = [
        lang for lang in generator.choices([*SYLLABLES], k=60) for _ in range(5)
    ]
    text = " ".join(generator.prose(1, lang) for lang in true_labels)
    words = sorted(label_words(docs_table(spark, [(1, text)]), model).collect())
    assert (
        np.mean(
            [row.lang == lang for row, lang in zip(words, true_labels, strict=True)]
        )
        >= 0.95
    )
    assert model.transitions.diagonal().min() > 0 > model.transitions[0, 1]


def test_prediction_uses_full_text_and_ignores_non_letters(spark, model):
    generator = TextGenerator(9)
    mostly_south = f"{generator.prose(1000)} {generator.prose(60_000, 'south')}"
    texts = {
        None: "und",
        "": "und",
        "12 ?! 😀": "und",
        "PRZŚĆÓW!": "east",
        mostly_south: "south",
    }
    docs = [*enumerate(texts), (None, None), (None, None)]
    rows = identify_languages(docs_table(spark, docs), model).collect()
    assert {row.doc_id: row.lang_pred for row in rows} == {None: "und"} | dict(
        enumerate(texts.values())
    )
    assert len(rows) == 7 and all(
        (row.score == 0) == (row.lang_pred == "und") for row in rows
    )


def test_language_is_undetermined_without_training_labels(spark, odd_dir, empty_dir):
    rows = queries.document_languages(spark, odd_dir).collect()
    assert [row[2:] for row in rows] == [("und", 0)] * len(make_edge_case_documents())
    assert queries.document_languages(spark, empty_dir).collect() == []
