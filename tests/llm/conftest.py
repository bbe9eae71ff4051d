"""Corpus fixtures shared across the operator tests."""

import pytest

from tests.llm.corpora import make_edge_case_documents, write_corpus
from tests.support.tables import read_rows


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    docs = make_edge_case_documents()
    passage = docs[-2][1].split()
    article = docs[5][1].split()
    benchmark = [
        (9, " ".join(passage[5:40])),
        (10, ", ".join(passage[30:50]).upper()),
        (10, ", ".join(passage[30:50]).upper()),
        (None, " ".join(article[:20])),
        (2, "One"),
        (3, "la la"),
        (4, None),
        (5, "?!"),
        (6, " ".join([*passage[:12], "unheard"])),
    ]
    labels = [(6, 1), (6, 0), (7, None), (None, 1), (12, 0), (99, 1)]
    return write_corpus(spark, tmp_path_factory.mktemp("odd"), docs, benchmark, labels)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small_dir", "odd_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def docs(any_dir):
    """Return the documents in `any_dir` as `(doc_id, text)` tuples."""
    return [(row["doc_id"], row["text"]) for row in read_rows(any_dir, "documents")]
