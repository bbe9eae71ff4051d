"""Test the corpus pipeline, running each stage on the previous stage's output."""

import pytest

import corpus_pipeline
from martloom.llm.staging import store
from martloom.sources.tables import read_table
from martloom.storage.folders import Folder
from martloom.storage.scratch import scratch_folder
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    SYLLABLES,
    TextGenerator,
    write_corpus,
)
from tests.support.compare import assert_rows_equal


def test_each_stage_removes_expected_documents_and_keeps_clean_ones(spark, tmp_path):
    generator = TextGenerator(14)
    clean_docs = [
        (n, generator.prose(150, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 10)
    ]
    question = generator.prose(20)
    unique_line = generator.prose(40)
    mixed_language_text = " ".join(
        generator.prose(200, lang)[:500] for lang in SYLLABLES
    )
    docs = [
        *clean_docs,
        clean_docs[4],
        (None, generator.prose(50), None),
        (100, None, "north"),
        (101, mixed_language_text, None),
        (102, clean_docs[0][1] + "!", "north"),
        (103, f"{clean_docs[0][1]}\n{unique_line}", "north"),
        (104, clean_docs[1][1].upper(), "south"),
        (105, f"{generator.prose(100)} {question}", "north"),
    ]
    data_dir = write_corpus(spark, tmp_path, docs, benchmark=[(1, question)])
    df = read_table(spark, data_dir, "documents")
    expected_ids = [doc[0] for doc in docs]
    expected_dtypes = df.dtypes

    *filters, (_, tokenize) = corpus_pipeline.PIPELINE_STAGES
    for (_, stage), removed_ids in zip(
        filters, [(100, 101), (102,), (104, 4), (105,)], strict=True
    ):
        df = store(stage(spark, df, data_dir))
        for doc_id in removed_ids:
            expected_ids.remove(doc_id)
        assert df.dtypes == expected_dtypes
        actual = [(row[0], *row[5:]) for row in df.collect()]
        assert_rows_equal(
            actual, [(doc_id, *CONFLICTING_COLUMNS) for doc_id in expected_ids]
        )

    deduped_doc = df.filter("doc_id = 103").first()
    assert (deduped_doc.text, deduped_doc.n_chars) == (unique_line, len(unique_line))
    tokens_df = tokenize(spark, df, data_dir).select("doc_id", "decoded")
    assert_rows_equal(tokens_df.collect(), df.select("doc_id", "text").collect())


@pytest.mark.usefixtures("as_if_large")
def test_dedup_keeps_one_row_per_group_with_nulls_and_duplicate_rows(spark, odd_dir):
    df = read_table(spark, odd_dir, "documents")
    deduped_df = corpus_pipeline.deduplicate_documents(spark, df, odd_dir).select(
        "doc_id"
    )
    expected_ids = [-(2**63), 1, 4, 5, 6, 10, 11, 11, 12, 2**63 - 1, None, None]
    assert_rows_equal(deduped_df.collect(), zip(expected_ids))


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_full_run_cleans_up_intermediate_outputs(spark, request, tables):
    scratch = Folder(spark, scratch_folder(spark, "test").path.rpartition("/")[0])
    data_dir = request.getfixturevalue(tables)
    initial_entry_count = len(scratch.names())
    rows = corpus_pipeline.run(spark, data_dir).collect()
    assert len(scratch.names()) == initial_entry_count + 1
    assert bool(rows) == (tables == "odd_dir")
    assert len({row.decoded for row in rows}) == len(rows)
    assert all(0 < row.n_tokens == len(row.ids) for row in rows)
