"""Detect and remove benchmark-contaminated documents using n-gram phrase search."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from martloom.llm.documents import (
    join_document_results,
    evaluate_once,
    drop_documents_by_key,
    join_documents,
    get_key_columns,
    text_or_empty,
)
from martloom.llm.positional_index import PositionalIndex, extract_terms
from martloom.llm.staging import join_stored, store, stored_result


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    index: PositionalIndex | None = None,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, sorted `item_ids` and a `contaminated` flag per row.

    A word counts as a hit if it is covered by an n-gram of `window_words` words from a `benchmark`
    item (`item_id`, `text`). Shorter items are matched in full. A document is contaminated if it
    has any hits and they make up at least `min_percent` of its words. Pass a prebuilt `index` of
    the documents to reuse it across benchmarks.

    Null text has no words. Items with a null id produce hits but are omitted from `item_ids`, and
    duplicate items count once. Duplicate rows each get their document's result, a null `doc_id` is
    treated like any other, extra columns are ignored, and an empty benchmark produces no hits.
    """
    return join_document_results(
        docs, _find_overlaps(docs, benchmark, window_words, index)
    ).select(
        "doc_id",
        coalesce("n_words", lit(0)).alias("n_words"),
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce(_is_contaminated(min_percent), lit(False)).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the documents that `measure_contamination` flags, preserving all columns."""
    overlaps = _find_overlaps(docs, benchmark, window_words, None)
    return drop_documents_by_key(
        docs,
        store(
            overlaps.filter(_is_contaminated(min_percent)).select(
                *get_key_columns(overlaps)
            )
        ),
    )


def _is_contaminated(min_percent: int) -> Column:
    return 100 * col("n_hit") >= min_percent * col("n_words")


@stored_result
def _find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    index: PositionalIndex | None,
) -> DataFrame:
    """Return `n_words`, `n_hit` and `item_ids` for each document with at least one word.

    `n_hit` and `item_ids` are null for documents with no matches.
    """
    index = index or PositionalIndex.build(docs)
    key_cols = get_key_columns(index.postings)
    ngrams = store(_build_benchmark_ngrams(benchmark, window_words))
    ngram_items = ngrams.select("phrase_id", "item_id", size("terms").alias("length"))
    matches = join_stored(
        index.find(ngrams), ngram_items, ["phrase_id"], [*key_cols, "start"]
    )

    spans = collect_set(struct("start", "length"))
    positions = transform(
        spans, lambda span: sequence(span.start, span.start + span.length - 1)
    )
    hits = matches.groupBy(*key_cols).agg(
        size(array_distinct(flatten(positions))).cast("long").alias("n_hit"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    return join_documents(index.lengths(), hits, "left")


def _build_benchmark_ngrams(benchmark: DataFrame, window_words: int) -> DataFrame:
    def build_ngrams(terms: Column) -> Column:
        starts = sequence(lit(1), greatest(size(terms) - window_words + 1, lit(1)))
        return transform(starts, lambda start: F.slice(terms, start, window_words))

    ngrams = explode(evaluate_once(extract_terms(text_or_empty()), build_ngrams))
    return (
        benchmark.select("item_id", ngrams.alias("terms"))
        .filter(size("terms") > 0)
        .distinct()
        .withColumn("phrase_id", monotonically_increasing_id())
    )
