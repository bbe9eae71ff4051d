"""A positional inverted index with phrase and proximity search, using only DataFrame operations.

The index is partitioned by document. Each Parquet file is one segment, with postings clustered by
term. Indexing therefore shuffles texts but never postings, and even the most frequent term's
posting list is distributed across all files.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    count,
    explode,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    translate,
    when,
)

from martloom.llm.documents import (
    select_distinct_texts,
    join_documents,
    get_key_columns,
)
from martloom.llm.staging import (
    broadcast_if_small,
    is_broadcastable,
    join_stored,
    store,
    stored_result,
)
from martloom.operators.sizing import estimated_bytes, shuffle_partitions
from martloom.storage.folders import Folder
from martloom.storage.scratch import write_and_read

_TERM_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"

# During the sort, postings use about ten times as much memory as their source text.
_SEGMENTS_PER_PARTITION = 4
_MIN_SEGMENT_BYTES = 256 * 1024


def extract_terms(text: Column) -> Column:
    """Tokenize into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    lowered = when(length(text) == octet_length(text), lower(text)).otherwise(
        translated
    )
    return regexp_extract_all(lowered, lit(_TERM_PATTERN), 0)


@dataclass(frozen=True)
class PositionalIndex:
    """Stored postings: one row per token, with document key, zero-based `position` and `term`."""

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> "PositionalIndex":
        """Index every token of every document, writing to the new folder `path` or scratch space.

        Duplicate rows are indexed once. Null text and text without terms produce no postings.
        """
        max_segments = _SEGMENTS_PER_PARTITION * shuffle_partitions(docs.sparkSession)
        n_segments = min(estimated_bytes(docs) // _MIN_SEGMENT_BYTES + 1, max_segments)
        texts = select_distinct_texts(docs)
        texts = texts.repartition(n_segments, *get_key_columns(texts))
        tokens = posexplode(extract_terms(col("text"))).alias("position", "term")
        # A single small integer key uses Spark's stable radix sort, much faster than a string sort.
        sort_key = F.hash("term").bitwiseAND(0xFFFFFF)
        postings = texts.select(*get_key_columns(texts), tokens).sortWithinPartitions(
            sort_key
        )
        if path is None:
            return cls(store(postings))
        return cls(write_and_read(postings, Folder(docs.sparkSession, path)))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        """Load an existing index from `path`."""
        return cls(spark.read.parquet(path))

    def lengths(self) -> DataFrame:
        """Return the key and `n_words` of each document with at least one term."""
        return self.postings.groupBy(*get_key_columns(self.postings)).agg(
            count("*").alias("n_words")
        )

    def find(self, phrases: DataFrame, slack: int = 0) -> DataFrame:
        """Find all occurrences of `phrases` (a unique `phrase_id` and an array of `terms`).

        Returns `phrase_id`, the document key, and the position of the first term as `start`. Each
        subsequent term may be up to `slack` positions before or after its expected position. A
        phrase without terms never matches.
        """
        return _find_phrase_occurrences(self.postings, phrases, slack)


@stored_result
def _find_phrase_occurrences(
    postings: DataFrame, phrases: DataFrame, slack: int
) -> DataFrame:
    key_cols = get_key_columns(postings)
    query_terms = store(
        _explode_offsets(_rank_terms_by_frequency(postings, phrases), slack)
    )

    # Intersect the two rarest terms' posting lists on the implied phrase start (position - offset).
    hits = join_stored(
        postings,
        query_terms.filter(col("rank") <= 2),
        ["term"],
        [*key_cols, "position"],
    )
    hits = hits.withColumn("start", col("position") - col("offset"))
    candidates = store(_filter_by_match_count(hits, least("length", lit(2))))

    # Check the remaining posting lists only for the candidate documents.
    candidate_docs = broadcast_if_small(store(candidates.select(*key_cols).distinct()))
    expected_terms = join_stored(
        candidates, query_terms, ["phrase_id"], [*key_cols, "start"]
    )
    matched_terms = join_documents(
        expected_terms.withColumn("position", col("start") + col("offset")),
        join_documents(postings, candidate_docs, "left_semi"),
        "left_semi",
        also=["position", "term"],
    )
    return _filter_by_match_count(matched_terms, col("length"))


def _rank_terms_by_frequency(postings: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return each phrase `term` with its index (`place`) and frequency `rank`, rarest first."""
    terms = phrases.select(
        "phrase_id",
        size("terms").alias("length"),
        posexplode("terms").alias("place", "term"),
    )
    vocabulary = store(terms.select("term").distinct())
    if is_broadcastable(vocabulary):
        counts = postings.join(broadcast(vocabulary), "term").groupBy("term").count()
    else:
        counts = postings.groupBy("term").count().join(vocabulary, "term")
    terms_with_counts = join_stored(
        terms, store(counts), ["term"], ["phrase_id", "place"], "left"
    )
    frequency_window = Window.partitionBy("phrase_id").orderBy(
        asc_nulls_first("count"), "place"
    )
    return terms_with_counts.withColumn(
        "rank", row_number().over(frequency_window)
    ).drop("count")


def _explode_offsets(terms: DataFrame, slack: int) -> DataFrame:
    """Explode each term into one row per allowed `offset` from the start of its phrase."""
    term_slack = when(col("place") == 0, 0).otherwise(slack)
    offsets = sequence(col("place") - term_slack, col("place") + term_slack)
    return terms.withColumn("offset", explode(offsets))


def _filter_by_match_count(hits: DataFrame, required_count: Column) -> DataFrame:
    """Return the phrase occurrences with hits for exactly `required_count` of their terms."""
    occurrence_key = ["phrase_id", *get_key_columns(hits), "start"]
    # Repartition once so that deduplication and counting share a single shuffle.
    distinct_hits = (
        hits.select(*occurrence_key, "length", "place")
        .repartition(*occurrence_key)
        .distinct()
    )
    match_counts = distinct_hits.groupBy(*occurrence_key, "length").count()
    return match_counts.filter(col("count") == required_count).select(*occurrence_key)
