"""Document schema conventions and helpers shared by all operators.

A documents DataFrame has an integer `doc_id` and a `text` column. All operators follow these rules:

- Null text is treated as an empty string, and empty input produces empty output.
- Text is never truncated, regardless of length.
- Rows with the same id and text are duplicates of one document, and each gets its result. Rows
  with different text are separate documents, even if their ids are equal or null.
- Extra columns never affect results, regardless of name. Filters pass them through unchanged.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform, xxhash64

from martloom.llm.staging import broadcast_if_small
from martloom.operators.first_rows import keep_first
from martloom.operators.sizing import spread_if_small

DOCUMENT_KEY = ("doc_id", "text_hash")

_REPARTITION_THRESHOLD_BYTES_PER_CORE = 2 * 1024 * 1024


def text_or_empty(col_name: str = "text") -> Column:
    """Cast the column to string and replace nulls with an empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def repartition_if_small(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Repartition across all cores if the input scan is too small to use them all."""
    return spread_if_small(df, key, _REPARTITION_THRESHOLD_BYTES_PER_CORE)


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id`, `text_hash`, `text` and `extra_cols`, repartitioning small inputs."""
    return repartition_if_small(docs).select(
        *_key_expressions(), text_or_empty().alias("text"), *extra_cols
    )


def select_distinct_texts(docs: DataFrame) -> DataFrame:
    """Return deduplicated `select_texts` output, omitting `text_hash` if ids are unique.

    Omitting the hash saves a column in tables that repeat the key for every word.
    """
    if _has_unique_ids(docs):
        return select_texts(docs).drop("text_hash")
    return select_texts(docs).distinct()


def drop_duplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate by document key, keeping the row that sorts first when cast to string."""
    if _has_unique_ids(docs):
        return docs
    return keep_first(
        _pack_documents(docs), DOCUMENT_KEY, [col("doc").cast("string")]
    ).select("doc.*")


def get_key_columns(df: DataFrame) -> list[str]:
    """Return the document key columns present in `df`."""
    return [name for name in DOCUMENT_KEY if name in df.columns]


def corpus_sort_key(*tiebreakers: str) -> Column:
    """Build a sort key that orders by id (nulls last), then text hash, then `tiebreakers`."""
    return struct(col("doc_id").isNull().alias("lacks_id"), *DOCUMENT_KEY, *tiebreakers)


def join_documents(
    left: DataFrame, right: DataFrame, how: str = "inner", also: Sequence[str] = ()
) -> DataFrame:
    """Join on the document key of `right` and the columns in `also`, using null-safe equality."""
    aliases = {name: f"_other_{name}" for name in [*get_key_columns(right), *also]}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join materialized per-document `results` onto `docs`.

    The output has the original row as a `doc` struct, the document key, `text` and the result
    columns, which are null for unmatched documents.
    """
    joined = join_documents(_pack_documents(docs), broadcast_if_small(results), "left")
    return joined.withColumn("text", text_or_empty("doc.text"))


def drop_documents_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop rows whose document key appears in the materialized `keys_df`."""
    return join_documents(
        _pack_documents(docs), broadcast_if_small(keys_df), "left_anti"
    ).select("doc.*")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` uses it for every element."""
    return transform(array(value), func)[0]


def _key_expressions() -> list[Column]:
    return [col("doc_id").cast("long"), xxhash64(text_or_empty()).alias("text_hash")]


def _pack_documents(docs: DataFrame) -> DataFrame:
    return docs.select(struct("*").alias("doc"), *_key_expressions())


def _has_unique_ids(docs: DataFrame) -> bool:
    return docs.groupBy("doc_id").count().filter(col("count") > 1).count() == 0
