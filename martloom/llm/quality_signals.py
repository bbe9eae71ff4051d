"""Text quality signals, computed with DataFrame operations only and without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from martloom.feeds import quoted
from martloom.llm.documents import evaluate_once, select_texts

_WINDOW_WORDS = 5
_MIN_WORDS = 10
_MAX_REPEATED_PERCENT = 20


def compute_quality_signals(docs: DataFrame, stratum: str) -> DataFrame:
    """Compute quality signals over the full text of each row.

    Returns `doc_id`, the given column aliased as `stratum`, and:

    - `n_words`, `word_chars`: word count and total word length, splitting on ASCII whitespace.
    - `n_symbols` (any of `#*$%&|<>`), `n_capitals`, `n_digits`: character counts.
    - `n_lines`, `n_dup_lines`: non-blank lines, and how many of them duplicate an earlier line.
    - `n_repeat_words`: words covered by a 5-gram that occurs more than once in the text.
    - `base_failed`: whether there are fewer than 10 words or more than 20% of them are repeated.

    Null text is treated as empty. Rows are processed independently.
    """

    def count_matches(pattern: str) -> Column:
        return regexp_count("text", lit(pattern))

    tokenized = select_texts(
        docs, col(quoted(stratum)).cast("string").alias("stratum")
    ).withColumns(
        {
            "words": regexp_extract_all("text", lit(r"\S+"), 0),
            "lines": F.filter(split("text", "\n"), lambda line: line.rlike(r"\S")),
        }
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": count_matches(r"[#*$%&|<>]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_digits": count_matches(r"\d"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": evaluate_once(col("words"), _count_repeated_words),
    }
    signals = tokenized.select(
        "doc_id",
        "stratum",
        *(count.cast("long").alias(name) for name, count in counts.items())
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > _MAX_REPEATED_PERCENT * n_words
    return signals.withColumn("base_failed", (n_words < _MIN_WORDS) | is_repetitive)


def _count_repeated_words(words: Column) -> Column:
    def count_covered_words(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_entry = get(sorted_entries, index - 1)
            next_entry = get(sorted_entries, index + 1)
            return (entry.window == prev_entry.window) | (
                entry.window == next_entry.window
            )

        def word_positions(entry: Column) -> Column:
            return sequence(entry.start, entry.start + _WINDOW_WORDS - 1)

        return size(
            array_distinct(
                flatten(
                    transform(F.filter(sorted_entries, is_duplicate), word_positions)
                )
            )
        )

    def count_repeats(windows: Column) -> Column:
        entries = transform(
            windows,
            lambda window, start: struct(window.alias("window"), start.alias("start")),
        )
        all_distinct = size(array_distinct(windows)) == size(windows)
        return when(all_distinct, 0).otherwise(
            evaluate_once(sort_array(entries), count_covered_words)
        )

    starts = sequence(lit(1), size(words) - _WINDOW_WORDS + 1)
    windows = transform(
        starts, lambda start: concat_ws(" ", F.slice(words, start, _WINDOW_WORDS))
    )
    return when(size(words) <= _WINDOW_WORDS, 0).otherwise(
        evaluate_once(windows, count_repeats)
    )
