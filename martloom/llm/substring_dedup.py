"""Cross-document passage deduplication using prefix doubling over word windows.

A window can repeat only if both of its halves do (Karp, Miller and Rosenberg, STOC 1972), so only
the shortest windows are compared exhaustively. At each level, repeated windows are repartitioned by
document, and adjacent pairs form candidates of twice the length, identified by their two hashes.
This continues until no candidates remain or the target length is reached. If that length is not an
exact doubling, the halves overlap. Only the first level reads the text.

Hashes are stored in the `name` field: 64 bits per half, giving 128 bits for final-level windows.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    flatten,
    lit,
    regexp_extract_all,
    size,
    when,
)

from martloom.llm.batches import (
    is_above_group_minimum,
    iter_chunks,
    factorize_rows,
    combine_hashes,
    sizes_to_offsets,
    is_first_in_group,
    positions_within_segments,
)
from martloom.llm.documents import evaluate_once
from martloom.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    Routing,
    Combiner,
    concat_records,
    loads,
    select_ordered_texts,
    combine_bucket_records,
)
from martloom.llm.spans import (
    between,
    total_span_length,
    sort_by_document_position,
    merge_spans,
    pack_spans,
    with_spans,
)
from martloom.llm.staging import stored_result

_CHUNK_BYTES = 256 * 1024


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    seed_words: int = 13,
    bucket_bytes: int = 8_000_000,
) -> DataFrame:
    """Remove passages that also occur in an earlier document.

    Returns `doc_id`, the remaining `text`, the removed word `spans` and `n_removed` for each row.

    A word is removed if it is part of `min_words` consecutive words that also occur in a document
    with a smaller id. Words are split on ASCII whitespace and compared without normalization, always
    against the original input. Spans are 0-based, end-exclusive word offsets. Retained words keep
    their trailing whitespace.

    Repeats within a document, or between rows with the same id, are kept. Rows with a null id are
    excluded from matching. Null text is treated as empty, duplicate rows each get their document's
    result, other columns are ignored, and empty input returns no rows.

    Args:
        seed_words: Window length at the first level. Affects performance only.
        bucket_bytes: Bytes of text whose windows a task compares at once.
    """
    if min(min_words, seed_words) < 1:
        raise ValueError("windows must have at least one word")

    def remove_spans(words: Column) -> Column:
        gaps = between(col("spans"), size(words), partial(F.slice, words))
        return array_join(flatten(gaps), "")

    deduped_text = evaluate_once(
        regexp_extract_all("text", lit(r"\S+\s*"), 0), remove_spans
    )
    return with_spans(
        docs, _find_repeated_passages(docs, min_words, seed_words, bucket_bytes)
    ).select(
        "doc_id",
        when(size("spans") == 0, col("text")).otherwise(deduped_text).alias("text"),
        "spans",
        total_span_length(col("spans")).alias("n_removed"),
    )


@stored_result
def _find_repeated_passages(
    docs: DataFrame, min_words: int, seed_words: int, bucket_bytes: int
) -> DataFrame:
    texts = select_ordered_texts(docs)
    routing = Routing.for_texts(texts, bucket_bytes)
    lengths = _doubling_lengths(min(seed_words, min_words), min_words)

    def emit_duplicate_spans(bucket: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for records in combine_bucket_records(bucket, _mark_later_occurrences):
            duplicates = records.compress(records["found"])
            yield pack_spans(
                routing, duplicates["doc"], duplicates["position"], min_words
            )

    record = _window_dtype(routing, halves=2)
    windows = _find_candidate_windows(
        texts, routing, lengths, record, _mark_later_occurrences
    )
    return merge_spans(
        routing.map_buckets(windows, record, emit_duplicate_spans), routing
    )


@stored_result
def _find_repeated_windows(
    texts: DataFrame, routing: Routing, lengths: Sequence[int]
) -> DataFrame:
    """Return repeated windows of length `lengths[-1]` as shuffle blocks partitioned by document."""

    def emit_repeated_windows(bucket: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for records in combine_bucket_records(bucket, _mark_duplicates):
            repeated = records.compress(records["found"])
            yield routing.pack(repeated, routing.by_document(repeated))

    record = _window_dtype(routing, halves=1)
    windows = _find_candidate_windows(texts, routing, lengths, record, _mark_duplicates)
    return routing.map_buckets(windows, record, emit_repeated_windows)


def _find_candidate_windows(
    texts: DataFrame,
    routing: Routing,
    lengths: Sequence[int],
    record: np.dtype,
    combiner: Combiner,
) -> DataFrame:
    """Return candidate windows of length `lengths[-1]` as shuffle blocks partitioned by hash."""

    def partition_records(records: np.ndarray) -> pa.RecordBatch:
        # Partition duplicates resolved map-side by document, so a hot key's bucket receives only
        # one copy per batch.
        hash_buckets = routing.by_hash(records["name"][:, 0])
        buckets = np.where(
            combiner(records), hash_buckets, routing.by_document(records)
        )
        return routing.pack(records, buckets)

    def emit_seed_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        extract_fn = partial(_extract_windows, routing, record, lengths[0])
        return map(
            partition_records,
            loads(map(extract_fn, iter_chunks(batches, "text", _CHUNK_BYTES))),
        )

    def emit_extended_windows(bucket: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if len(
            extended := _extend_windows(
                concat_records(bucket), lengths[-1] - lengths[-2], record
            )
        ):
            yield partition_records(extended)

    if len(lengths) == 1:
        return texts.mapInArrow(emit_seed_windows, SHUFFLE_BLOCK_SCHEMA)
    halves = _find_repeated_windows(texts, routing, lengths[:-1])
    if halves.isEmpty():
        return halves
    return routing.map_buckets(
        halves, _window_dtype(routing, halves=1), emit_extended_windows
    )


def _doubling_lengths(first: int, last: int) -> list[int]:
    return (
        [first]
        if first == last
        else [first, *_doubling_lengths(min(2 * first, last), last)]
    )


def _window_dtype(routing: Routing, halves: int) -> np.dtype:
    return routing.record(("name", np.uint64, (halves,)), ("found", np.bool_))


def _build_window_records(
    record: np.dtype,
    docs: np.ndarray,
    positions: np.ndarray,
    left_hashes: np.ndarray,
    right_hashes: np.ndarray,
) -> np.ndarray:
    """Build records keyed by the halves' combined hash, plus the left hash for 128-bit keys."""
    records = np.zeros(len(positions), record)
    records["doc"], records["position"] = docs, positions
    records["name"][:, -1] = left_hashes
    records["name"][:, 0] = combine_hashes(left_hashes, right_hashes)
    return records


def _extract_windows(
    routing: Routing, record: np.dtype, length: int, chunk: pa.RecordBatch
) -> np.ndarray:
    word_hashes = [
        np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
        for text in chunk["text"].cast(pa.binary()).to_pylist()
    ]
    word_counts = np.fromiter(map(len, word_hashes), np.int64)
    window_counts = np.maximum(word_counts - length + 1, 0)
    positions = positions_within_segments(window_counts)
    starts = np.repeat(sizes_to_offsets(word_counts)[:-1], window_counts) + positions

    hashes, width = np.concatenate(word_hashes), 1
    while 2 * width < length:
        hashes = combine_hashes(hashes[:-width], hashes[width:])
        width = 2 * width
    doc_keys = np.repeat(routing.keys_in(chunk), window_counts, axis=0)
    return _build_window_records(
        record, doc_keys, positions, hashes[starts], hashes[starts + length - width]
    )


def _extend_windows(halves: np.ndarray, step: int, record: np.dtype) -> np.ndarray:
    """Build a longer window from each pair of repeated halves that start `step` words apart."""
    halves, offsets = sort_by_document_position(halves)
    right_indices = np.minimum(
        np.searchsorted(offsets, offsets + step), len(offsets) - 1
    )
    has_right_half = offsets[right_indices] == offsets + step
    left = halves.compress(has_right_half)
    right_hashes = halves["name"][right_indices[has_right_half], 0]
    return _build_window_records(
        record, left["doc"], left["position"], left["name"][:, 0], right_hashes
    )


def _mark_duplicates(records: np.ndarray) -> np.ndarray:
    groups = factorize_rows(records["name"])
    records["found"] |= np.bincount(groups)[groups] > 1
    return is_first_in_group(groups)


def _mark_later_occurrences(records: np.ndarray) -> np.ndarray:
    records["found"] |= is_above_group_minimum(
        records["doc"][:, 0], factorize_rows(records["name"])
    )
    return ~records["found"]
