"""Cross-document byte substring deduplication using a depth-limited suffix sort.

Suffixes are sorted by most-significant-digit radix passes over their first `min_bytes` bytes only.
Groups that are still equal at that depth are exactly the repeated windows. Comparisons use raw
bytes rather than hashes.

Shuffling every suffix would replicate the corpus `min_bytes` times. Instead, each window is bucketed
by its anchor, or minimizer: its short substring with the lowest hash (Roberts et al., 2004). Equal
windows have the same anchor at the same offset. Adjacent windows usually share an anchor and are
shuffled together as one text snippet. To avoid skew, windows with a hot anchor are shuffled
individually and bucketed by their full content.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, length

from martloom.llm.batches import (
    is_above_group_minimum,
    changes,
    iter_chunks,
    flatten_bytes,
    factorize_rows,
    combine_hashes,
    is_first_in_group,
    positions_within_segments,
)
from martloom.llm.documents import evaluate_once
from martloom.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    Routing,
    loads,
    select_ordered_texts,
    combine_bucket_records,
)
from martloom.llm.spans import (
    between,
    total_span_length,
    merge_spans,
    pack_spans,
    with_spans,
)
from martloom.llm.staging import stored_result
from martloom.operators.sampling import uniform_hash

_MAX_WINDOW_BYTES = 256
_CHUNK_BYTES = 1024 * 1024
# Text is scanned in strips that fit in the CPU cache. An offset within a strip needs 17 bits.
_STRIP_BYTES = 1 << 16
_PLACE_MASK = np.uint64((1 << 17) - 1)

_MAX_HOT_ANCHORS = 1 << 22
_HOT_ANCHOR_MIN_COUNT = 64


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 50, bucket_bytes: int = 4_000_000
) -> DataFrame:
    """Remove byte substrings that also occur in an earlier document.

    Returns `doc_id`, the `kept` bytes, the removed byte `spans` and `n_removed` for each row.

    A byte of the UTF-8 text is removed if it is part of `min_bytes` consecutive bytes that also occur
    in a document with a smaller id. Matching always uses the original input. Spans are maximal,
    0-based and end-exclusive. `kept` is binary because a span may end inside a multi-byte character.

    Repeats within a document, or between rows with the same id, are kept. Rows with a null id are
    excluded from matching. Null text is treated as empty, duplicate rows each get their document's
    result, other columns are ignored, and empty input returns no rows.

    Args:
        bucket_bytes: Number of suffixes a task sorts at once.
    """
    if not 1 <= min_bytes <= _MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be from 1 to {_MAX_WINDOW_BYTES}")

    def remove_spans(data: Column) -> Column:
        gaps = between(col("spans"), length(data), data.substr)
        return array_join(gaps.cast("array<string>"), "").cast("binary")

    return with_spans(docs, _find_repeated_spans(docs, min_bytes, bucket_bytes)).select(
        "doc_id",
        evaluate_once(col("text").cast("binary"), remove_spans).alias("kept"),
        "spans",
        total_span_length(col("spans")).alias("n_removed"),
    )


def find_duplicate_suffixes(
    windows: np.ndarray, groups: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Return indices of rows that duplicate a row in the same group with a smaller document id.

    `windows` is a byte matrix. Each pass sorts by the current group and the next few bytes. Groups
    confined to a single document are pruned, so most suffixes need only one or two passes.
    """
    rows, depth = np.arange(len(windows)), 0
    while True:
        is_later_doc = is_above_group_minimum(doc_ids[rows], groups)
        if depth == windows.shape[1] or not is_later_doc.any():
            return rows[is_later_doc]
        is_multi_doc = np.bincount(groups, is_later_doc)[groups] > 0
        rows = rows[is_multi_doc]
        keys = groups[is_multi_doc].astype(np.uint64)

        digit_bytes = min(
            (64 - int(keys.max()).bit_length()) // 8, windows.shape[1] - depth
        )
        for column in windows[rows, depth : depth + digit_bytes].T:
            keys = keys << np.uint64(8) | column
        order = np.argsort(keys)
        rows = rows[order]
        groups = np.cumsum(changes(keys[order]))
        depth = depth + digit_bytes


@dataclass(frozen=True)
class _SnippetLayout:
    """Record layout of the snippets that hold windows of `depth` bytes.

    The anchor always starts at column `reach` of a snippet's `bytes`. The snippet's `count` windows
    start at consecutive columns from `first`, and `position` is the document offset of the first
    window. Unused bytes are 0.
    """

    routing: Routing
    depth: int

    @property
    def anchor_bytes(self) -> int:
        return min(max(self.depth // 3, 1), 16)

    @property
    def reach(self) -> int:
        return self.depth - self.anchor_bytes

    @property
    def record(self) -> np.dtype:
        bytes_field = ("bytes", np.uint8, (self.reach + self.depth,))
        return self.routing.record(
            ("first", np.uint8), ("count", np.uint8), ("found", np.bool_), bytes_field
        )

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Split the texts into snippets that together contain each window exactly once."""
        for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
            data, offsets = flatten_bytes(chunk["text"])
            keys = self.routing.keys_in(chunk)
            padded = np.pad(data, (self.reach, self.depth + 16))
            for start in range(0, len(data), _STRIP_BYTES):
                yield self._cut_strip(padded, offsets, keys, start)

    def anchors(self, records: np.ndarray) -> np.ndarray:
        return records["bytes"][:, self.reach : self.depth]

    def singly(self, records: np.ndarray) -> np.ndarray:
        """Explode the records into one snippet per window."""
        counts = records["count"].astype(np.int64)
        exploded = records.repeat(counts)
        offsets = positions_within_segments(counts).astype(np.uint8)
        exploded["position"] += offsets
        exploded["first"] += offsets
        exploded["count"] = 1
        exploded["bytes"] *= self._in_use(exploded)
        return exploded

    def find_later_copies(self, records: np.ndarray) -> np.ndarray:
        """Mark exact duplicates of an earlier document's snippets, so they skip the suffix sort.

        Returns a mask of the snippets that remain unresolved.
        """
        content = np.column_stack(
            [records[name] for name in ("first", "count", "found", "bytes")]
        )
        records["found"] |= is_above_group_minimum(
            records["doc"][:, 0], factorize_rows(content)
        )
        return ~records["found"]

    def _cut_strip(
        self, padded: np.ndarray, offsets: np.ndarray, keys: np.ndarray, start: int
    ) -> np.ndarray:
        size = min(_STRIP_BYTES, offsets[-1] - start)
        anchors = start + self._anchor_places(padded[self.reach + start :], size)
        is_run_start = changes(anchors)
        boundaries = np.concatenate([offsets, offsets - self.depth + 1]) - start
        is_run_start[boundaries[(boundaries >= 0) & (boundaries < size)]] = True
        run_starts = np.flatnonzero(is_run_start)
        counts = np.diff(run_starts, append=size)

        doc_indices = np.searchsorted(offsets, start + run_starts, side="right") - 1
        in_bounds = start + run_starts + self.depth <= offsets[doc_indices + 1]
        doc_indices = doc_indices[in_bounds]
        positions = start + run_starts[in_bounds]
        anchors = anchors[run_starts[in_bounds]]
        records = np.zeros(len(positions), self.record)
        records["doc"], records["position"] = (
            keys[doc_indices],
            positions - offsets[doc_indices],
        )
        records["first"], records["count"] = (
            self.reach - (anchors - positions),
            counts[in_bounds],
        )
        snippet_bytes = sliding_window_view(padded, self.reach + self.depth)[anchors]
        records["bytes"] = snippet_bytes * self._in_use(records)
        return records

    def _anchor_places(self, data: np.ndarray, size: int) -> np.ndarray:
        """Return the anchor offset for each of the first `size` windows, taking the leftmost on ties."""
        n_positions = size + self.reach
        words = np.ndarray(n_positions + 8, "<u8", data, strides=(1,))
        words = words << np.uint64(8 * max(8 - self.anchor_bytes, 0))
        tail_offset = max(self.anchor_bytes - 8, 0)
        min_hashes = combine_hashes(
            words[:n_positions], words[tail_offset : tail_offset + n_positions]
        )
        min_hashes &= ~_PLACE_MASK
        min_hashes |= np.arange(n_positions, dtype=np.uint64)
        width = 1
        while step := min(width, self.reach + 1 - width):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        return (min_hashes & _PLACE_MASK).view(np.int64)

    def _in_use(self, records: np.ndarray) -> np.ndarray:
        columns = np.arange(self.reach + self.depth, dtype=np.uint16)
        lengths = records["count"].astype(np.uint16) + (self.depth - 1)
        # Columns before `first` underflow to large unsigned values and fail the comparison.
        return columns - records["first"].astype(np.uint16)[:, None] < lengths[:, None]


@stored_result
def _find_repeated_spans(
    docs: DataFrame, min_bytes: int, bucket_bytes: int
) -> DataFrame:
    texts = select_ordered_texts(docs)
    layout = _SnippetLayout(Routing.for_texts(texts, bucket_bytes), min_bytes)
    hot_anchors = _find_hot_anchors(texts, layout, bucket_bytes)
    shuffle_blocks = texts.mapInArrow(
        partial(_partition_snippets, layout, hot_anchors), SHUFFLE_BLOCK_SCHEMA
    )
    duplicate_spans = layout.routing.map_buckets(
        shuffle_blocks, layout.record, partial(_find_bucket_duplicates, layout)
    )
    return merge_spans(duplicate_spans, layout.routing)


def _find_hot_anchors(
    texts: DataFrame, layout: _SnippetLayout, bucket_bytes: int
) -> np.ndarray:
    """Return the sorted hashes of anchors whose distinct snippets would fill much of a bucket.

    Counts are estimated from a sample of documents, and the threshold scales up to keep the result
    small enough to collect. Hot anchors affect only partitioning, never the deduplication result.
    """

    def emit_anchor_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in loads(layout.cut(batches)):
            is_first_occurrence = is_first_in_group(factorize_rows(records["bytes"]))
            hashes = _hash_rows(layout.anchors(records)[is_first_occurrence])
            yield pa.record_batch({"anchor": hashes.view(np.int64)})

    snippets_per_bucket = 2 * bucket_bytes / (layout.reach + 2)
    hot_threshold = snippets_per_bucket * max(
        0.25, layout.routing.buckets / _MAX_HOT_ANCHORS
    )
    sample_fraction = min(_HOT_ANCHOR_MIN_COUNT / hot_threshold, 1.0)
    hot_anchors = (
        texts.filter(uniform_hash(0, "anchors", "doc_id") < sample_fraction)
        .mapInArrow(emit_anchor_hashes, "anchor long")
        .groupBy("anchor")
        .count()
        .filter(col("count") > hot_threshold * sample_fraction)
    )
    return np.sort(
        hot_anchors.select("anchor").toArrow()["anchor"].to_numpy().view(np.uint64)
    )


def _partition_snippets(
    layout: _SnippetLayout, crowded: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    routing = layout.routing

    def is_hot_anchor(hashes: np.ndarray) -> np.ndarray:
        return np.searchsorted(crowded, hashes, "right") > np.searchsorted(
            crowded, hashes
        )

    def iter_snippets() -> Iterator[np.ndarray]:
        for records in layout.cut(batches):
            is_hot = is_hot_anchor(_hash_rows(layout.anchors(records)))
            yield records.compress(~is_hot)
            yield layout.singly(records.compress(is_hot))

    def partition_records(records: np.ndarray) -> pa.RecordBatch:
        hashes = _hash_rows(layout.anchors(records))
        is_hot = is_hot_anchor(hashes)
        hashes[is_hot] = _hash_rows(records["bytes"][is_hot])
        is_unresolved = layout.find_later_copies(records)
        # Known duplicates no longer need their text and are partitioned by document to avoid skew.
        records["bytes"][~is_unresolved] = 0
        buckets = np.where(
            is_unresolved, routing.by_hash(hashes), routing.by_document(records)
        )
        return routing.pack(records, buckets)

    return map(partition_records, loads(iter_snippets()))


def _find_bucket_duplicates(
    layout: _SnippetLayout, bucket: Iterator[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    for records in filter(
        len, combine_bucket_records(bucket, layout.find_later_copies)
    ):
        duplicate_rows = np.flatnonzero(records["found"])
        snippet_matches = (
            duplicate_rows,
            records["position"][duplicate_rows],
            records["count"][duplicate_rows].astype(np.int32),
        )
        rows, starts, window_counts = map(
            np.concatenate,
            zip(snippet_matches, *_find_duplicate_windows(layout, records)),
        )
        yield pack_spans(
            layout.routing,
            records["doc"][rows],
            starts,
            window_counts + layout.depth - 1,
        )


def _find_duplicate_windows(
    layout: _SnippetLayout, records: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Find duplicate windows by sorting the suffixes at each column, initially grouped by anchor."""
    groups = factorize_rows(layout.anchors(records))
    doc_ids = np.ascontiguousarray(records["doc"][:, 0])
    is_multi_doc = (
        np.bincount(groups, is_above_group_minimum(doc_ids, groups))[groups] > 0
    )
    candidates = np.flatnonzero(is_multi_doc & ~records["found"])
    first_columns = records["first"][candidates].astype(np.int32)
    counts = records["count"][candidates]
    for column in range(layout.reach + 1):
        rows = candidates[(first_columns <= column) & (column < first_columns + counts)]
        windows = records["bytes"][rows, column : column + layout.depth]
        duplicate_rows = rows[
            find_duplicate_suffixes(windows, groups[rows], doc_ids[rows])
        ]
        starts = (
            records["position"][duplicate_rows]
            + column
            - records["first"][duplicate_rows]
        )
        yield duplicate_rows, starts, np.ones(len(duplicate_rows), np.int32)


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    padded = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), np.uint8)
    padded[:, : rows.shape[1]] = rows
    hashes = np.ones(len(rows), np.uint64)
    for column in padded.view(np.uint64).T:
        hashes = combine_hashes(hashes, column)
    return hashes
