"""Helpers for merging matches into per-document spans and removing spans from text."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    lit,
    zip_with,
)

from martloom.llm.batches import changes
from martloom.llm.documents import join_document_results, repartition_if_small
from martloom.llm.parcels import Routing, concat_records

_SPANS_TYPE = "array<struct<start int, end int>>"


def pack_spans(
    routing: Routing,
    doc_keys: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray | int,
) -> pa.RecordBatch:
    """Pack spans into shuffle blocks partitioned by document."""
    records = np.empty(len(starts), _span_dtype(routing))
    records["doc"], records["position"], records["length"] = doc_keys, starts, lengths
    return routing.pack(records, routing.by_document(records))


def merge_spans(shuffle_blocks: DataFrame, routing: Routing) -> DataFrame:
    """Merge overlapping or adjacent spans into one row per affected document: key and sorted `spans`."""
    schema = ", ".join(
        [*(f"{name} long" for name in routing.key), f"spans {_SPANS_TYPE}"]
    )
    return routing.map_buckets(
        shuffle_blocks,
        _span_dtype(routing),
        partial(_merge_bucket_spans, routing),
        schema,
    )


def sort_by_document_position(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the records sorted by document and position, along with their global offsets.

    An offset holds the document index in its high bits and the position in its low 32 bits, so
    offsets from different documents are far apart.
    """
    keys = records["doc"]
    doc_order = np.lexsort(keys.T)
    doc_indices = np.empty(len(records), np.int64)
    doc_indices[doc_order] = np.cumsum(changes(keys[doc_order]))
    global_offsets = (doc_indices << 32) + records["position"]
    order = np.argsort(global_offsets)
    return records.take(order), global_offsets[order]


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `text` and `spans`, defaulting to an empty array of spans."""
    spans_or_empty = coalesce("spans", array().cast(_SPANS_TYPE)).alias("spans")
    return join_document_results(repartition_if_small(docs), spans).select(
        "doc_id", "text", spans_or_empty
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of the spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


def between(
    spans: Column, total: Column, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Return an array of `slice_fn(start, length)` for each range of `total` items outside the spans.

    The `start` passed to `slice_fn` is 1-based.
    """
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], total)
    return zip_with(starts, ends, lambda start, end: slice_fn(start + 1, end - start))


def _span_dtype(routing: Routing) -> np.dtype:
    return routing.record(("length", np.int32))


def _merge_bucket_spans(
    routing: Routing, bucket: Iterator[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    records, starts = sort_by_document_position(concat_records(bucket))
    running_max_end = np.maximum.accumulate(starts + records["length"])
    first_indices = np.flatnonzero(
        np.concatenate([[True], starts[1:] > running_max_end[:-1]])
    )
    ends = running_max_end[np.append(first_indices[1:], len(records)) - 1]
    spans = pa.StructArray.from_arrays(
        [starts[first_indices].astype(np.int32), ends.astype(np.int32)],
        ["start", "end"],
    )
    doc_keys = records["doc"][first_indices]
    doc_offsets = np.flatnonzero(changes(doc_keys))
    span_lists = pa.ListArray.from_arrays(
        np.append(doc_offsets, len(doc_keys)).astype(np.int32), spans
    )
    yield pa.record_batch(
        [*doc_keys[doc_offsets].T, span_lists], [*routing.key, "spans"]
    )
