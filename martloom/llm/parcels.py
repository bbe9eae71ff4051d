"""Shuffle large numbers of small records as compressed blocks (parcels).

One Spark row per word or byte of a corpus has too much overhead. Instead, each task packs a
bucket's records into a single row, Spark shuffles those rows, and the receiving task unpacks one
bucket at a time. The bucket count scales with the corpus to keep buckets small.

At very high bucket counts, a task would have few records per bucket. It then packs one block per
range of buckets, and a second shuffle redistributes them. The final bucket assignment is the same.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from martloom.llm.batches import changes, combine_hashes
from martloom.llm.documents import select_distinct_texts, get_key_columns

SHUFFLE_BLOCK_SCHEMA = "bucket long, records long, fields array<binary>"

_LOAD_BYTES = 32 * 1024 * 1024
_MOST_DIRECT_BUCKETS = 16_384

# Sets `found` on the records it can resolve and returns a mask of those still needed for matching.
Combiner = Callable[[np.ndarray], np.ndarray]

BucketProcessor = Callable[[Iterator[np.ndarray]], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class Routing:
    """The document key columns and bucket partitioning scheme for a corpus's records."""

    key: tuple[str, ...]
    buckets: int
    buckets_per_parcel: int

    @classmethod
    def for_texts(cls, texts: DataFrame, text_bytes_per_bucket: int) -> "Routing":
        total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
        parallelism = texts.sparkSession.sparkContext.defaultParallelism
        n_buckets = max(math.ceil(total_bytes / text_bytes_per_bucket), parallelism)
        buckets_per_block = (
            1 if n_buckets <= _MOST_DIRECT_BUCKETS else math.isqrt(n_buckets)
        )
        return cls(tuple(get_key_columns(texts)), n_buckets, buckets_per_block)

    def record(self, *fields: tuple) -> np.dtype:
        """Build a record dtype with `doc` (the document key, id first), `position` and `fields`."""
        return np.dtype(
            [("doc", np.int64, (len(self.key),)), ("position", np.int32), *fields]
        )

    def keys_in(self, batch: pa.RecordBatch) -> np.ndarray:
        return np.stack([batch[name].to_numpy() for name in self.key], axis=1)

    def by_hash(self, hashes: np.ndarray) -> np.ndarray:
        """Assign buckets by the high bits, so hashes in a block are close and compress well."""
        shift = np.uint64(32)
        return (((hashes >> shift) * np.uint64(self.buckets)) >> shift).view(np.int64)

    def by_document(self, records: np.ndarray) -> np.ndarray:
        keys = records["doc"].astype(np.uint64)
        return self.by_hash(combine_hashes(keys[:, 0], keys[:, -1]))

    def pack(self, records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
        """Pack records into shuffle blocks that route each record to its bucket."""
        if self.buckets_per_parcel == 1:
            return _pack_shuffle_blocks(records, buckets)
        ranges, offsets = np.divmod(buckets, self.buckets_per_parcel)
        # Route each range's block through an intermediate bucket in that range, varying by task.
        intermediate_offsets = (
            np.bincount(ranges, offsets).astype(np.int64) % self.buckets_per_parcel
        )
        routed_records = np.empty(len(records), _with_bucket_field(records.dtype))
        routed_records[list(records.dtype.names)], routed_records["bucket"] = (
            records,
            buckets,
        )
        return _pack_shuffle_blocks(
            routed_records,
            ranges * self.buckets_per_parcel + intermediate_offsets[ranges],
        )

    def map_buckets(
        self,
        blocks: DataFrame,
        record: np.dtype,
        process_bucket: BucketProcessor,
        schema: str = SHUFFLE_BLOCK_SCHEMA,
    ) -> DataFrame:
        """Shuffle the blocks and pass each bucket to `process_bucket` in bounded-size chunks."""

        def redistribute(chunks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
            for chunk in chunks:
                yield _pack_shuffle_blocks(chunk[list(record.names)], chunk["bucket"])

        if self.buckets_per_parcel > 1:
            blocks = _map_buckets(
                blocks, _with_bucket_field(record), redistribute, SHUFFLE_BLOCK_SCHEMA
            )
        return _map_buckets(blocks, record, process_bucket, schema)


def select_ordered_texts(docs: DataFrame) -> DataFrame:
    """Return distinct documents with non-null ids, sorted by key within each partition.

    The order determines which duplicates a task resolves locally, and so where each record is
    routed. It must be deterministic so that a retried task routes every record the same way.
    """
    texts = select_distinct_texts(docs.filter(col("doc_id").isNotNull()))
    return texts.sortWithinPartitions(*get_key_columns(texts))


def loads(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Coalesce record arrays into non-empty chunks of roughly `_LOAD_BYTES` bytes."""
    buffer = bytearray()
    for array in filter(len, arrays):
        buffer += array.view(np.uint8).data
        if len(buffer) >= _LOAD_BYTES:
            yield np.frombuffer(buffer, array.dtype)
            buffer = bytearray()
    if buffer:
        yield np.frombuffer(buffer, array.dtype)


def concat_records(arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Concatenate record arrays as raw bytes, which NumPy copies much faster than records."""
    arrays = list(arrays)
    return np.concatenate([array.view(np.uint8) for array in arrays]).view(
        arrays[0].dtype
    )


def combine_bucket_records(
    bucket: Iterator[np.ndarray], combiner: Combiner
) -> Iterator[np.ndarray]:
    """Yield a bucket's records as they are resolved. The last array includes all pending records.

    Resolved records are emitted before the next chunk is added, so duplicates of a hot key don't
    accumulate in memory.
    """
    records = next(bucket)
    for chunk in bucket:
        is_pending = combiner(records)
        yield records.compress(~is_pending)
        records = concat_records([records.compress(is_pending), chunk])
    combiner(records)
    yield records


def _pack_shuffle_blocks(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack records into one compressed block per non-empty bucket."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(changes(buckets[order]))
    sizes = np.diff(starts, append=len(order))
    compress = zstandard.ZstdCompressor(level=1).compress
    fields = []
    for start, size in zip(starts, sizes):
        block = records.take(order[start : start + size])
        fields.append(
            [compress(_serialize_values(block[name])) for name in records.dtype.names]
        )
    columns = [buckets[order[starts]], sizes, pa.array(fields, pa.list_(pa.binary()))]
    return pa.record_batch(columns, ["bucket", "records", "fields"])


def _map_buckets(
    blocks: DataFrame, record: np.dtype, process_bucket: BucketProcessor, schema: str
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, bucket_blocks in groupby(
            _unpack_shuffle_blocks(batches, record), itemgetter(0)
        ):
            yield from process_bucket(loads(map(itemgetter(1), bucket_blocks)))

    # Also sort within each bucket so that a retried task produces identical blocks.
    sorted_blocks = blocks.repartition("bucket").sortWithinPartitions(
        "bucket", "records", "fields"
    )
    return sorted_blocks.mapInArrow(process_partition, schema)


def _with_bucket_field(record: np.dtype) -> np.dtype:
    return np.dtype([*record.descr, ("bucket", np.int64)])


def _serialize_values(values: np.ndarray) -> bytes:
    """Serialize values, splitting multi-byte types into byte planes to group similar bytes."""
    values = np.ascontiguousarray(values)
    planes = values.view(np.uint8).reshape(len(values), -1)
    return np.ascontiguousarray(planes if values.itemsize == 1 else planes.T).tobytes()


def _unpack_shuffle_blocks(
    batches: Iterator[pa.RecordBatch], record: np.dtype
) -> Iterator[tuple[int, np.ndarray]]:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for bucket, size, fields in zip(*batch.columns):
            raw = np.empty((size.as_py(), record.itemsize), np.uint8)
            for (dtype, offset), field in zip(record.fields.values(), fields.as_py()):
                data = np.frombuffer(decompress(field), np.uint8)
                order = "C" if dtype.base.itemsize == 1 else "F"
                raw[:, offset : offset + dtype.itemsize] = data.reshape(
                    len(raw), -1, order=order
                )
            yield bucket.as_py(), raw.reshape(-1).view(record)
