"""SimHash near-duplicate detection, using the pigeonhole blocking of Manku et al. (WWW 2007).

If two fingerprints differ in at most d bits and are split into b blocks, at least b - d blocks match.
Fingerprints are therefore bucketed on each combination of b - d blocks, and the Hamming distance is
verified within each bucket, with no false negatives. Fingerprints are deduplicated first, large
buckets are split into tiles spread across tasks, and each tile emits only a spanning forest of its
edges.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from martloom.llm.batches import releasing_memory
from martloom.llm.documents import (
    DOCUMENT_KEY,
    corpus_sort_key,
    drop_documents_by_key,
    select_texts,
    drop_duplicate_documents,
)
from martloom.llm.staging import join_stored, store, stored_result
from martloom.llm.union_find import union_find

_FINGERPRINT_BITS = 64
_SEED = 42
_TARGET_BUCKET_SIZE = 256
_HASHES_PER_BATCH = 1 << 15


@stored_result
def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 1024,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns `doc_id`, `text_hash`, `fingerprint`, `component_id` and `is_first` for each row.

    Edges connect fingerprints within Hamming distance `max_distance`. A component's id is its
    smallest `doc_id` (null only if all are null), and one of its documents is flagged `is_first`.
    Null or blank texts have fingerprint 0 and are matched normally. Duplicate rows each get their
    document's result, other columns are ignored, and empty input returns no rows.
    """
    rows = store(compute_fingerprints(docs, shingle_words))
    distinct = store(rows.select("fingerprint").distinct())
    roots = union_find(close_links(distinct, max_distance, tile_size))

    rows = join_stored(
        rows, roots.toDF("fingerprint", "root"), ["fingerprint"], DOCUMENT_KEY, "left"
    )
    rows = store(rows.withColumn("root", coalesce("root", "fingerprint")))
    groups = rows.groupBy("root").agg(
        F.min(corpus_sort_key()).alias("first"), count("*").alias("n")
    )
    first_key = coalesce("first", corpus_sort_key())
    return join_stored(
        rows, store(groups.filter(col("n") > 1)), ["root"], DOCUMENT_KEY, "left"
    ).select(
        *DOCUMENT_KEY,
        "fingerprint",
        first_key["doc_id"].alias("component_id"),
        (corpus_sort_key() == first_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the full row with the smallest id in each group from `near_duplicate_groups`."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    return drop_documents_by_key(
        drop_duplicate_documents(docs),
        store(groups.filter(~col("is_first")).select(*DOCUMENT_KEY)),
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return `doc_id`, `text_hash` and the 64-bit SimHash `fingerprint` (a long) for each row.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in more than half of the shingles' XXH64 hashes. A text with too few words forms one shingle.
    """
    fingerprint_fn = partial(_fingerprint_batches, shingle_words)
    return select_texts(docs).mapInArrow(
        fingerprint_fn, "doc_id long, text_hash long, fingerprint long"
    )


@stored_result
def close_links(distinct: DataFrame, max_distance: int, tile_size: int) -> DataFrame:
    """Return edges between distinct `fingerprint` values that span each near-duplicate component.

    Edges are materialized before any shuffle because a retried task may produce a different
    spanning forest.
    """
    masks = build_block_masks(max_distance, distinct.count())
    buckets = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    entries = distinct.select("fingerprint", explode(array(*buckets)).alias("bucket"))
    slice_counts = entries.groupBy("bucket").agg(
        ceil(count("*") / tile_size).alias("slices")
    )
    large_buckets = store(slice_counts.filter(col("slices") > 1))

    # Each pair of slices in a bucket, including a slice paired with itself, forms one tile.
    n_slices = coalesce("slices", lit(1))
    tile_assignments = join_stored(
        entries, large_buckets, ["bucket"], ["fingerprint"], "left"
    ).select(
        "fingerprint",
        "bucket",
        pmod(xxhash64("fingerprint"), n_slices).alias("own"),
        explode(sequence(lit(0), n_slices - 1)).alias("other"),
    )
    tiles = (
        tile_assignments.groupBy(
            "bucket", least("own", "other"), greatest("own", "other")
        )
        .agg(collect_list("fingerprint").alias("members"))
        .filter(size("members") > 1)
    )
    find_edges = partial(_find_spanning_edges, max_distance)
    return tiles.select("members").mapInArrow(find_edges, "one long, other long")


def build_block_masks(max_distance: int, n_fingerprints: int) -> list[int]:
    """Build signed bit masks so that fingerprints within `max_distance` match under at least one.

    Larger inputs use more blocks to keep buckets small. This does not change the matches found.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {_FINGERPRINT_BITS - 1}")
    needed_bits = math.log2(max(n_fingerprints / _TARGET_BUCKET_SIZE, 1))
    n_blocks = math.floor(max_distance / (1 - needed_bits / _FINGERPRINT_BITS)) + 1
    blocks = [
        (1 << _FINGERPRINT_BITS * (n + 1) // n_blocks)
        - (1 << _FINGERPRINT_BITS * n // n_blocks)
        for n in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, n_blocks - max_distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


@releasing_memory
def _fingerprint_batches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        encoded = batch["text"].cast(pa.large_binary())
        fingerprints = [
            _compute_fingerprint(text.as_py(), shingle_words) for text in encoded
        ]
        yield batch.select(DOCUMENT_KEY).append_column(
            "fingerprint", pa.array(fingerprints, pa.int64())
        )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[n:] for n in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _find_spanning_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges by comparing members at increasing offsets, vectorized across tiles."""
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        members = batch["members"].flatten().to_numpy().view(np.uint64)
        fingerprints, nodes = np.unique(members, return_inverse=True)
        parents = np.arange(len(fingerprints))
        tile_ends = np.repeat(np.cumsum(sizes), sizes)
        active = np.arange(len(members))
        for offset in range(1, sizes.max(initial=0)):
            active = active[active + offset < tile_ends[active]]
            distances = np.bitwise_count(members[active] ^ members[active + offset])
            matches = active[distances <= max_distance]
            _union(parents, nodes[matches], nodes[matches + offset])
        non_roots = np.flatnonzero(parents != np.arange(len(fingerprints)))
        signed = fingerprints.view(np.int64)
        yield pa.record_batch(
            {"one": signed[non_roots], "other": signed[_find_roots(parents, non_roots)]}
        )


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while ((grandparents := parents[parents[nodes]]) != parents[nodes]).any():
        parents[nodes] = grandparents
    return grandparents


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
