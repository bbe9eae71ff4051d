"""Array helpers for the work that tasks do on Arrow batches."""

import gc
from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def releasing_memory(work: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Make a task hand its freed memory back to the system when it has given its last batch.

    Its Python worker stays alive, and would otherwise hold it while the JVM runs the next stages.
    """

    @wraps(work)
    def run(*args) -> Iterator:
        yield from work(*args)
        gc.collect()
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return run


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about `target_bytes` in the named column."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch[column]).to_numpy()
        firsts = np.flatnonzero(changes(sizes_to_offsets(sizes)[:-1] // target_bytes))
        for first, end in zip(firsts, [*firsts[1:], len(batch)]):
            yield batch.slice(first, end - first)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings end to end, and the offsets at which each starts and ends."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of `flat_bytes`, as binary values."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive pieces starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_segments(sizes: np.ndarray) -> np.ndarray:
    """For each item of consecutive pieces, its place in its own piece, from 0."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def changes(values: np.ndarray) -> np.ndarray:
    """Which values, or rows of a matrix, differ from the one before. The first always does."""
    differs = np.ones(len(values), bool)
    differs[1:] = (values[1:] != values[:-1]).any(axis=tuple(range(1, values.ndim)))
    return differs


def factorize_rows(rows: np.ndarray) -> np.ndarray:
    """Number the distinct rows of a non-empty matrix from 0, in order of first appearance."""
    rows = np.ascontiguousarray(rows)
    width = rows.nbytes // len(rows)
    kind = pa.int64() if width == 8 else pa.binary(width)
    values = pa.Array.from_buffers(kind, len(rows), [None, pa.py_buffer(rows)])
    return values.dictionary_encode().indices.to_numpy()


def is_first_in_group(groups: np.ndarray) -> np.ndarray:
    """Which rows are the first to have their number from `group_numbers`."""
    return changes(np.maximum.accumulate(groups))


def is_above_group_minimum(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Which values exceed the lowest one with the same group number."""
    lowest = np.full(groups.max(initial=0) + 1, np.iinfo(values.dtype).max)
    np.minimum.at(lowest, groups, np.ascontiguousarray(values))
    return values > lowest[groups]


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each pair of unsigned 64-bit values, which depends on their order."""
    # The constants of SplitMix64.
    state = left * np.uint64(0x9E3779B97F4A7C15)
    state ^= state >> np.uint64(32)
    state += right
    state *= np.uint64(0xBF58476D1CE4E5B9)
    state ^= state >> np.uint64(29)
    state *= np.uint64(0x94D049BB133111EB)
    return state
