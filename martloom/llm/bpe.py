"""Encoding documents as byte-level BPE token ids, and decoding ids back to text.

No shuffle is needed. Each task reads a few megabytes of text at a time, encodes the distinct words
with `TrieEncoder`, and assembles each document's ids from the results. Non-ASCII text is
pre-tokenized by the `tokenizers` library, so letters and digits always match its classification.
"""

import json
import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from tokenizers.pre_tokenizers import ByteLevel

from martloom.llm.batches import (
    iter_chunks,
    unflatten_bytes,
    flatten_bytes,
    sizes_to_offsets,
    releasing_memory,
)
from martloom.llm.bpe_trie import TrieEncoder
from martloom.llm.documents import select_texts

_CHUNK_BYTES = 4 * 1024 * 1024

# The byte-level pre-tokenization regex, specialized for ASCII-only input.
_ASCII_WORD_PATTERN = re.compile(
    rb" ?[A-Za-z]+|'(?:[stmd]|re|ve|ll)| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"
)

# Size limits for the per-task cache of encoded text runs, which is reused across chunks.
_MOST_KNOWN_RUNS = 500_000
_MAX_CACHE_BYTES = 32 * 1024 * 1024


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes by id, merges in rank order, and added token ids by text."""

    tokens: Sequence[bytes]
    merges: Sequence[tuple[int, int, int]]
    added: dict[str, int]

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> "Vocabulary":
        """Load a `tokenizers` JSON file from `directory`, which defaults to $TOKENIZER_DIR."""
        with open(
            os.path.join(directory or os.environ["TOKENIZER_DIR"], name), "rb"
        ) as file:
            config = json.load(file)
        _validate_byte_bpe_config(config)
        token_to_id = config["model"]["vocab"]
        byte_table = _build_byte_table()
        added = {token["content"]: token["id"] for token in config["added_tokens"]}
        tokens = {
            token_id: token.translate(byte_table).encode("latin-1")
            for token, token_id in token_to_id.items()
        }
        if sum(len(token) == 1 for token in tokens.values()) < 256:
            raise ValueError("the vocabulary must have a token for every byte")
        tokens |= {token_id: token.encode() for token, token_id in added.items()}
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        merges = [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in pairs
        ]
        return cls(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
            merges,
            added,
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    packed: bool = False,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each row into `doc_id`, `n_tokens` and `ids`, with no extra tokens or truncation.

    Text matching an added token, such as the end-of-text marker, is encoded as that token. Null
    text yields no tokens. Rows are processed independently, so null ids and duplicate rows pass
    through. Other columns are ignored.

    Args:
        packed: Return the ids as little-endian 32-bit integers in one binary value, ready to be
            written to a training file, instead of as an array.
        with_decoded: Also decode the ids, in the same pass, into a `decoded` column.
    """
    schema = f"doc_id long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    encode_fn = partial(_encode_batches, vocabulary, packed, with_decoded)
    input_df = select_texts(docs).select("doc_id", "text")
    return input_df.mapInArrow(
        encode_fn, schema + (", decoded string" if with_decoded else "")
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `ids` array, including added tokens, and return `doc_id` and `text`.

    Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    ids = coalesce(col("ids").cast("array<int>"), array()).alias("ids")
    input_df = encoded.select(col("doc_id").cast("long"), ids)
    return input_df.mapInArrow(
        partial(_decode_batches, vocabulary.tokens), "doc_id long, text string"
    )


@releasing_memory
def _encode_batches(
    vocabulary: Vocabulary,
    packed: bool,
    with_decoded: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = None
    decode_table = _build_decode_table(vocabulary.tokens)
    for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
        encoder = encoder or _CachingEncoder(vocabulary)
        ids, doc_offsets = _encode_texts(chunk["text"], encoder)
        columns = {"doc_id": chunk["doc_id"], "n_tokens": np.diff(doc_offsets)}
        if packed:
            columns["ids"] = unflatten_bytes(ids.astype("<u4"), 4 * doc_offsets).cast(
                pa.binary()
            )
        else:
            columns["ids"] = pa.ListArray.from_arrays(doc_offsets.astype(np.int32), ids)
        if with_decoded:
            columns["decoded"] = _decode_ids(decode_table, ids, doc_offsets)
        yield pa.record_batch(columns)


class _CachingEncoder:
    """Encodes text runs and caches the results, since common runs recur in every chunk."""

    def __init__(self, vocabulary: Vocabulary):
        self._trie = TrieEncoder(vocabulary.tokens, vocabulary.merges)
        self._added = vocabulary.added
        self._runs = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, distinct_runs: pa.Array) -> pa.ListArray:
        uncached_runs = distinct_runs.filter(
            pc.invert(pc.is_in(distinct_runs, self._runs))
        )
        uncached_texts = uncached_runs.cast(pa.large_string()).to_numpy(
            zero_copy_only=False
        )
        runs = pa.concat_arrays([self._runs, uncached_runs])
        ids = pa.concat_arrays(
            [self._ids, _encode_runs(uncached_texts, self._trie, self._added)]
        )
        if (
            len(runs) <= _MOST_KNOWN_RUNS
            and runs.nbytes + ids.nbytes <= _MAX_CACHE_BYTES
        ):
            self._runs, self._ids = runs, ids
        return ids.take(pc.index_in(distinct_runs, runs))


def _encode_texts(
    strings: pa.Array, encoder: _CachingEncoder
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts, and the offsets that delimit each text."""
    data, offsets = flatten_bytes(strings)
    split_offsets = _find_split_offsets(data, offsets)
    runs = unflatten_bytes(data, split_offsets).dictionary_encode()
    ids_by_run = encoder.encode(runs.dictionary).take(runs.indices)
    doc_offsets = sizes_to_offsets(ids_by_run.value_lengths().to_numpy())[
        np.searchsorted(split_offsets, offsets)
    ]
    return ids_by_run.flatten().to_numpy(), doc_offsets


def _find_split_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find offsets that never split a word: text boundaries, and spaces after a visible character.

    The runs between these offsets repeat often, so only the distinct ones are pre-tokenized.
    """
    spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
    after_ascii = (data[spaces - 1] > 0x20) & (data[spaces - 1] < 0x7F)
    after_two_byte_letter = (data[spaces - 2] >= 0xC3) & (data[spaces - 2] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[spaces[after_ascii | after_two_byte_letter]] = (
        True
    )
    return np.flatnonzero(is_boundary)


def _encode_runs(
    runs: Sequence[str], encoder: TrieEncoder, added: dict[str, int]
) -> pa.ListArray:
    """Split each text run into words and added tokens, and return the token ids per run."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    byte_table = _build_byte_table()
    added_pattern = "|".join(map(re.escape, sorted(added, key=len, reverse=True)))
    split_on_added = re.compile(f"({added_pattern or '(?!)'})").split

    pieces, run_offsets = [], [0]
    for run in runs:
        for part in split_on_added(run):
            if part in added:
                pieces.append(added[part])
            elif part.isascii():
                pieces += _ASCII_WORD_PATTERN.findall(part.encode())
            else:
                pieces += [
                    word.translate(byte_table).encode("latin-1")
                    for word, _ in pre_tokenize(part)
                ]
        run_offsets.append(len(pieces))

    encodings = encoder.encode(piece for piece in pieces if isinstance(piece, bytes))
    encodings |= {token_id: (token_id,) for token_id in added.values()}
    ids_by_piece = pa.array(
        [encodings[piece] for piece in pieces], pa.list_(pa.int32())
    )
    return pa.ListArray.from_arrays(
        ids_by_piece.offsets.take(run_offsets), ids_by_piece.values
    )


def _decode_batches(
    tokens: Sequence[bytes], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    decode_table = _build_decode_table(tokens)
    for batch in batches:
        ids = batch["ids"].flatten().fill_null(-1).to_numpy()
        doc_offsets = sizes_to_offsets(batch["ids"].value_lengths().to_numpy())
        packed = pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": unflatten_bytes(ids, 4 * doc_offsets)}
        )
        for chunk in iter_chunks([packed], "ids", _CHUNK_BYTES):
            data, offsets = flatten_bytes(chunk["ids"])
            decoded = _decode_ids(decode_table, data.view(np.int32), offsets // 4)
            yield pa.record_batch({"doc_id": chunk["doc_id"], "text": decoded})


def _build_decode_table(tokens: Sequence[bytes]) -> pa.Array:
    """Build the id-to-bytes lookup table, with a trailing empty entry for unknown ids."""
    return pa.array([*tokens, b""], pa.large_binary())


def _decode_ids(
    decode_table: pa.Array, ids: np.ndarray, doc_offsets: np.ndarray
) -> pa.Array:
    clamped_ids = np.minimum(ids.view(np.uint32), len(decode_table) - 1)
    data, offsets = flatten_bytes(decode_table.take(clamped_ids))
    doc_bytes = unflatten_bytes(data, offsets[doc_offsets]).to_pylist()
    return pa.array([text.decode(errors="replace") for text in doc_bytes], pa.string())


def _build_byte_table() -> dict[int, int]:
    """Map vocabulary code points to bytes. Space and non-printable bytes are stored from U+0100."""
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return dict(enumerate([*range(256), *remapped_bytes]))


def _validate_byte_bpe_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ["dropout", "continuing_subword_prefix", "end_of_word_suffix"]),
        model.get("ignore_merges"),
        *(
            t[flag]
            for t in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE without a normalizer is supported")
