"""Test the trie-based BPE encoder and the decoder against the `tokenizers` library."""

import os
import struct

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martloom.llm import bpe, queries
from martloom.llm.bpe_trie import TrieEncoder
from martloom.operators.literals import literal_table
from tests.llm.brute_force import sha256
from tests.llm.corpora import TextGenerator, docs_table
from tests.support.compare import assert_rows_equal


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load(queries.TOKENIZER_FILE)


def test_digests_match_reference_tokenizer(spark, any_dir, docs, library):
    expected = []
    for doc_id, text in docs:
        ids = library.encode(text or "", add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        expected.append((doc_id, len(ids), sha256(packed), sha256(text or "")))
    assert_rows_equal(queries.bpe_round_trip(spark, any_dir).collect(), expected)


def test_edge_case_texts_match_reference_ids_and_round_trip(spark, library, vocabulary):
    generator = TextGenerator(10)
    fragments = [
        *" \n\t\x85\xa0 \x1c'=.01aéàß漢😀́\U000323b0",
        "  ",
        "'ll",
        "<|endoftext|>",
        "<|",
    ]
    texts = [
        "".join(generator.choices(fragments, k=generator.randrange(30)))
        for _ in range(3000)
    ]
    texts += ["a" * 50_001, "=" * 999, " " * 77, "0" * 333, generator.letters(20_000)]
    encoded_df = bpe.encode(docs_table(spark, enumerate(texts)), vocabulary)
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert [row.ids for row in sorted(encoded_df.collect())] == expected
    assert sorted(bpe.decode(encoded_df, vocabulary).collect()) == list(
        enumerate(texts)
    )


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, library, vocabulary):
    rng = TextGenerator(11)
    sequences = [
        rng.choices([*range(300), 50_256, 60_000], k=n % 9) for n in range(500)
    ]
    rows = [*enumerate(sequences), (500, None), (501, [None, -1, 64])]
    decoded_df = bpe.decode(
        literal_table(spark, rows, "doc_id long, ids array<int>"), vocabulary
    )
    expected = library.decode_batch(sequences, skip_special_tokens=False)
    assert [row.text for row in sorted(decoded_df.collect())] == [*expected, "", "a"]


@given(st.randoms(), st.lists(st.text("ab", max_size=14), max_size=20))
def test_trie_encoder_matches_rank_order_bpe_for_arbitrary_merges(rng, words):
    tokens, merges = [b"a", b"b"], []
    for _ in range(12):
        left, right = rng.randrange(len(tokens)), rng.randrange(len(tokens))
        if tokens[left] + tokens[right] not in tokens:
            merges.append((left, right, len(tokens)))
            tokens.append(tokens[left] + tokens[right])

    def apply_merges_by_rank(word):
        encoded = word.replace("a", "<0>").replace("b", "<1>")
        for left, right, merged in merges:
            encoded = encoded.replace(f"<{left}><{right}>", f"<{merged}>")
        return tuple(int(token[1:]) for token in encoded.split(">")[:-1])

    encodings = TrieEncoder(tokens, merges).encode(map(str.encode, words))
    assert encodings == {word.encode(): apply_merges_by_rank(word) for word in words}


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load("word_bpe_49k.json")


@pytest.mark.parametrize("most_runs", [0, 100_000])
def test_task_caches_encoded_runs_up_to_cache_limit(
    library, vocabulary, monkeypatch, most_runs
):
    run_counts = []
    original_encode_runs = bpe._encode_runs

    def spy_encode_runs(runs, *args):
        run_counts.append(len(runs))
        return original_encode_runs(runs, *args)

    monkeypatch.setattr(bpe, "_encode_runs", spy_encode_runs)
    monkeypatch.setattr(bpe, "_MOST_KNOWN_RUNS", most_runs)
    fragments = [
        *map(chr, range(128)),
        *" " * 20,
        "'s",
        "'t",
        "'re",
        "'ve",
        "'m",
        "'ll",
        "'d",
        "é",
    ]
    text = "".join(TextGenerator(12).choices(fragments, k=50_000))
    batch = pa.record_batch({"doc_id": [1], "text": [text]})
    first, second = bpe._encode_batches(vocabulary, False, False, [batch, batch])
    expected = library.encode(text, add_special_tokens=False).ids
    assert first["ids"].to_pylist() == second["ids"].to_pylist() == [expected]
    assert run_counts[1] == (0 if most_runs else run_counts[0])
