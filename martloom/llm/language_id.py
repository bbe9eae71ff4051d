"""Word- and document-level language identification with a linear-chain conditional random field.

A word's score for a language is the sum of the learned weights for its character n-grams, prefixes,
suffixes and lexicon entry. Transition weights model switches between languages, and
forward-backward computes each word's marginal probabilities given the full text.

Labels are only available per document, so the CRF is trained on synthetic code-switched sequences
built by concatenating word spans from documents with different labels.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, greatest, lit, struct

from martloom.llm.batches import (
    changes,
    iter_chunks,
    combine_hashes,
    sizes_to_offsets,
    positions_within_segments,
    releasing_memory,
)
from martloom.llm.crf import compute_gradients, compute_marginals
from martloom.llm.documents import repartition_if_small, select_texts, text_or_empty
from martloom.operators.literals import literal_table
from martloom.operators.sampling import uniform_hash

UNDETERMINED = "und"

_FEATURE_BITS = 17
_LONGEST_NGRAM, _LONGEST_AFFIX = 3, 5
_LEXICON_MIN_COUNT = 3
_MAX_LANGUAGES = 256
_NON_LETTER_PATTERN = regex.compile(r"[^\p{L} ]+")

_TRAINING_STEPS, _LEARNING_RATE = 60, 0.3
_RUNS_PER_STEP = 300
_RUNS_PER_CHAIN = 6
_LONGEST_RUN = 24

_CHUNK_BYTES = 2 * 1024 * 1024


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words from a batch of texts, in order.

    For each word, `numbers` holds its index in `distinct` and `owners` the index of its text.
    """

    distinct: list[str]
    numbers: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize on whitespace, strip non-letters and lowercase."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        joined = " ".join(encoded.dictionary.to_numpy(zero_copy_only=False))
        cleaned = pa.array(
            _NON_LETTER_PATTERN.sub("", joined).lower().split(" "), pa.string()
        )
        words = pc.if_else(pc.equal(cleaned, ""), None, cleaned).dictionary_encode()
        word_ids = words.indices.fill_null(-1).to_numpy()[encoded.indices.to_numpy()]
        text_indices = pc.list_parent_indices(tokens).to_numpy()
        vocabulary = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        return cls(vocabulary, word_ids[word_ids >= 0], text_indices[word_ids >= 0])


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF. `weights` has one row per hashed feature, then one per lexicon entry."""

    languages: tuple[str, ...]
    lexicon: pa.Array
    weights: np.ndarray
    transitions: np.ndarray

    def predict(self, text: Column) -> Column:
        """Return a struct of `lang_pred` and `score` for a non-null text column."""

        @releasing_memory
        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                chunks = iter_chunks(
                    [pa.record_batch({"text": texts})], "text", _CHUNK_BYTES
                )
                yield pa.concat_arrays(
                    [self._identify(chunk["text"]) for chunk in chunks]
                )

        return arrow_udf(predict_batches, "struct<lang_pred string, score double>")(
            text
        )

    def word_probabilities(self, words: Words) -> np.ndarray:
        """Return marginal probabilities with shape (words, languages)."""
        scores = self.scores(*self.features(words.distinct)).take(words.numbers, axis=0)
        return compute_marginals(scores, self.transitions, changes(words.owners))

    def features(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return sparse features as parallel arrays of indices into `words` and `weights`."""
        # Spaces mark word boundaries, so an n-gram that contains one is a prefix or suffix.
        padded = f" {'  '.join(words)} "
        chars = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64)
        sizes = np.fromiter(map(len, words), np.int64) + 2
        offsets = sizes_to_offsets(sizes)
        char_to_word = np.repeat(np.arange(len(words)), sizes)

        lexicon_ids = (
            pc.index_in(pa.array(words, pa.string()), self.lexicon)
            .fill_null(-1)
            .to_numpy()
        )
        known = np.flatnonzero(lexicon_ids >= 0)
        word_ids = [known]
        feature_ids = [lexicon_ids[known] + 2**_FEATURE_BITS]
        hashes = np.ones_like(chars)
        for length in range(1, _LONGEST_AFFIX + 1):
            last_chars = chars[length - 1 :]
            hashes = combine_hashes(hashes[: len(last_chars)], last_chars)
            if length <= _LONGEST_NGRAM:
                starts = np.flatnonzero(
                    char_to_word[: len(last_chars)] == char_to_word[length - 1 :]
                )
            else:
                has_affix = sizes >= length
                starts = np.concatenate(
                    [offsets[:-1][has_affix], offsets[1:][has_affix] - length]
                )
            word_ids.append(char_to_word[starts])
            feature_ids.append(
                (hashes[starts] >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)
            )
        return np.concatenate(word_ids), np.concatenate(feature_ids)

    def scores(self, word_ids: np.ndarray, feature_ids: np.ndarray) -> np.ndarray:
        """Sum feature weights into emission scores with shape (words, languages)."""
        sums = [np.bincount(word_ids, column[feature_ids]) for column in self.weights.T]
        return np.stack(sums, axis=1).astype(np.float32)

    def _identify(self, texts: pa.Array) -> pa.Array:
        letter_counts = np.zeros((len(texts), len(self.languages) + 1))
        words = Words.of(texts)
        if self.languages and words.distinct:
            lengths = np.fromiter(map(len, words.distinct), np.float32)[words.numbers]
            for label, probs in enumerate(self.word_probabilities(words).T, start=1):
                letter_counts[:, label] = np.bincount(
                    words.owners, probs * lengths, len(texts)
                )
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            letter_counts.argmax(axis=1)
        )
        scores = letter_counts.max(axis=1) / np.maximum(letter_counts.sum(axis=1), 1)
        return pa.StructArray.from_arrays(
            [predictions, pa.array(scores)], ["lang_pred", "score"]
        )


def fit_language_model(
    docs: DataFrame, sample_per_language: int = 1000, passage_chars: int = 600
) -> LanguageModel:
    """Train a model on a bounded, stratified sample of rows that have both `text` and `lang`.

    About `sample_per_language` documents per language are sampled by hash, capped at twice that on
    average. Each contributes a passage of up to `passage_chars` characters from a hash-based
    offset. If there are no labelled words, the model has no languages.
    """
    labelled = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), text_or_empty().alias("text"), "doc_id"
    )
    counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(_MAX_LANGUAGES + 1)
        .collect()
    )
    if len(counts) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} values")
    counts_df = literal_table(docs.sparkSession, counts, "lang string, documents long")

    sample_key = struct("doc_id", "text")
    max_offset = greatest(F.length("text") - passage_chars, lit(0))
    start = (uniform_hash(0, "passage", sample_key) * max_offset).cast("int") + 1
    sample = (
        labelled.join(broadcast(counts_df), "lang")
        .withColumn("turn", uniform_hash(0, "language", sample_key) * col("documents"))
        .filter(col("turn") < sample_per_language)
        .select(
            "turn",
            "lang",
            col("text").substr(start, lit(passage_chars)).alias("passage"),
        )
        .orderBy("turn", "lang")
        .limit(2 * sample_per_language * len(counts))
        .collect()
    )
    passages = pa.array([row.passage for row in sample], pa.string())
    return _train_crf(Words.of(passages), [row.lang for row in sample])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, the dominant language `lang_pred` and its `score` for each row.

    The score is the expected fraction of letters in that language. Prediction uses the full text
    and no other columns. The result is `und` with score 0 if the text is null or has no letters, or
    if the model has no languages. Ties go to the language that sorts first. Rows are processed
    independently, so null ids and duplicate rows pass through.
    """
    predictions = select_texts(docs).select(
        "doc_id", model.predict(col("text")).alias("found")
    )
    return predictions.select("doc_id", "found.*")


def filter_by_predicted_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of `languages` (default: any) that score at least `min_score`.

    All columns are preserved. If the model has no languages, only rows without letters are dropped.
    """
    if not model.languages:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    prediction = model.predict(text_or_empty())
    is_allowed = prediction["lang_pred"].isin(
        list(model.languages if languages is None else languages)
    )
    return repartition_if_small(docs).filter(
        is_allowed & (prediction["score"] >= min_score)
    )


def label_words(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each word that contains a letter.

    Returns one row per word with `doc_id`, zero-based `word_no`, `word`, `lang` and `probability`.
    """
    schema = "doc_id long, word_no long, word string, lang string, probability float"
    return select_texts(docs).mapInArrow(partial(_label_batches, model), schema)


def _label_batches(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
        words = Words.of(chunk["text"])
        if model.languages and words.distinct:
            probabilities = model.word_probabilities(words)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(words.owners),
                    "word_no": positions_within_segments(np.bincount(words.owners)),
                    "word": pa.array(words.distinct).take(words.numbers),
                    "lang": pa.array(model.languages).take(
                        probabilities.argmax(axis=1)
                    ),
                    "probability": probabilities.max(axis=1),
                }
            )


def _train_crf(words: Words, passage_languages: Sequence[str]) -> LanguageModel:
    """Maximize the conditional likelihood of synthetic code-switched sequences with AdaGrad."""
    languages, passage_labels = np.unique(
        np.array(passage_languages, object), return_inverse=True
    )
    language_ids, labels = np.unique(passage_labels[words.owners], return_inverse=True)
    frequent_ids = np.flatnonzero(np.bincount(words.numbers) >= _LEXICON_MIN_COUNT)
    model = LanguageModel(
        tuple(languages[language_ids]),
        pa.array(words.distinct, pa.string()).take(frequent_ids),
        np.zeros(
            (2**_FEATURE_BITS + len(frequent_ids), len(language_ids)),
            np.float32,
            order="F",
        ),
        np.zeros((len(language_ids), len(language_ids)), np.float32),
    )
    params = model.weights, model.transitions
    accumulators = [np.ones_like(param) for param in params]
    rng = np.random.default_rng(0)
    for _ in range(_TRAINING_STEPS if len(language_ids) > 1 else 0):
        positions, starts = _sample_training_sequences(words.owners, rng)
        word_ids, feature_ids = model.features(
            [words.distinct[i] for i in words.numbers[positions]]
        )
        score_grad, transition_grad = compute_gradients(
            model.scores(word_ids, feature_ids),
            model.transitions,
            starts,
            labels[positions],
        )
        weight_grad = np.stack(
            [
                np.bincount(feature_ids, column[word_ids], len(model.weights))
                for column in score_grad.T
            ]
        ).T
        for param, accumulator, grad in zip(
            params, accumulators, (weight_grad, transition_grad)
        ):
            accumulator += grad**2
            param += _LEARNING_RATE * grad / np.sqrt(accumulator)
    return model


def _sample_training_sequences(
    passage_ids: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample word spans, each within one passage. Return positions and a sequence-start mask."""
    span_starts = rng.integers(len(passage_ids), size=_RUNS_PER_STEP)
    max_lengths = (
        np.searchsorted(passage_ids, passage_ids[span_starts], side="right")
        - span_starts
    )
    lengths = np.minimum(rng.integers(1, _LONGEST_RUN + 1, _RUNS_PER_STEP), max_lengths)
    sequence_ids = np.repeat(np.arange(_RUNS_PER_STEP) // _RUNS_PER_CHAIN, lengths)
    return np.repeat(span_starts, lengths) + positions_within_segments(
        lengths
    ), changes(sequence_ids)
