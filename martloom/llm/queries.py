"""Predefined corpus jobs over the `documents`, `pages`, `benchmark` and `labels` in a data directory.

When an operator returns full texts or token ids, its job may report counts and SHA-256 digests
instead, which are sufficient to compare two runs.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    format_string,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    trim,
)

from martloom.llm import bpe
from martloom.llm.decontamination import measure_contamination
from martloom.llm.html_extraction import extract_main_text, fit_block_classifier
from martloom.llm.language_id import fit_language_model, identify_languages
from martloom.llm.line_dedup import dedup_lines
from martloom.llm.quality_rules import evaluate_quality
from martloom.llm.simhash import near_duplicate_groups
from martloom.llm.substring_dedup import remove_repeated_passages
from martloom.llm.suffix_dedup import remove_repeated_bytes
from martloom.llm.warc import read_warc, resolve_revisits, write_warc
from martloom.sources.tables import read_table
from martloom.storage.scratch import output_folder

TOKENIZER_FILE = "byte_bpe_50k.json"


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, shingle_words=4, max_distance=4).select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 13-gram overlap with the benchmark and summarize matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return measure_contamination(
        docs, benchmark, window_words=13, min_percent=5
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate similar lines across the corpus and return each document's remaining text."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a block classifier fitted on the same pages."""
    pages = read_table(spark, data_dir, "pages")
    articles = extract_main_text(pages, fit_block_classifier(pages))
    return articles.withColumn("n_chars", length("text").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~held_out()))
    return identify_languages(docs, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document and hash the remaining words."""
    deduped = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_words=50
    )
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    deduped = deduped.select("doc_id", "n_removed", normalized_text.alias("words"))
    n_bytes = octet_length("words")
    n_kept = (
        n_bytes - octet_length(replace("words", lit(" "))) + (n_bytes > 0).cast("int")
    )
    return deduped.select(
        "doc_id",
        (n_kept + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2("words", 256).alias("kept_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document and hash the remaining bytes."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=50
    ).select(
        "doc_id",
        (length("kept") + col("n_removed")).alias("n_bytes"),
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and hash both the token ids and the decoded text."""
    docs = read_table(spark, data_dir, "documents")
    vocabulary = bpe.Vocabulary.load(TOKENIZER_FILE)
    return bpe.encode(docs, vocabulary, packed=True, with_decoded=True).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC, with revisit records for duplicate payloads, and read them back."""
    warc_path = (output_folder(spark, output_dir) / "warc").path
    write_warc(read_table(spark, data_dir, "pages"), warc_path, datetime.now(UTC))
    return resolve_revisits(read_warc(spark, warc_path)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base rules and thresholds validated on the labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return evaluate_quality(docs, labels).select(
        "doc_id", *count_cols, "base_failed", "kept", failed_rules
    )


def held_out() -> Column:
    """Return the holdout predicate: 20% of documents by id hash, plus any with a null id."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))
