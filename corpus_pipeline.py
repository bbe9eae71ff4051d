"""Preprocessing pipeline that turns raw documents into token IDs for training.

Each stage consumes the output of the previous one, and all but the last preserve their input
columns. Null text is treated as empty, and empty input produces empty output. Stages that run
Python code on executors lower the session's Arrow batch size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from martloom.llm import bpe
from martloom.llm.decontamination import drop_contaminated
from martloom.llm.documents import text_or_empty
from martloom.llm.language_id import fit_language_model, filter_by_predicted_language
from martloom.llm.line_dedup import drop_duplicate_lines
from martloom.llm.queries import TOKENIZER_FILE, held_out
from martloom.llm.simhash import drop_near_duplicates
from martloom.llm.staging import stored_result
from martloom.sources.tables import read_table


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or whose top language score is below 0.5.

    The model is trained on the input's own labels. Rows with a null ID or label are excluded from
    training but still scored. Duplicate rows are kept or dropped together.
    """
    _configure_small_batches(spark)
    return filter_by_predicted_language(
        docs, fit_language_model(docs.filter(~held_out())), min_score=0.5
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each duplicate line and drop documents that lose every line.

    Null IDs sort last, duplicate rows are kept or dropped together, and `n_chars` is recomputed.
    """
    deduplicated_df = drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn("n_chars", length(text_or_empty()).cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest ID in each group (nulls last)."""
    _configure_small_batches(spark)
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the `benchmark` table by 5% or more, based on word 13-grams.

    Each row is evaluated independently, even if its ID is null or duplicated. Empty texts are kept.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark, window_words=13, min_percent=5)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode every row, including duplicates, into `doc_id`, `n_tokens`, `ids` and `decoded`."""
    _configure_small_batches(spark)
    return bpe.encode(docs, bpe.Vocabulary.load(TOKENIZER_FILE), with_decoded=True)


PIPELINE_STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""

    @stored_result
    def run_stages(docs: DataFrame, stages: list) -> DataFrame:
        # Recurse so that each intermediate table is released as soon as the next one is written.
        *upstream_stages, (_, stage) = stages
        return stage(
            spark,
            run_stages(docs, upstream_stages) if upstream_stages else docs,
            sf_dir,
        )

    return run_stages(read_table(spark, sf_dir, "documents"), PIPELINE_STAGES)


def _configure_small_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size, since executors retain buffers that starve heap-intensive stages."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
