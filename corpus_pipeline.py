"""Five-stage pipeline that converts a raw corpus into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables.
Every stage except the last returns documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm import decontamination, inputs, simhash, substrings, toxicity
from tillwatch.llm.corpus import unique_column_name
from tillwatch.llm.expressions import WHITESPACE_WORD_PATTERN
from tillwatch.session import new_scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null text is scored as an empty string."""
    return toxicity.drop_toxic(
        docs, inputs.fit_toxicity_model(spark, sf_dir), inputs.SCORE_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each SimHash cluster. Texts with no words form a single cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of at least 50 words that also appear in an earlier document.

    Trimmed documents get an updated ``n_chars`` and are dropped if no words remain. Rows with
    nothing removed pass through unchanged, even if empty.
    """
    removed_count_col = unique_column_name(docs, "n_removed")
    is_unchanged = F.col(removed_count_col) == 0
    deduped_df = substrings.remove_repeated_spans(
        docs, min_words=50, count_column=removed_count_col
    )
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    has_words = F.col("text").rlike(WHITESPACE_WORD_PATTERN)
    return (
        deduped_df.filter(is_unchanged | has_words)
        .withColumn("n_chars", n_chars)
        .drop(removed_count_col)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, inputs.table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per piece with its token IDs and position.

    Null text is encoded as the end token only.
    """
    return inputs.pack_training_pieces(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared scratch directory."""
    scratch_dir = new_scratch_folder(spark, "corpus")
    docs = inputs.load_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
