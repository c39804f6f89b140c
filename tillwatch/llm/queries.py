"""Queries that run each corpus operator on a full ``documents`` table, as ``query(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm import (
    decontamination,
    inputs,
    language_model,
    licenses,
    quality_classifier,
    quality_rules,
    simhash,
    substrings,
    toxicity,
)
from tillwatch.llm.corpus import select_texts
from tillwatch.llm.expressions import extract_words


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id among its near duplicates."""
    groups = simhash.near_duplicate_groups(inputs.load_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's likelihood under a bigram model of the corpus and a unigram baseline."""
    docs = inputs.load_documents(spark, data_dir)
    fold = inputs.LANGUAGE_FOLD
    model = language_model.train(fold.training(docs))
    return language_model.score(docs, model).select(
        "doc_id",
        fold.is_held_out().alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document's length and repetition, and its length after boilerplate removal."""
    docs = inputs.load_documents(spark, data_dir)
    return quality_rules.apply_quality_rules(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a k-NN classifier trained on the labelled documents."""
    labels = inputs.QUALITY_FOLD.training(inputs.table(spark, data_dir, "labels"))
    model = quality_classifier.train(inputs.table(spark, data_dir, "documents"), labels)
    scored = quality_classifier.score(
        inputs.load_documents(spark, data_dir), model, "score"
    )
    return _select_predictions(scored, inputs.QUALITY_FOLD)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents contaminated by a benchmark item, with the item and its containment."""
    benchmark = inputs.table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        inputs.load_documents(spark, data_dir), benchmark
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is toxic."""
    model = inputs.fit_toxicity_model(spark, data_dir)
    scored = toxicity.score(inputs.load_documents(spark, data_dir), model, "score")
    return _select_predictions(scored, inputs.TOXICITY_FOLD)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    return inputs.pack_training_pieces(inputs.load_documents(spark, data_dir)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and the positions of exact phrase matches."""
    scan_results = licenses.scan_licenses(inputs.load_documents(spark, data_dir))
    return scan_results.withColumns(
        {name: F.array_join(name, ",") for name in ("base_labels", "labels")}
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents, and hash the rest."""
    deduplicated = substrings.remove_repeated_spans(
        select_texts(inputs.load_documents(spark, data_dir))
    )
    return deduplicated.withColumn("kept", extract_words(F.col("text"))).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


def _select_predictions(scored: DataFrame, fold: inputs.HoldoutFold) -> DataFrame:
    predicted = (F.col("score") >= inputs.SCORE_THRESHOLD).cast("int")
    held_out = fold.is_held_out().alias("held_out")
    return scored.select("doc_id", held_out, "score", predicted.alias("predicted"))
