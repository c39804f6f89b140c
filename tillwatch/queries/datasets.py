"""Queries for model features, feature quality and drift."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import features, profiles, sampling
from tillwatch.operators.anomalies import ForestParameters
from tillwatch.operators.explanations import EXPLAINED_SAMPLE_ROWS
from tillwatch.plans import training
from tillwatch.queries import inputs
from tillwatch.schemas import BATCH, STREAMING
from tillwatch.sources.lake import Lake
from tillwatch.sources.tables import Work


def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features of every Silver row, in the column order the model requires."""
    return features.feature_table(inputs.silver(spark, data_dir), "event_id")


def feature_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the Silver rows with missing, infinite or out-of-range values for each feature."""
    return features.feature_quality(transaction_features(spark, data_dir))


def unscorable_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions that would fail strict scoring, with their invalid features."""
    unscorable = features.find_unscorable_rows(inputs.silver(spark, data_dir))
    return unscorable.select("event_id", "ingest_path", "bad_features")


def prepare_ml_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the training and evaluation sets: size, time range, labels and missing features."""
    return profiles.dataset_profile(inputs.silver(spark, data_dir))


def training_manifest(
    spark: SparkSession, data_dir: str, started: datetime = inputs.RUN_TIME
) -> DataFrame:
    """Return the dataset summary that a training run starting at ``started`` would record."""
    lake = Lake.scratch(spark, "manifest")
    return training.describe_training_data(
        lake, inputs.silver(spark, data_dir), started
    )


def label_rate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in fraud rate between the training and evaluation periods."""
    return profiles.label_drift(inputs.silver(spark, data_dir))


def profile_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's mean, exact median and spread in the training and evaluation sets."""
    return profiles.feature_drift(inputs.silver(spark, data_dir, Work.MODERATE))


def monthly_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's distribution per calendar month with its training mean."""
    return profiles.monthly_drift(inputs.silver(spark, data_dir, Work.MODERATE))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each feature's median and upper percentiles for both periods in one scan."""
    return profiles.estimated_quantiles(inputs.silver(spark, data_dir, Work.MODERATE))


def seeded_samples(
    spark: SparkSession,
    data_dir: str,
    training_size: int = ForestParameters.sample_rows,
    evaluation_size: int = EXPLAINED_SAMPLE_ROWS,
    seed: int = sampling.DEFAULT_SEED,
) -> DataFrame:
    """Draw a reproducible uniform sample per period, sized for model fitting and explanation."""
    df = inputs.silver(spark, data_dir).select("ingest_path", "event_id", "is_fraud")
    sample_sizes = {BATCH: training_size, STREAMING: evaluation_size}
    sample = sampling.sample_stratified(df, "ingest_path", sample_sizes, seed)
    return sample.select("ingest_path", "draw_no", "event_id", "is_fraud")
