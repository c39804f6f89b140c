"""Shared settings and input readers for the built-in queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import periods, scoring
from tillwatch.operators.models import ModelRegistry, SavedModel
from tillwatch.sources import registry
from tillwatch.sources.tables import Tables, Work

# The approved model run and the candidate to replace it.
PINNED_RUN_ID = "20201201T020000Z"
CANDIDATE_RUN_ID = "20210105T020000Z"

# Transactions at or after this wall-clock time are streamed; earlier ones are batch-loaded.
STREAMING_CUTOFF = datetime(2020, 12, 1)

# UTC timestamp that batch jobs write to their output, fixed to keep results reproducible.
RUN_TIME = datetime(2021, 1, 10)


def table(
    spark: SparkSession, data_dir: str, name: str, workload: Work = Work.LIGHT
) -> DataFrame:
    """Read an input table with its declared schema."""
    return Tables(spark, data_dir).read(name, workload)


def bronze_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical Bronze records, partitioned for validation."""
    return table(spark, data_dir, "bronze_batch", Work.MODERATE)


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the broker messages, partitioned for parsing."""
    return table(spark, data_dir, "broker_messages", Work.HEAVY)


def silver(
    spark: SparkSession, data_dir: str, workload: Work = Work.LIGHT
) -> DataFrame:
    """Read the Silver transactions for both the training and evaluation periods."""
    return table(spark, data_dir, "silver_transactions", workload)


def later_transactions(
    spark: SparkSession, data_dir: str, workload: Work = Work.MODERATE
) -> DataFrame:
    """Read the Silver rows for the evaluation period, partitioned for scoring by default."""
    return periods.evaluation_rows(silver(spark, data_dir, workload))


def read_stored_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scores as stored, without features, predicted class or risk band."""
    return table(spark, data_dir, "published_scores")


def read_stored_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored scores and convert them to the full Gold schema."""
    return scoring.to_gold_schema(read_stored_scores(spark, data_dir))


def load_model_registry(spark: SparkSession, data_dir: str) -> ModelRegistry:
    """Load the registry of saved model runs and their trees."""
    return registry.from_tables(Tables(spark, data_dir))


def model(spark: SparkSession, data_dir: str, run_id: str) -> SavedModel:
    """Load the model for ``run_id`` with no fallback, raising an error if it fails validation."""
    return load_model_registry(spark, data_dir).open(run_id)
