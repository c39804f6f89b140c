"""Chronological split: train on historical batch data and evaluate on later streaming data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.schemas import BATCH, STREAMING


def in_training() -> Column:
    """Return a predicate matching Silver rows in the training period."""
    return F.col("ingest_path") == BATCH


def in_evaluation() -> Column:
    """Return a predicate matching Silver rows in the evaluation period."""
    return F.col("ingest_path") == STREAMING


def training_rows(silver_df: DataFrame) -> DataFrame:
    """Return the training set: historical transactions from the batch path."""
    return silver_df.filter(in_training())


def evaluation_rows(silver_df: DataFrame) -> DataFrame:
    """Return the evaluation set: later transactions from the streaming path."""
    return silver_df.filter(in_evaluation())
