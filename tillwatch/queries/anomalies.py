"""Anomaly detection on the evaluation set. All queries fit the same seeded isolation forest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import anomalies, scoring
from tillwatch.operators.anomalies import ForestParameters
from tillwatch.plans import evaluation
from tillwatch.queries import inputs
from tillwatch.sources.lake import Lake
from tillwatch.sources.tables import Work


def detect_anomalies(
    spark: SparkSession, data_dir: str, forest: ForestParameters = ForestParameters()
) -> DataFrame:
    """Score each transaction in the evaluation set with an unsupervised isolation forest."""
    return _score_anomalies(spark, data_dir, forest).select(*anomalies.ANOMALY_COLUMNS)


def anomaly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate anomaly scores against fraud labels and return the one-row metrics view."""
    lake = Lake.scratch(spark, "anomaly-metrics")
    return evaluation.publish_anomaly_metrics(lake, _score_anomalies(spark, data_dir))


def fraud_rate_by_anomaly_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud rates of normal and anomalous transactions."""
    return anomalies.fraud_by_flag(_score_anomalies(spark, data_dir))


def anomaly_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the anomaly score distribution."""
    return anomalies.score_summary(_score_anomalies(spark, data_dir))


def top_anomalies(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the most anomalous transactions in the evaluation set for analyst review."""
    return anomalies.get_top_anomalies(_score_anomalies(spark, data_dir), count)


def anomaly_by_risk_band(
    spark: SparkSession, data_dir: str, run_id: str = inputs.PINNED_RUN_ID
) -> DataFrame:
    """Aggregate known fraud by risk band and anomaly flag to show what only one model detects."""
    model = inputs.model(spark, data_dir, run_id)
    return anomalies.fraud_by_band_and_flag(
        scoring.score(_score_anomalies(spark, data_dir), model)
    )


def _score_anomalies(
    spark: SparkSession, data_dir: str, forest: ForestParameters = ForestParameters()
) -> DataFrame:
    return evaluation.find_anomalies(inputs.silver(spark, data_dir, Work.HEAVY), forest)
