"""Queries that train the fraud classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.times import utc_now
from tillwatch.operators.boosting import BoostingParameters
from tillwatch.plans import end_to_end, training
from tillwatch.queries import inputs
from tillwatch.sources.lake import Lake
from tillwatch.sources.tables import Work


def train_fraud_classifier(
    spark: SparkSession,
    data_dir: str,
    parameters: BoostingParameters = BoostingParameters(),
) -> DataFrame:
    """Train a classifier on historical data and return predictions for the evaluation period."""
    lake = Lake.scratch(spark, "train")
    silver = inputs.silver(spark, data_dir, Work.HEAVY)
    return training.train_classifier(lake, silver, utc_now(), parameters).predictions


def explain_trained_model(
    spark: SparkSession,
    data_dir: str,
    parameters: BoostingParameters = BoostingParameters(),
) -> DataFrame:
    """Train a classifier and rank its features by SHAP importance on a sample."""
    lake = Lake.scratch(spark, "explain")
    silver = inputs.silver(spark, data_dir, Work.HEAVY)
    run = training.train_classifier(lake, silver, utc_now(), parameters)
    return training.explain_model(lake, silver, run.model).importance


def retrain_and_publish(
    spark: SparkSession,
    data_dir: str,
    parameters: BoostingParameters = BoostingParameters(),
) -> DataFrame:
    """Rebuild Silver from Bronze, retrain the classifier and return the published Gold scores."""
    lake = Lake.scratch(spark, "retrain")
    batch = inputs.bronze_batch(spark, data_dir)
    messages = inputs.messages(spark, data_dir)
    scores = end_to_end.retrain_from_bronze(
        lake, batch, messages, inputs.RUN_TIME, parameters
    )
    return scores.select(
        "event_id",
        "event_time",
        "amt",
        "is_fraud",
        "fraud_probability",
        "predicted_fraud",
        "risk_band",
        "model_threshold",
    )


def rolling_backtest(
    spark: SparkSession,
    data_dir: str,
    months: int = 3,
    parameters: BoostingParameters = BoostingParameters(),
) -> DataFrame:
    """Backtest fraud ranking for each recent month, using a model trained on all earlier data."""
    return training.backtest(
        inputs.silver(spark, data_dir, Work.HEAVY), months, parameters
    )
