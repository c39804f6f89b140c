"""End-to-end jobs spanning several layers. Each stage reads the previous stage's stored output."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.risk import is_close
from tillwatch.operators import quality, scoring
from tillwatch.operators.boosting import BoostingParameters
from tillwatch.operators.models import SavedModel
from tillwatch.operators.periods import evaluation_rows
from tillwatch.plans import evaluation, gating, landing, publishing, serving, training
from tillwatch.session import run_concurrently
from tillwatch.sources import bronze, silver
from tillwatch.sources.lake import Lake
from tillwatch.validation import ContractError


def ingest_files(
    lake: Lake, lines: DataFrame, cutoff: datetime, run_time: datetime
) -> DataFrame:
    """Ingest source files into Silver and return the stored tables' quality metrics per path."""
    landing.land_both_paths(lake, lines, cutoff, run_time)
    gating.rebuild_silver(
        lake, bronze.read_batch(lake), bronze.read_events(lake), run_time
    )
    accepted = silver.read_transactions(lake).select("ingest_path")
    rejected = silver.read_quarantine(lake).select("ingest_path", "quarantine_reason")
    metrics = quality.quality_metrics_by_path(
        accepted.unionByName(rejected, allowMissingColumns=True)
    )
    return metrics.filter(F.col("ingest_path") != quality.ALL_PATHS)


def rescore_from_bronze(
    lake: Lake,
    batch: DataFrame,
    messages: DataFrame,
    model: SavedModel,
    run_time: datetime,
) -> DataFrame:
    """Rebuild Silver and Gold with a saved model, including history, and return the overview."""
    gating.rebuild_silver(lake, batch, messages, run_time)
    scores = publishing.replace_scores(lake, silver.read_transactions(lake), model)
    return serving.standard_view(lake.spark, "executive_overview", scores=scores)


def retrain_from_bronze(
    lake: Lake,
    batch: DataFrame,
    messages: DataFrame,
    run_time: datetime,
    parameters: BoostingParameters = BoostingParameters(),
) -> DataFrame:
    """Rebuild Silver from Bronze, train and release a new model, and return the Gold table."""
    gating.rebuild_silver(lake, batch, messages, run_time)
    accepted = silver.read_transactions(lake)
    run = training.train_classifier(lake, accepted, run_time, parameters)
    _require_reload_parity(run, evaluation_rows(accepted))
    return release_model(lake, evaluation_rows(accepted), run.model)


def release_model(lake: Lake, transactions: DataFrame, model: SavedModel) -> DataFrame:
    """Replace the Gold scores and, once they pass validation, the classifier metrics."""
    scores = publishing.replace_scores(lake, transactions, model)
    evaluation.publish_classifier_metrics(lake, scores)
    return scores


def publish_serving_layer(
    lake: Lake,
    batch: DataFrame,
    messages: DataFrame,
    accepted: DataFrame,
    model: SavedModel,
    run_time: datetime,
) -> None:
    """Publish the scores, model metrics and data quality metrics, and define views over them."""
    evaluation_df = evaluation_rows(accepted)
    release_model(lake, evaluation_df, model)
    run_concurrently(
        lake.spark,
        lambda: evaluation.publish_anomaly_metrics(
            lake, evaluation.find_anomalies(accepted)
        ),
        lambda: evaluation.publish_feature_importance(lake, evaluation_df, model),
        lambda: gating.audit_validation(lake, batch, messages, run_time),
    )
    serving.define_views(lake)


def _require_reload_parity(run: training.TrainingRun, transactions: DataFrame) -> None:
    """Raise unless the reloaded model reproduces every prediction made before it was saved."""
    expected = run.predictions.select(
        "event_id", F.col("fraud_probability").alias("before")
    )
    actual = scoring.score(transactions, run.model).select(
        "event_id", "fraud_probability"
    )
    joined = expected.join(actual, "event_id", "full_outer")
    mismatch_count = joined.filter(
        ~is_close(F.col("before"), F.col("fraud_probability"))
    ).count()
    if mismatch_count:
        raise ContractError(
            f"run {run.model.run_id} scores {mismatch_count} rows differently once saved"
        )
