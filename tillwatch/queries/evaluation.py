"""Evaluation queries for stored scores and saved models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.risk import REPORTED_THRESHOLDS
from tillwatch.operators import comparison, metrics, reports, scoring
from tillwatch.plans import evaluation, serving
from tillwatch.queries import inputs
from tillwatch.queries.inputs import CANDIDATE_RUN_ID, PINNED_RUN_ID
from tillwatch.sources.lake import Lake
from tillwatch.sources.tables import Work


def threshold_metrics(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[float] = REPORTED_THRESHOLDS,
) -> DataFrame:
    """Compute precision, recall and confusion counts for the stored scores at each threshold."""
    return metrics.threshold_metrics(
        inputs.read_stored_scores(spark, data_dir), thresholds
    )


def score_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ROC and precision-recall curve point for each distinct stored score."""
    return metrics.score_curve(inputs.read_stored_scores(spark, data_dir))


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC-AUC and average precision for the stored scores."""
    return metrics.ranking_metrics(inputs.read_stored_scores(spark, data_dir))


def ranking_metrics_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC-AUC and average precision per purchase category to find weak segments."""
    return metrics.ranking_metrics(
        inputs.read_stored_scores(spark, data_dir), by=["category"]
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histogram-based ROC-AUC and average precision per model version, with bounded error."""
    return metrics.binned_ranking_metrics(
        inputs.read_stored_scores(spark, data_dir), ["model_version"]
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 for the stored scores at a 0.5 threshold."""
    return metrics.classification_report(inputs.read_stored_scores(spark, data_dir))


def threshold_for_capacity(
    spark: SparkSession, data_dir: str, per_mille: Sequence[int] = (5, 10, 20, 50)
) -> DataFrame:
    """Find the lowest threshold that fits each review capacity, in alerts per 1,000 transactions."""
    return metrics.thresholds_for_capacity(
        inputs.read_stored_scores(spark, data_dir), per_mille
    )


def daily_model_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics for the published predictions by day and model version."""
    return reports.daily_model_quality(inputs.read_stored_gold(spark, data_dir))


def publish_model_metrics(
    spark: SparkSession, data_dir: str, run_id: str = PINNED_RUN_ID
) -> DataFrame:
    """Recompute all three Gold metric tables and return the classifier metrics view."""
    lake = Lake.scratch(spark, "metrics")
    model = inputs.model(spark, data_dir, run_id)
    return evaluation.publish_all_metrics(
        lake, inputs.silver(spark, data_dir, Work.HEAVY), model
    )


def served_threshold_curve(
    spark: SparkSession, data_dir: str, run_id: str = PINNED_RUN_ID
) -> DataFrame:
    """Refresh only the classifier metrics and return the precision-recall view."""
    lake = Lake.scratch(spark, "threshold-curve")
    model = inputs.model(spark, data_dir, run_id)
    scored_df = scoring.score(inputs.later_transactions(spark, data_dir), model)
    evaluation.publish_classifier_metrics(lake, scored_df)
    return serving.open_view(lake, "threshold_curve")


def boosting_round_curve(
    spark: SparkSession, data_dir: str, run_id: str = PINNED_RUN_ID, every: int = 25
) -> DataFrame:
    """Compute ranking metrics on the evaluation set by boosting round."""
    model = inputs.model(spark, data_dir, run_id)
    return comparison.learning_curve(
        inputs.later_transactions(spark, data_dir), model, every
    )


def evaluate_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's metrics on the same evaluation set, skipping runs that fail to load."""
    models = inputs.load_model_registry(spark, data_dir).loadable()
    return comparison.evaluate_models(
        inputs.later_transactions(spark, data_dir), models
    )


def risk_band_migration(
    spark: SparkSession,
    data_dir: str,
    baseline_run_id: str = PINNED_RUN_ID,
    candidate_run_id: str = CANDIDATE_RUN_ID,
) -> DataFrame:
    """Count evaluation transactions for each pair of baseline and candidate risk bands."""
    registry = inputs.load_model_registry(spark, data_dir)
    baseline = registry.open(baseline_run_id)
    candidate = registry.open(candidate_run_id)
    eval_df = inputs.later_transactions(spark, data_dir)
    return comparison.band_migration(eval_df, baseline, candidate)
