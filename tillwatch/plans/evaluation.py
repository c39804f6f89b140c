"""Jobs that evaluate the models and publish metrics for reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillwatch.operators import anomalies, explanations, metrics, scoring
from tillwatch.operators.anomalies import ForestParameters
from tillwatch.operators.models import SavedModel
from tillwatch.operators.periods import evaluation_rows, training_rows
from tillwatch.plans import serving
from tillwatch.session import materialize, run_concurrently
from tillwatch.sources import gold, registry, versions
from tillwatch.sources.lake import Lake


def find_anomalies(
    silver: DataFrame, params: ForestParameters = ForestParameters()
) -> DataFrame:
    """Fit a forest on the training set and score evaluation rows whose features are all finite."""
    return anomalies.fit_forest(training_rows(silver), params).score(
        evaluation_rows(silver)
    )


def refit_forest(lake: Lake, silver: DataFrame, params: ForestParameters) -> None:
    """Fit a forest on the training set and save it as the lake's anomaly detector."""
    registry.save_forest(lake, anomalies.fit_forest(training_rows(silver), params))


def publish_anomalies(lake: Lake, silver: DataFrame) -> DataFrame:
    """Recompute anomaly scores with the saved forest, replace the stored table and return it."""
    scores = registry.load_forest(lake).score(evaluation_rows(silver))
    return lake.store(gold.ANOMALY_SCORES, scores.select(*anomalies.ANOMALY_COLUMNS))


def publish_all_metrics(
    lake: Lake,
    silver: DataFrame,
    model: SavedModel,
    forest_params: ForestParameters = ForestParameters(),
) -> DataFrame:
    """Replace the three Gold metric tables, create their views and return the classifier view."""
    evaluation_df = evaluation_rows(silver)
    classifier_metrics, *_ = run_concurrently(
        lake.spark,
        lambda: publish_classifier_metrics(lake, scoring.score(evaluation_df, model)),
        lambda: publish_anomaly_metrics(lake, find_anomalies(silver, forest_params)),
        lambda: publish_feature_importance(lake, evaluation_df, model),
    )
    return classifier_metrics


def publish_classifier_metrics(lake: Lake, scored: DataFrame) -> DataFrame:
    """Compute classifier metrics from ``scored``, replace the stored table and return its view."""
    scores = materialize(scored.select("fraud_probability", "is_fraud"))
    versions.replace_table(
        lake, gold.CLASSIFIER_METRICS, metrics.classifier_metrics(scores)
    )
    return serving.open_view(lake, "classifier_metrics")


def publish_anomaly_metrics(lake: Lake, scored: DataFrame) -> DataFrame:
    """Replace the anomaly metrics with rows of ``metric`` and ``value``, and return their view."""
    summary = anomalies.evaluate_anomalies(scored)
    metric_rows = summary.unpivot([], summary.columns, "metric", "value")
    versions.replace_table(lake, gold.ANOMALY_METRICS, metric_rows)
    return serving.open_view(lake, "anomaly_metrics")


def publish_feature_importance(
    lake: Lake, transactions: DataFrame, model: SavedModel
) -> DataFrame:
    """Compute feature importance on a seeded sample, replace the table and return its view."""
    importance = explanations.importance(
        explanations.sample_for_explanation(transactions), model
    )
    versions.replace_table(lake, gold.FEATURE_IMPORTANCE, importance)
    return serving.open_view(lake, "shap_feature_importance")
