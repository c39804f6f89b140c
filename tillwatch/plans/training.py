"""Jobs that train the classifier."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillwatch.functions import risk
from tillwatch.functions.times import start_of_month
from tillwatch.operators import boosting, explanations, metrics, profiles, scoring
from tillwatch.operators.boosting import BoostingParameters
from tillwatch.operators.models import ModelRegistry, SavedModel
from tillwatch.operators.periods import evaluation_rows, training_rows
from tillwatch.session import local_table, materialize, run_concurrently
from tillwatch.sources import registry
from tillwatch.sources.lake import Lake
from tillwatch.validation import ContractError

MODEL_VERSION = "boosted-trees-v1"

_BACKTEST_SCHEMA = (
    "test_month date, training_rows bigint, training_fraud_rows bigint, test_rows bigint,"
    " test_fraud_rows bigint, roc_auc double, pr_auc double"
)


@dataclass(frozen=True)
class TrainingRun:
    """A saved run: the model reloaded from the lake and the predictions made before saving."""

    model: SavedModel
    predictions: DataFrame


@dataclass(frozen=True)
class ModelExplanation:
    """Feature importance on a sample, its highest-risk rows, and the top row's contributions."""

    importance: DataFrame
    riskiest: DataFrame
    top_contributions: DataFrame


def format_run_id(started: datetime) -> str:
    """The id of a run that started at this UTC time, such as ``20210110T000000Z``."""
    return f"{started:%Y%m%dT%H%M%SZ}"


def describe_training_data(
    lake: Lake, silver: DataFrame, started: datetime
) -> DataFrame:
    """Write the dataset summary to the run's JSON manifest and return it, without training."""
    run_id = format_run_id(started)
    registry.require_new_run(lake, run_id)
    summary = materialize(profiles.training_summary(silver, run_id))
    _write_json(lake, run_id, "manifest", summary)
    return summary


def train_classifier(
    lake: Lake,
    silver: DataFrame,
    started: datetime,
    parameters: BoostingParameters = BoostingParameters(),
    model_version: str = MODEL_VERSION,
) -> TrainingRun:
    """Train and evaluate the classifier, registering the run only after its artifacts are saved."""
    run_id = format_run_id(started)
    registry.require_new_run(lake, run_id)
    summary = materialize(profiles.training_summary(silver, run_id))
    stats = summary.first()
    if not stats.trainable:
        raise ContractError(
            "the training and the evaluation set must each hold both classes"
        )

    classifier = boosting.fit_classifier(
        training_rows(silver),
        stats.training_fraud_rows,
        stats.training_non_fraud_rows,
        parameters,
    )
    predictions = lake.store(
        registry.artifact_table(run_id, "predictions"),
        _prediction_rows(boosting.predict(classifier, evaluation_rows(silver))),
    )

    manifest = summary.withColumns(
        {
            "created_at_utc": F.lit(f"{started.isoformat()}+00:00"),
            "model_version": F.lit(model_version),
            "model_parameters": F.struct(
                *(
                    F.lit(value).alias(name)
                    for name, value in asdict(parameters).items()
                )
            ),
            "default_report_threshold": F.lit(risk.DECISION_THRESHOLD),
        }
    )
    _write_json(lake, run_id, "manifest", manifest)
    run_metadata = manifest.select(
        "run_id",
        "model_version",
        F.to_json(F.struct("*")).alias("manifest"),
        F.col("features").alias("model_features"),
        F.lit(0.0).alias("base_margin"),
    )
    trees = boosting.export_trees(lake.spark, classifier, run_id)

    model = ModelRegistry(run_metadata, trees).open(run_id)
    labelled = predictions.withColumnRenamed("y_true", "is_fraud")
    reports = {
        "metrics": metrics.classifier_metrics(labelled),
        "class_report": metrics.classification_report(labelled),
        "gain_importance": explanations.split_gain_importance(model),
    }
    write_tasks = [
        partial(_write_json, lake, run_id, name, df) for name, df in reports.items()
    ]
    run_concurrently(lake.spark, *write_tasks)
    registry.register(lake, run_id, run_metadata, trees)
    return TrainingRun(registry.from_lake(lake).open(run_id), predictions)


def explain_model(
    lake: Lake,
    silver: DataFrame,
    model: SavedModel,
    sample_size: int = explanations.EXPLAINED_SAMPLE_ROWS,
) -> ModelExplanation:
    """Explain a model on a seeded evaluation sample and save the results as run artifacts."""
    sample = explanations.sample_for_explanation(evaluation_rows(silver), sample_size)
    artifacts = {
        "shap_importance": explanations.importance(sample, model),
        "riskiest_sampled": scoring.top_risk_report(sample, model),
        "top_contributions": explanations.explain_riskiest(sample, model),
    }
    write_tasks = [
        partial(lake.store, registry.artifact_table(model.run_id, name), df)
        for name, df in artifacts.items()
    ]
    return ModelExplanation(*run_concurrently(lake.spark, *write_tasks))


def backtest(
    silver: DataFrame,
    months: int = 3,
    parameters: BoostingParameters = BoostingParameters(),
) -> DataFrame:
    """Run an expanding-window backtest over the last ``months`` months with data.

    The folds are independent and run concurrently, each on an equal share of the cores.
    """
    spark = silver.sparkSession
    month = start_of_month(F.col("event_time"))
    monthly_counts = sorted(
        silver.filter(month.isNotNull())
        .groupBy(month.alias("test_month"))
        .agg(
            F.count("*").alias("test_rows"), F.sum("is_fraud").alias("test_fraud_rows")
        )
        .collect()
    )
    folds = monthly_counts[-months:]

    def evaluate_fold(fold: Row) -> dict:
        train_months = [
            row for row in monthly_counts if row.test_month < fold.test_month
        ]
        num_rows = sum(row.test_rows for row in train_months)
        num_fraud = sum(row.test_fraud_rows for row in train_months)
        result = fold.asDict() | {
            "training_rows": num_rows,
            "training_fraud_rows": num_fraud,
        }
        if not (0 < num_fraud < num_rows and 0 < fold.test_fraud_rows < fold.test_rows):
            return result
        train_set = silver.filter(month < fold.test_month)
        classifier = boosting.fit_classifier(
            train_set, num_fraud, num_rows - num_fraud, parameters, 1 / len(folds)
        )
        predictions = boosting.predict(
            classifier, silver.filter(month == fold.test_month)
        )
        scores = materialize(predictions.select("fraud_probability", "is_fraud"))
        return result | metrics.ranking_metrics(scores).first().asDict()

    results = run_concurrently(spark, *(partial(evaluate_fold, fold) for fold in folds))
    return local_table(spark, results, _BACKTEST_SCHEMA)


def _prediction_rows(scored: DataFrame) -> DataFrame:
    probability = F.col("fraud_probability")
    return scored.select(
        "event_id",
        "event_time",
        F.col("is_fraud").alias("y_true"),
        probability,
        *(
            risk.predicted_class(probability, t).alias(f"prediction_at_{t * 100:03.0f}")
            for t in risk.REPORTED_THRESHOLDS
        ),
    )


def _write_json(lake: Lake, run_id: str, name: str, rows: DataFrame) -> None:
    lake.replace(
        registry.artifact_table(run_id, name), rows, "json", ignoreNullFields="false"
    )
