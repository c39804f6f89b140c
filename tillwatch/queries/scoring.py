"""Queries that score transactions and requests with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import requests, scoring
from tillwatch.plans import end_to_end, promotion, publishing
from tillwatch.queries import inputs
from tillwatch.queries.inputs import CANDIDATE_RUN_ID, PINNED_RUN_ID
from tillwatch.sources.lake import Lake
from tillwatch.sources.tables import Work


def validate_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved run's status: ``ok``, or the first error that prevents loading it."""
    return inputs.load_model_registry(spark, data_dir).statuses()


def score_to_gold(
    spark: SparkSession, data_dir: str, run_id: str = PINNED_RUN_ID
) -> DataFrame:
    """Score the evaluation-period transactions, then validate, publish and return Gold."""
    lake = Lake.scratch(spark, "score")
    model = inputs.model(spark, data_dir, run_id)
    return publishing.replace_scores(
        lake, inputs.later_transactions(spark, data_dir), model
    )


def score_dry_run(
    spark: SparkSession, data_dir: str, run_id: str = PINNED_RUN_ID
) -> DataFrame:
    """Count scored rows per risk band and per predicted class, without publishing."""
    model = inputs.model(spark, data_dir, run_id)
    return publishing.rehearse_scoring(
        inputs.later_transactions(spark, data_dir), model
    )


def score_full_population(
    spark: SparkSession, data_dir: str, run_id: str = PINNED_RUN_ID
) -> DataFrame:
    """Backfill scores for all accepted transactions, including historical ones."""
    lake = Lake.scratch(spark, "backfill")
    model = inputs.model(spark, data_dir, run_id)
    return publishing.backfill_scores(
        lake, inputs.silver(spark, data_dir, Work.MODERATE), model
    )


def top_risk_transactions(
    spark: SparkSession, data_dir: str, run_id: str = PINNED_RUN_ID, count: int = 10
) -> DataFrame:
    """Return the evaluation-period transactions with the highest fraud probability."""
    model = inputs.model(spark, data_dir, run_id)
    return scoring.top_risk_report(
        inputs.later_transactions(spark, data_dir), model, count
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``accepted`` flag and validation errors for each scoring request."""
    validated = requests.validate_request_log(_read_request_log(spark, data_dir))
    return validated.select(
        "request_id", requests.is_accepted().alias("accepted"), "errors"
    )


def score_requests(
    spark: SparkSession, data_dir: str, run_id: str = PINNED_RUN_ID
) -> DataFrame:
    """Score each accepted request. Responses match batch scoring for the same inputs."""
    lake = Lake.scratch(spark, "requests")
    model = inputs.model(spark, data_dir, run_id)
    return publishing.answer_requests(lake, _read_request_log(spark, data_dir), model)


def upsert_gold_scores(
    spark: SparkSession, data_dir: str, run_id: str = CANDIDATE_RUN_ID
) -> DataFrame:
    """Upsert a new run's scores into Gold and return all rows with their change type."""
    lake = Lake.scratch(spark, "upsert")
    model = inputs.model(spark, data_dir, run_id)
    publishing.import_scores(lake, inputs.read_stored_gold(spark, data_dir))
    return publishing.upsert_scores(
        lake, inputs.later_transactions(spark, data_dir), model
    ).select(
        "event_id",
        "event_time",
        "amt",
        "fraud_probability",
        "predicted_fraud",
        "risk_band",
        "model_threshold",
        "model_version",
        "change_type",
    )


def refresh_overview_incrementally(
    spark: SparkSession, data_dir: str, run_id: str = PINNED_RUN_ID
) -> DataFrame:
    """Score transactions missing from Gold and return the overview with refreshed days flagged."""
    lake = Lake.scratch(spark, "refresh")
    model = inputs.model(spark, data_dir, run_id)
    publishing.import_scores(lake, inputs.read_stored_gold(spark, data_dir))
    transactions = inputs.later_transactions(spark, data_dir, Work.LIGHT)
    return publishing.score_new_transactions(lake, transactions, model)


def bronze_to_overview(
    spark: SparkSession, data_dir: str, run_id: str = PINNED_RUN_ID
) -> DataFrame:
    """Build the overview by day and state from raw Bronze through Silver and Gold in one run."""
    lake = Lake.scratch(spark, "overview")
    model = inputs.model(spark, data_dir, run_id)
    batch = inputs.bronze_batch(spark, data_dir)
    messages = inputs.messages(spark, data_dir)
    return end_to_end.rescore_from_bronze(lake, batch, messages, model, inputs.RUN_TIME)


def promote_or_roll_back_model(
    spark: SparkSession,
    data_dir: str,
    baseline_run_id: str = PINNED_RUN_ID,
    candidate_run_id: str = CANDIDATE_RUN_ID,
) -> DataFrame:
    """Return baseline and candidate metrics, and which model was used to republish Gold."""
    lake = Lake.scratch(spark, "promotion")
    publishing.import_scores(lake, inputs.read_stored_gold(spark, data_dir))
    return promotion.promote_or_roll_back(
        lake,
        inputs.later_transactions(spark, data_dir),
        inputs.load_model_registry(spark, data_dir),
        baseline_run_id,
        candidate_run_id,
    )


def _read_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.table(spark, data_dir, "scoring_requests", Work.HEAVY)
