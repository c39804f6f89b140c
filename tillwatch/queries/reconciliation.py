"""Read-only reconciliation and parity checks for the stored Gold table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators import reconciliation, sampling, scoring
from tillwatch.plans import parity, publishing
from tillwatch.queries import inputs
from tillwatch.queries.inputs import CANDIDATE_RUN_ID, PINNED_RUN_ID
from tillwatch.sources.lake import Lake
from tillwatch.sources.tables import Work


def gold_contract_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored scores against the Gold contract: unique keys and valid probabilities."""
    return reconciliation.audit_gold(inputs.read_stored_scores(spark, data_dir))


def unmatched_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event IDs found in either the evaluation set or the stored scores, but not both."""
    eval_df = inputs.later_transactions(spark, data_dir, Work.LIGHT)
    return reconciliation.find_unmatched_events(
        eval_df, inputs.read_stored_scores(spark, data_dir)
    )


def reconcile_scores(
    spark: SparkSession, data_dir: str, run_id: str = PINNED_RUN_ID
) -> DataFrame:
    """Compare stored Gold rows with scores recomputed by this run, joined on transaction number."""
    model = inputs.model(spark, data_dir, run_id)
    rescored_df = scoring.gold_rows(inputs.later_transactions(spark, data_dir), model)
    return reconciliation.reconcile(
        inputs.read_stored_gold(spark, data_dir), rescored_df
    )


def band_stratified_sample(
    spark: SparkSession,
    data_dir: str,
    size: int = 100,
    seed: int = sampling.DEFAULT_SEED,
) -> DataFrame:
    """Return a seeded sample of replayable scores, stratified to cover rare risk bands."""
    eval_df = inputs.later_transactions(spark, data_dir, Work.LIGHT)
    candidates_df = inputs.read_stored_gold(spark, data_dir).join(
        eval_df, "event_id", "left_semi"
    )
    return sampling.sample_across_bands(candidates_df, size, seed)


def replay_parity(
    spark: SparkSession,
    data_dir: str,
    run_id: str = PINNED_RUN_ID,
    sample_size: int | None = None,
) -> DataFrame:
    """Replay scored transactions as requests and compare each response with its stored score."""
    return _run_parity_check(spark, data_dir, run_id, sample_size).details.select(
        "event_id",
        "rejected",
        *_comparison_columns("probability"),
        "probability_abs_delta",
        *_comparison_columns("predicted_fraud", "risk_band"),
        *reconciliation.PARITY_CHECKS,
        "all_checks_pass",
    )


def parity_summary(
    spark: SparkSession, data_dir: str, run_id: str = PINNED_RUN_ID
) -> DataFrame:
    """Return a one-row summary of a full replay, counting rejected requests as mismatches."""
    return _run_parity_check(spark, data_dir, run_id).summary.select(
        "silver_rows",
        "gold_rows",
        "matched_event_ids",
        "unmatched_silver_ids",
        *reconciliation.PARITY_CHECKS,
        F.col("refused_rows").alias("request_errors"),
        (F.col("mismatching_rows") + F.col("refused_rows")).alias("mismatch_rows"),
        "overall_pass",
        "gold_model_versions",
        "gold_thresholds",
    )


def spot_check_release(
    spark: SparkSession,
    data_dir: str,
    run_id: str = PINNED_RUN_ID,
    sample_size: int = 1000,
) -> DataFrame:
    """Publish a release, replay a sample from each risk band, and return the parity summary.

    Batch scoring accepts rows that request validation rejects. Rejected requests are counted,
    but only successfully scored requests determine ``overall_pass``.
    """
    lake = Lake.scratch(spark, "spot-check")
    model = inputs.model(spark, data_dir, run_id)
    eval_df = inputs.later_transactions(spark, data_dir)
    published_df = publishing.replace_scores(lake, eval_df, model)
    options = parity.ParityOptions(parity.recorded_run_id(lake), sample_size)
    summary_df = parity.check_parity(
        lake, eval_df, published_df, model, options
    ).summary
    return summary_df.drop("overall_pass").withColumnRenamed(
        "answered_pass", "overall_pass"
    )


def release_parity(
    spark: SparkSession,
    data_dir: str,
    released_run_id: str = PINNED_RUN_ID,
    answering_run_ids: Sequence[str] = (PINNED_RUN_ID, CANDIDATE_RUN_ID),
) -> DataFrame:
    """Compare every row of a new release with each serving run's response, listing failed checks."""
    lake = Lake.scratch(spark, "release-parity")
    registry = inputs.load_model_registry(spark, data_dir)
    models = {
        run_id: registry.open(run_id)
        for run_id in {released_run_id, *answering_run_ids}
    }
    eval_df = inputs.later_transactions(spark, data_dir)
    published_df = publishing.replace_scores(lake, eval_df, models[released_run_id])
    options = parity.ParityOptions(parity.recorded_run_id(lake))
    replay_dfs = (
        parity.check_parity(
            lake, eval_df, published_df, models[run_id], options
        ).details
        for run_id in answering_run_ids
    )
    return reduce(DataFrame.union, replay_dfs).select(
        "answering_run_id",
        "event_id",
        "expected_run_id",
        "errors",
        *_comparison_columns(
            "probability", "predicted_fraud", "risk_band", "model_version", "threshold"
        ),
        "failed_checks",
        "outcome",
    )


def serving_path_parity(
    spark: SparkSession, data_dir: str, run_id: str = PINNED_RUN_ID
) -> DataFrame:
    """Check whether batch and request scoring agree for each evaluation transaction."""
    model = inputs.model(spark, data_dir, run_id)
    return reconciliation.compare_serving_paths(
        inputs.later_transactions(spark, data_dir), model
    )


def _comparison_columns(*names: str) -> list[str]:
    return [f"{prefix}_{name}" for name in names for prefix in ("gold", "replay")]


def _run_parity_check(
    spark: SparkSession, data_dir: str, run_id: str, sample_size: int | None = None
) -> parity.ParityEvidence:
    return parity.check_parity(
        Lake.scratch(spark, "parity"),
        inputs.later_transactions(spark, data_dir, Work.LIGHT),
        inputs.read_stored_gold(spark, data_dir),
        inputs.model(spark, data_dir, run_id),
        parity.ParityOptions(expected_run_id=run_id, sample_size=sample_size),
    )
