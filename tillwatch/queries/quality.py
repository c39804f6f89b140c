"""Data quality queries for quarantined records and their upstream producers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import gate, quality
from tillwatch.plans import gating, serving
from tillwatch.queries import inputs
from tillwatch.queries.inputs import RUN_TIME
from tillwatch.sources import silver
from tillwatch.sources.lake import Lake


def quarantine_records(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Rebuild Silver and return each quarantined record's checked values and rejection reason."""
    lake = Lake.scratch(spark, "quarantine")
    gating.rebuild_silver(lake, *_read_bronze(spark, data_dir), run_time)
    return silver.read_quarantine(lake).select(
        "ingest_path",
        "record_id",
        "event_id",
        "event_time",
        "trans_num",
        "amt",
        "lat",
        "long",
        "merch_lat",
        "merch_long",
        "is_fraud",
        "quarantine_reason",
        "quarantine_time",
    )


def dq_run_metrics(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return validation metrics per ingest path and in total; the total feeds the health view."""
    lake = Lake.scratch(spark, "audit")
    metrics_df = gating.audit_validation(lake, *_read_bronze(spark, data_dir), run_time)
    serving.open_view(lake, "pipeline_health")
    return metrics_df


def stream_only_health(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the health view for events only, so batch records do not dilute the duplicate rate."""
    lake = Lake.scratch(spark, "stream-only")
    gating.rebuild_silver(lake, None, inputs.messages(spark, data_dir), run_time)
    return serving.open_view(lake, "pipeline_health")


def rule_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per validation rule, including records quarantined by an earlier rule."""
    return quality.rule_failures(_read_all_records(spark, data_dir))


def dq_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics per merchant to trace invalid and duplicate records."""
    validated_df = quality.get_quarantine_reasons(
        _read_all_records(spark, data_dir), "merchant"
    )
    return quality.quality_metrics(validated_df, "merchant")


def replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicated events; ``distinct_payloads`` above 1 indicates conflicting payloads."""
    return quality.replayed_events(inputs.messages(spark, data_dir))


def event_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with a missing or incorrect ID, which cannot be reliably deduplicated."""
    return quality.find_invalid_event_ids(inputs.messages(spark, data_dir))


def approx_duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily duplicate rate; a spike suggests that a producer restarted."""
    return quality.estimated_duplicate_rate(inputs.messages(spark, data_dir))


def _read_bronze(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return inputs.bronze_batch(spark, data_dir), inputs.messages(spark, data_dir)


def _read_all_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return gate.all_records(*_read_bronze(spark, data_dir), RUN_TIME)
