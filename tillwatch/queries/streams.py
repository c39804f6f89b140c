"""Streaming jobs that process all available data in a table and return their persisted output."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.times import epoch_micros
from tillwatch.operators import periods, profiles, scoring
from tillwatch.plans import gating, publishing
from tillwatch.queries import inputs
from tillwatch.session import run_concurrently
from tillwatch.sources import bronze, gold, silver
from tillwatch.sources.lake import Lake
from tillwatch.sources.tables import Tables, Work
from tillwatch.streaming import capture, event_path, gate, horizon, monitors
from tillwatch.streaming.replay import replay_for_recovery_drill, replay_in_order


def capture_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture each valid JSON message into Bronze as a single line and return the lines."""
    lake = Lake.scratch(spark, "capture")
    capture.capture_feed(
        lake, Tables(spark, data_dir).stream("broker_messages", Work.HEAVY)
    )
    captured = bronze.read_events(lake)
    return captured.select("message_id", "partition_id", F.col("body").alias("line"))


def stream_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from the event feed alone, using the streaming quality gate."""
    return silver.read_transactions(_build_validated_lake(spark, data_dir))


def stream_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's destination after the quality gate crashes and replays its last batch."""
    lake = Lake.scratch(spark, "recovery")
    feed = replay_for_recovery_drill(
        Tables(spark, data_dir), "broker_messages", F.col("message_id")
    )
    for batch_index, messages in enumerate(feed):
        if batch_index == 0:
            gate.simulate_crash(lake, messages)
        gate.validate_feed(lake, messages)
    accepted = silver.read_with_lineage(lake).withColumn("destination", F.lit("silver"))
    quarantined = silver.read_quarantine(lake).withColumn(
        "destination", F.lit("quarantine")
    )
    return accepted.unionByName(quarantined, allowMissingColumns=True).select(
        F.col("record_id").alias("message_id"),
        "event_id",
        "destination",
        "quarantine_reason",
    )


def stream_publish_capture_gate(
    spark: SparkSession, data_dir: str, cutoff: datetime = inputs.STREAMING_CUTOFF
) -> DataFrame:
    """Run the event pipeline with a mid-stream restart and count records by event and outcome."""
    lake = Lake.scratch(spark, "event-path")
    tables = Tables(spark, data_dir)
    for lines in replay_for_recovery_drill(
        tables, "source_lines", F.xxhash64("line_id")
    ):
        event_path.process_available(lake, lines, cutoff)
    records = silver.read_records(lake, silver.current_snapshot(lake).folders)
    outcome = F.coalesce("quarantine_reason", "verdict").alias("outcome")
    event_cols = (
        F.first(name).alias(name)
        for name in ("event_time", "cc_num", "merchant", "amt")
    )
    return records.groupBy("event_id", outcome).agg(
        F.count("*").alias("copies"), *event_cols
    )


def stream_to_gold(
    spark: SparkSession, data_dir: str, run_id: str = inputs.PINNED_RUN_ID
) -> DataFrame:
    """Validate the feed against preloaded Silver and return Gold, marking new rows ``appended``."""
    lake = Lake.scratch(spark, "feed-to-gold")
    model = inputs.model(spark, data_dir, run_id)
    _, initial_release = run_concurrently(
        spark,
        lambda: gating.import_transactions(lake, inputs.silver(spark, data_dir)),
        lambda: publishing.import_scores(
            lake, inputs.read_stored_gold(spark, data_dir)
        ),
    )
    for messages in _replay_messages(spark, data_dir):
        gate.validate_feed(lake, messages, [gate.append_to_gold(model)])
    return gold.read_parts(lake, gold.current_release(lake).parts).select(
        "event_id",
        "event_time",
        "ingestion_time",
        "trans_num",
        "state",
        "amt",
        "is_fraud",
        "fraud_probability",
        "predicted_fraud",
        "risk_band",
        "model_threshold",
        "model_version",
        (F.col("write_id") != initial_release.release_id).alias("appended"),
    )


def stream_dq_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming data quality metrics by arrival date."""
    return gate.read_daily_quality(
        _build_validated_lake(spark, data_dir, [gate.update_daily_quality])
    )


def stream_fraud_alerts(
    spark: SparkSession, data_dir: str, run_id: str = inputs.PINNED_RUN_ID
) -> DataFrame:
    """Return one alert per accepted event flagged by the model. Replays are idempotent."""
    alert_hook = gate.raise_alerts(inputs.model(spark, data_dir, run_id))
    return gate.read_alerts(_build_validated_lake(spark, data_dir, [alert_hook]))


def stream_dedup_within_horizon(
    spark: SparkSession, data_dir: str, dedup_horizon: str = horizon.DEFAULT_HORIZON
) -> DataFrame:
    """Count how often each event ID is emitted when deduplicating within a time horizon."""
    lake = Lake.scratch(spark, "horizon")
    arrival_micros = epoch_micros(F.col("enqueued_time"))
    for messages in replay_in_order(
        Tables(spark, data_dir), "broker_messages", arrival_micros
    ):
        horizon.deduplicate_within_horizon(lake, messages, dedup_horizon)
    return (
        horizon.read_distinct_events(lake)
        .groupBy("event_id")
        .agg(F.count("*").alias("emitted"))
    )


def stream_ingestion_lag(
    spark: SparkSession,
    data_dir: str,
    late_after_seconds: float = monitors.LATE_AFTER_SECONDS,
) -> DataFrame:
    """Return the lag from event time to ingestion time, aggregated by event hour."""
    messages = Tables(spark, data_dir).stream("broker_messages", Work.HEAVY)
    return monitors.maintain_lag_metrics(
        Lake.scratch(spark, "lag"), messages, late_after_seconds
    )


def stream_executive_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the overview by day and state from a stream of scored transactions."""
    scores = scoring.to_gold_schema(Tables(spark, data_dir).stream("published_scores"))
    return monitors.maintain_overview(Lake.scratch(spark, "live-overview"), scores)


def stream_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily feature means in the evaluation period with the training baseline."""
    baseline = profiles.training_means(inputs.silver(spark, data_dir))
    eval_stream = periods.evaluation_rows(
        Tables(spark, data_dir).stream("silver_transactions")
    )
    return monitors.maintain_drift_metrics(
        Lake.scratch(spark, "live-drift"), eval_stream, baseline
    )


def _replay_messages(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    return replay_in_order(
        Tables(spark, data_dir), "broker_messages", F.col("message_id")
    )


def _build_validated_lake(
    spark: SparkSession, data_dir: str, batch_hooks: Sequence[gate.BatchHook] = ()
) -> Lake:
    lake = Lake.scratch(spark, "feed-gate")
    for messages in _replay_messages(spark, data_dir):
        gate.validate_feed(lake, messages, batch_hooks)
    return lake
