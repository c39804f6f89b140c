"""Streaming quality gate that validates events and quarantines duplicates across batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.functions.times import utc_now
from tillwatch.operators import gate, membership, quality, scoring
from tillwatch.operators.models import SavedModel
from tillwatch.plans import gating, publishing
from tillwatch.session import cached
from tillwatch.sources import gold, silver
from tillwatch.sources.lake import Lake, build_date_filter, partition_path
from tillwatch.streaming import runner

ALERTS = "gold/fraud_alerts"
DAILY_QUALITY = "audit/daily_feed_quality"

# Called with a batch's stored records and their load id after the batch is committed.
# A batch can be retried after a failure, so hooks must be idempotent.
BatchHook = Callable[[Lake, DataFrame, str], None]

_ALERT_SCHEMA = schemas.build_schema(
    "event_id",
    "message_id",
    "event_time",
    "merchant",
    "amt",
    "fraud_probability",
    "risk_band",
    "model_run_id",
)
_DAILY_SCHEMA = f"{silver.METRICS_SCHEMA}, last_load string, arrival_date date"
_SIMULATED_CRASH_MESSAGE = (
    "stopped on purpose between writing a batch and recording it as done"
)


def validate_feed(
    lake: Lake,
    messages: DataFrame,
    hooks: Sequence[BatchHook] = (),
    every: str | None = None,
) -> None:
    """Validate a message stream and write it to Silver, quarantine and the load audit exactly once.

    Events are deduplicated against the ids already accepted into Silver, so the stream is
    stateless. Each message is parsed once, and only ids are shuffled. Every batch is a separate
    load; a retried batch that is already committed is read back for the hooks, not written again.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_lake = Lake(batch_df.sparkSession, lake.root)
        feed_id = runner.stream_id(lake, "gate")
        snapshot = silver.current_snapshot(batch_lake)
        load_id = f"feed-{feed_id}-{batch_id}"
        if snapshot.feeds.get(feed_id, -1) >= batch_id:
            stored_df = silver.read_records(batch_lake, snapshot.folders).filter(
                F.col("load_id") == load_id
            )
        else:
            new_folders = _write_batch(batch_lake, batch_df, snapshot.folders, load_id)
            feeds = snapshot.feeds | {feed_id: batch_id}
            silver.commit(
                batch_lake,
                snapshot,
                folders=snapshot.folders + new_folders,
                feeds=feeds,
            )
            stored_df = silver.read_records(batch_lake, new_folders)
        for hook in hooks:
            hook(batch_lake, stored_df, load_id)

    runner.run(lake, "gate", messages.writeStream.foreachBatch(process_batch), every)


def simulate_crash(
    lake: Lake, messages: DataFrame, hooks: Sequence[BatchHook] = ()
) -> None:
    """Test recovery by writing the next batch and then failing, so it is retried on restart."""

    def fail(*_: object) -> None:
        raise RuntimeError(_SIMULATED_CRASH_MESSAGE)

    try:
        validate_feed(lake, messages, [*hooks, fail])
    except StreamingQueryException as error:
        if _SIMULATED_CRASH_MESSAGE not in str(error):
            raise


def append_to_gold(model: SavedModel) -> BatchHook:
    """Return a hook that scores accepted events not yet in Gold and appends them to it."""

    def append(lake: Lake, gated: DataFrame, _: str) -> None:
        release = gold.current_release(lake)
        unscored_df = membership.find_new_rows(
            _select_accepted(gated), gold.read_release(lake, release)
        )
        publishing.append_scores(lake, release, unscored_df, model)

    return append


def raise_alerts(model: SavedModel) -> BatchHook:
    """Return a hook that scores accepted events and writes an alert for each predicted fraud."""

    def write_alerts(lake: Lake, gated: DataFrame, load_id: str) -> None:
        scored_df = scoring.score(_select_accepted(gated), model)
        flagged_df = scored_df.filter(F.col("predicted_fraud") == 1)
        alerts = flagged_df.withColumnRenamed("record_id", "message_id")
        lake.replace(
            partition_path(ALERTS, load_id=load_id), alerts.select(*_ALERT_SCHEMA.names)
        )

    return write_alerts


def read_alerts(lake: Lake) -> DataFrame:
    """Read the fraud alerts from all batches."""
    return lake.read(ALERTS, _ALERT_SCHEMA).select(*_ALERT_SCHEMA.names)


def update_daily_quality(lake: Lake, gated: DataFrame, load_id: str) -> None:
    """Merge a batch into the daily quality metrics, which have one row per arrival date.

    Each row records the last load applied to it, so this hook does not count a retried batch twice.
    """
    arrival_date = quality.arrival_date()
    batch_metrics = quality.quality_metrics(gated, arrival_date)
    date_filter = build_date_filter(gated.select(arrival_date), "arrival_date")
    existing_metrics = lake.read(DAILY_QUALITY, _DAILY_SCHEMA).filter(date_filter)
    already_applied_df = existing_metrics.filter(F.col("last_load") == load_id)
    daily_metrics = (
        batch_metrics.join(already_applied_df, "arrival_date", "left_anti")
        .unionByName(existing_metrics.drop("last_load"))
        .groupBy("arrival_date")
        .agg(*(F.sum(name).alias(name) for name in quality.COUNT_COLUMNS))
        .withColumn("last_load", F.lit(load_id))
    )
    lake.replace_days(DAILY_QUALITY, quality.with_rates(daily_metrics), "arrival_date")


def read_daily_quality(lake: Lake) -> DataFrame:
    """Read the current quality metrics for each arrival date."""
    daily_metrics = lake.read(DAILY_QUALITY, _DAILY_SCHEMA)
    return daily_metrics.select("arrival_date", *daily_metrics.columns[:-2])


def _write_batch(
    lake: Lake, messages: DataFrame, existing_folders: list[str], load_id: str
) -> list[str]:
    now = utc_now()
    order_cols = ("record_id", "partition_id")
    with cached(gate.validate_records(gate.event_records(messages))) as validated_df:
        gated = gate.classify_records(
            validated_df,
            gating.read_accepted_records(lake, existing_folders),
            order_cols,
        )
        new_folders = silver.write_records(lake, silver.as_stored(gated, load_id, now))
    gating.audit_load(lake, silver.read_records(lake, new_folders), load_id, now)
    return new_folders


def _select_accepted(gated: DataFrame) -> DataFrame:
    accepted_df = gated.filter(F.col("quarantine_reason").isNull())
    labelled_df = accepted_df.withColumn("is_fraud", F.col("is_fraud").try_cast("int"))
    return labelled_df.select(*schemas.SILVER.names, "record_id")
