"""Incrementally updated monitoring aggregates.

Each is a streaming aggregate without a watermark, so a late row updates its own day regardless of
age; the state has one entry per group, not per row. Each batch emits the new totals of the groups
it changed, so writes are idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators import profiles, quality, reports
from tillwatch.session import cached
from tillwatch.sources.lake import Lake
from tillwatch.streaming import runner

LIVE_OVERVIEW = "gold/live_overview"
DAILY_DRIFT = "audit/daily_feature_drift"
HOURLY_LAG = "audit/hourly_ingestion_lag"

LATE_AFTER_SECONDS = 3600


def maintain_overview(
    lake: Lake, scores: DataFrame, every: str | None = None
) -> DataFrame:
    """Maintain the overview by day and state from a stream of Gold rows, and return it."""
    return _maintain_aggregate(
        lake, LIVE_OVERVIEW, reports.overview(scores), ["state"], every
    )


def maintain_drift_metrics(
    lake: Lake,
    transactions: DataFrame,
    baseline: Mapping[str, float | None],
    every: str | None = None,
) -> DataFrame:
    """Maintain and return the daily drift of feature means from the training baseline."""
    drift_metrics = profiles.daily_drift(transactions, baseline)
    return _maintain_aggregate(lake, DAILY_DRIFT, drift_metrics, ["feature"], every)


def maintain_lag_metrics(
    lake: Lake,
    messages: DataFrame,
    late_after_seconds: float = LATE_AFTER_SECONDS,
    every: str | None = None,
) -> DataFrame:
    """Maintain and return the ingestion lag (purchase time to send time) by purchase hour."""
    hourly_lag_df = quality.ingestion_lag(messages, late_after_seconds)
    dated_df = hourly_lag_df.withColumn(
        "transaction_date", F.col("hour_start").cast("date")
    )
    return _maintain_aggregate(lake, HOURLY_LAG, dated_df, ["hour_start"], every).drop(
        "transaction_date"
    )


def _maintain_aggregate(
    lake: Lake,
    table: str,
    aggregate_df: DataFrame,
    key_cols: Sequence[str],
    every: str | None,
) -> DataFrame:
    def upsert(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df) as changes:
            Lake(batch_df.sparkSession, lake.root).upsert_days(
                table, changes, "transaction_date", key_cols
            )

    writer = aggregate_df.writeStream.outputMode("update").foreachBatch(upsert)
    runner.run(lake, table, writer, every, has_state=True)
    return lake.read(table, aggregate_df.schema).select(*aggregate_df.columns)
