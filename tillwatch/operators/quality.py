"""Data quality metrics for ingested records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.functions.identity import (
    IDENTITY_FIELDS,
    event_id_from_fields,
    has_event_id,
)
from tillwatch.functions.numbers import ratio_or_zero
from tillwatch.functions.sketches import sketch_salt
from tillwatch.functions.times import (
    start_of_hour,
    to_wall_clock,
    timestamp_ntz_literal,
)
from tillwatch.operators import events, gate
from tillwatch.operators.reshape import aggregate_rows
from tillwatch.session import materialize

ALL_PATHS = "all"
COUNT_COLUMNS = ("rows_received", "rows_valid", "rows_quarantined", "duplicate_rows")

# 2^16 registers take 32 KB per day and give a standard error of 0.4 percent.
_SKETCH_BITS = 16


def arrival_date() -> Column:
    """Return the date on which the broker enqueued a message."""
    return F.col("enqueued_time").cast("date").alias("arrival_date")


def get_quarantine_reasons(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each record's ``quarantine_reason``, keeping only gate columns and ``extra_cols``."""
    required_cols = ("event_id", "broken_rule", *gate.POSITION_COLUMNS, *extra_cols)
    validated_df = materialize(gate.validate_records(records).select(*required_cols))
    return gate.mark_duplicates(validated_df, gate.find_first_occurrences(validated_df))


def quality_metrics(validated_df: DataFrame, *by: Column | str) -> DataFrame:
    """Count received, valid, quarantined and duplicate records per group, and add their rates."""
    return with_rates(validated_df.groupBy(*by).agg(*_count_aggregates(F.lit(True))))


def quality_metrics_by_path(validated_df: DataFrame) -> DataFrame:
    """Compute quality metrics per ingest path and for ``all``, including paths with no records."""
    path_filters = {path: F.col("ingest_path") == path for path in schemas.INGEST_PATHS}
    path_filters[ALL_PATHS] = F.lit(True)
    rows = [
        [F.lit(path).alias("ingest_path"), *_count_aggregates(cond)]
        for path, cond in path_filters.items()
    ]
    return with_rates(aggregate_rows(validated_df, rows))


def quality_metrics_for_run(validated_df: DataFrame, run_time: datetime) -> DataFrame:
    """Return :func:`quality_metrics_by_path` with a ``run_time`` column."""
    metrics_df = quality_metrics_by_path(validated_df)
    run_time_col = timestamp_ntz_literal(run_time).alias("run_time")
    return metrics_df.select("ingest_path", run_time_col, *metrics_df.columns[1:])


def with_rates(counts_df: DataFrame) -> DataFrame:
    """Add ``duplicate_rate`` and ``dq_pass_rate``; both are 0 if no records were received."""
    rows_received = F.col("rows_received")
    return counts_df.withColumns(
        {
            "duplicate_rate": ratio_or_zero(F.col("duplicate_rows"), rows_received),
            "dq_pass_rate": ratio_or_zero(F.col("rows_valid"), rows_received),
        }
    )


def rule_failures(records: DataFrame) -> DataFrame:
    """Count the records that fail each validation rule, and those that fail it first, per path."""
    rules = gate.validation_rules()
    results_df = gate.validate_records(records).withColumns(rules)

    def build_row(path: str, rule: str) -> list[Column]:
        path_filter = F.col("ingest_path") == path
        return [
            F.lit(path).alias("ingest_path"),
            F.lit(rule).alias("rule_name"),
            F.count_if(path_filter & F.col(rule)).alias("failing_rows"),
            F.count_if(path_filter & (F.col("broken_rule") == rule)).alias(
                "quarantined_rows"
            ),
        ]

    return aggregate_rows(
        results_df, [build_row(p, rule) for p in schemas.INGEST_PATHS for rule in rules]
    )


def replayed_events(messages: DataFrame) -> DataFrame:
    """Summarize each duplicated event id: delivery count, enqueue times and distinct payloads.

    Payloads are compared by their SHA-256, so only digests are shuffled.
    """
    fields = schemas.TRANSACTION_FIELDS
    return (
        events.get_events_with_id(messages, fields)
        .withColumn("payload", F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256)))
        .groupBy("event_id")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("partition_id").alias("partition_count"),
            F.min("enqueued_time").alias("first_enqueued"),
            F.max("enqueued_time").alias("last_enqueued"),
            F.count_distinct("payload").alias("distinct_payloads"),
        )
        .filter(F.col("copies") > 1)
    )


def find_invalid_event_ids(messages: DataFrame) -> DataFrame:
    """Return events whose id is missing or does not match the hash of their identity fields."""
    return (
        events.flatten(messages, IDENTITY_FIELDS)
        .select(
            "message_id",
            "event_id",
            event_id_from_fields().alias("expected_event_id"),
            F.when(has_event_id(), "mismatch").otherwise("missing").alias("finding"),
        )
        .filter(~F.col("event_id").eqNullSafe(F.col("expected_event_id")))
    )


def estimated_duplicate_rate(messages: DataFrame) -> DataFrame:
    """Estimate the duplicate id rate per arrival date using a HyperLogLog sketch."""
    approx_distinct = F.least(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.sum("size")
    )
    return (
        events.get_events_with_id(messages)
        .withColumn("pool", sketch_salt())
        .groupBy(arrival_date(), "pool")
        .agg(
            F.count("*").alias("size"),
            F.hll_sketch_agg("event_id", _SKETCH_BITS).alias("sketch"),
        )
        .groupBy("arrival_date")
        .agg(
            F.sum("size").alias("event_count"),
            F.greatest(approx_distinct, F.lit(1)).alias("distinct_ids"),
        )
        .withColumn("duplicate_rate", 1 - F.col("distinct_ids") / F.col("event_count"))
    )


def ingestion_lag(messages: DataFrame, late_after_seconds: float) -> DataFrame:
    """Summarize event-to-ingestion lag per event-time hour. Supports streaming DataFrames."""
    event_time, ingestion_time = (
        to_wall_clock(F.col(name)) for name in ("event_time", "ingestion_time")
    )
    timestamps_df = events.flatten(messages, ()).select(
        event_time.alias("bought"), ingestion_time.alias("sent")
    )
    lag = F.col("lag")
    return (
        timestamps_df.dropna()
        .select(
            start_of_hour(F.col("bought")).alias("hour_start"),
            (F.col("sent") - F.col("bought"))
            .cast("decimal(18,6)")
            .cast("double")
            .alias("lag"),
        )
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(lag < 0).alias("early_events"),
            F.count_if(lag > late_after_seconds).alias("late_events"),
            F.avg(lag).alias("mean_lag_seconds"),
            F.max(lag).alias("max_lag_seconds"),
        )
    )


def _count_aggregates(row_filter: Column) -> list[Column]:
    reason = F.col("quarantine_reason")
    conditions = (
        F.lit(True),
        reason.isNull(),
        reason.isNotNull(),
        reason == gate.DUPLICATE,
    )
    return [
        F.count_if(row_filter & cond).alias(name)
        for name, cond in zip(COUNT_COLUMNS, conditions)
    ]
