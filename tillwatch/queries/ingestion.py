"""Queries that ingest source files and broker messages into Bronze and Silver."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.functions.identity import event_id_from_fields
from tillwatch.functions.times import day_partition_value, to_wall_clock, utc_now
from tillwatch.operators import delivery, events, gate
from tillwatch.plans import compaction, end_to_end, gating, landing
from tillwatch.queries import inputs
from tillwatch.queries.inputs import RUN_TIME, STREAMING_CUTOFF
from tillwatch.sources import silver
from tillwatch.sources.lake import Lake
from tillwatch.sources.tables import Work


def land_batch_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load well-formed CSV records into Bronze as strings and read them back."""
    return landing.land_records(
        Lake.scratch(spark, "land"), _read_source_lines(spark, data_dir)
    )


def malformed_source_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed lines rejected during landing, for reporting to the data provider."""
    return delivery.malformed_lines(_read_source_lines(spark, data_dir))


def split_source_by_time(
    spark: SparkSession, data_dir: str, cutoff: datetime = STREAMING_CUTOFF
) -> DataFrame:
    """Return each source record's event time and ingest path: batch, streaming or undated."""
    routed_df = landing.split_records(
        Lake.scratch(spark, "split"), _read_source_lines(spark, data_dir), cutoff
    )
    event_time = to_wall_clock(F.col("trans_date_trans_time")).alias("event_time")
    return routed_df.select("line_id", "trans_num", event_time, "ingest_path")


def publish_events(
    spark: SparkSession, data_dir: str, cutoff: datetime = STREAMING_CUTOFF
) -> DataFrame:
    """Publish source records at or after the cutoff and return their JSON envelopes."""
    lake = Lake.scratch(spark, "publish")
    return landing.publish_events(
        lake, _read_source_lines(spark, data_dir), cutoff, utc_now()
    )


def event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive an event ID for each historical record, using the same logic as streaming events."""
    event_id = event_id_from_fields().alias("event_id")
    return inputs.table(spark, data_dir, "bronze_batch").select("row_no", event_id)


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each event into a row of string columns, without deduplicating."""
    return events.flatten(inputs.messages(spark, data_dir)).drop("enqueued_time")


def coerce_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the numeric fields of each historical record, as done during validation."""
    typed_df = gate.parse_numeric_fields(inputs.table(spark, data_dir, "bronze_batch"))
    return typed_df.select("row_no", *schemas.NUMBER_FIELDS)


def parse_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each historical record's transaction time and birth date as wall-clock timestamps."""
    return inputs.table(spark, data_dir, "bronze_batch").select(
        "row_no",
        to_wall_clock(F.col("trans_date_trans_time")).alias("event_time"),
        to_wall_clock(F.col("dob")).alias("dob"),
    )


def bronze_to_silver(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Validate both Bronze inputs and return the Silver table, deduplicated by event ID."""
    lake = Lake.scratch(spark, "gate")
    batch_df = inputs.bronze_batch(spark, data_dir)
    messages_df = inputs.messages(spark, data_dir)
    gating.rebuild_silver(lake, batch_df, messages_df, run_time)
    return silver.read_transactions(lake)


def files_to_silver(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = STREAMING_CUTOFF,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Ingest the source files into Silver and return data quality metrics per ingest path."""
    lake = Lake.scratch(spark, "ingest")
    return end_to_end.ingest_files(
        lake, _read_source_lines(spark, data_dir), cutoff, run_time
    )


def merge_into_silver(
    spark: SparkSession,
    data_dir: str,
    load_id: str = "delivery",
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Merge new events into a copy of Silver and return it with new rows flagged ``inserted``."""
    lake = Lake.scratch(spark, "merge")
    gating.import_transactions(lake, inputs.silver(spark, data_dir))
    gating.merge_delivery(lake, inputs.messages(spark, data_dir), load_id, run_time)
    return silver.read_with_lineage(lake).select(
        "event_id",
        "ingest_path",
        "event_time",
        "ingestion_time",
        "source",
        "trans_num",
        "amt",
        "is_fraud",
        (F.col("load_id") == load_id).alias("inserted"),
    )


def compact_silver(
    spark: SparkSession, data_dir: str, rows_per_file: int = 50_000
) -> DataFrame:
    """Load Silver by ingest path and day, compact it, and return each row with its file number."""
    lake = Lake.scratch(spark, "compact")
    load_id = F.concat_ws(
        "-", "ingest_path", day_partition_value(F.col("ingestion_time"))
    )
    gating.import_transactions(lake, inputs.silver(spark, data_dir), load_id)
    compaction.compact_silver(lake, rows_per_file)
    return compaction.with_file_numbers(silver.read_transactions(lake))


def _read_source_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.table(spark, data_dir, "source_lines", Work.HEAVY)
