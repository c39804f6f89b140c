"""Jobs that ingest source files into Bronze."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.functions.times import timestamp_ntz_literal
from tillwatch.operators import delivery, events
from tillwatch.session import cached, run_concurrently
from tillwatch.sources import bronze
from tillwatch.sources.lake import Lake
from tillwatch.sources.text_files import read_envelope_files

SPLIT_RECORDS = "delivery/split"
OUTBOX = "delivery/outbox"


def land_records(lake: Lake, lines: DataFrame) -> DataFrame:
    """Overwrite the Bronze records with the parsed lines and return the written records.

    Malformed lines are quarantined in the same pass. A failed load leaves the previous one intact.
    """
    bronze.commit_lines(lake, bronze.write_lines(lake, delivery.parse_lines(lines)))
    return bronze.read_records(lake)


def split_records(lake: Lake, lines: DataFrame, cutoff: datetime) -> DataFrame:
    """Write batch, streaming and undated records to separate CSV partitions in one pass."""
    routed = delivery.assign_ingest_path(delivery.parse_records(lines), cutoff).drop(
        "event_time"
    )
    return lake.store(
        SPLIT_RECORDS, routed, "csv", ["ingest_path"], **bronze.CSV_OPTIONS
    )


def publish_events(
    lake: Lake, lines: DataFrame, cutoff: datetime, published_at: datetime
) -> DataFrame:
    """Write records at or after the cutoff to the outbox and return their event envelopes."""
    routed = delivery.assign_ingest_path(delivery.parse_records(lines), cutoff)
    envelopes = events.wrap_in_envelopes(
        routed.filter(_is_event()), timestamp_ntz_literal(published_at)
    )
    lake.replace(OUTBOX, envelopes.select("body"), "text")
    return envelopes


def land_both_paths(
    lake: Lake, lines: DataFrame, cutoff: datetime, run_time: datetime
) -> None:
    """Ingest source files into Bronze through both the batch and streaming paths.

    Records at or after the cutoff are published as events and captured; the rest, including undated
    ones, land as CSV. The outbox is written in line order so deduplication sees the source order.
    """
    bronze.require_events_from(lake, feed=False)
    with cached(
        delivery.assign_ingest_path(delivery.parse_lines(lines), cutoff)
    ) as routed:
        event_records = routed.filter(_is_event()).orderBy("line_id")
        envelopes = events.wrap_in_envelopes(
            event_records, timestamp_ntz_literal(run_time)
        )
        staged_write, _ = run_concurrently(
            lake.spark,
            lambda: bronze.write_lines(lake, routed.filter(~_is_event())),
            lambda: lake.replace(OUTBOX, envelopes.select("body"), "text"),
        )
    capture_envelope_files(lake, lake.path(OUTBOX))
    bronze.commit_lines(lake, staged_write)


def capture_envelope_files(lake: Lake, path: str) -> None:
    """Overwrite the Bronze events with the JSON lines read recursively from ``path``."""
    bronze.require_events_from(lake, feed=False)
    messages = events.filter_json_messages(read_envelope_files(lake.spark, path))
    lake.replace(
        bronze.EVENTS, messages, "json", ["partition_id"], **bronze.JSON_OPTIONS
    )


def _is_event() -> Column:
    return F.col("ingest_path") == schemas.STREAMING
