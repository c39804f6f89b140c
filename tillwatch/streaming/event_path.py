"""The end-to-end event pipeline as three chained streams: publish, capture and quality gate."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.functions.times import to_utc_ntz
from tillwatch.operators import delivery, events
from tillwatch.sources import bronze, text_files
from tillwatch.sources.lake import Lake
from tillwatch.streaming import capture, gate, runner

EVENT_FEED = "delivery/event_feed"


def publish_feed(
    lake: Lake, lines: DataFrame, cutoff: datetime, every: str | None = None
) -> None:
    """Parse a stream of raw lines and publish records at or after the cutoff as JSON lines."""
    routed_df = delivery.assign_ingest_path(delivery.parse_records(lines), cutoff)
    streaming_df = routed_df.filter(F.col("ingest_path") == schemas.STREAMING)
    envelopes = events.wrap_in_envelopes(
        streaming_df, to_utc_ntz(F.current_timestamp())
    ).select("body")
    writer = envelopes.writeStream.format("text").option("path", lake.path(EVENT_FEED))
    runner.run(lake, "publish", writer, every)


def process_available(lake: Lake, lines: DataFrame, cutoff: datetime) -> None:
    """Process newly delivered lines through all three streams, resuming each from its checkpoint.

    Each stream reads only files committed by the upstream one, so a restart never loses or
    duplicates an event.
    """
    publish_feed(lake, lines, cutoff)
    capture.capture_feed(
        lake, text_files.stream_envelope_files(lake.spark, lake.path(EVENT_FEED))
    )
    gate.validate_feed(lake, bronze.stream_events(lake))
