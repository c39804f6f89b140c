"""Watermark-based deduplication of an unbounded stream with bounded state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.functions.times import epoch_micros
from tillwatch.operators import events
from tillwatch.sources.lake import Lake
from tillwatch.streaming import runner

DISTINCT_EVENTS = "bronze/distinct_events"

DEFAULT_HORIZON = "24 hours"

_SALT_BUCKETS = 1024
_MICROS_BEFORE_1970 = 719_528 * 86_400_000_000
_SCHEMA = schemas.concat_schemas(
    schemas.build_schema("message_id", "partition_id", "enqueued_time"),
    schemas.text(*schemas.ENVELOPE_FIELDS, *schemas.TRANSACTION_FIELDS),
)


def deduplicate_within_horizon(
    lake: Lake,
    messages: DataFrame,
    horizon: str = DEFAULT_HORIZON,
    every: str | None = None,
) -> None:
    """Emit each event id at most once per ``horizon``, then evict it from state.

    Messages must be in arrival order. Deduplication runs in two stages: first by event id and
    salt, to spread a hot key over many tasks, and then by event id alone on the few remaining
    rows.
    """
    # The initial watermark is the Unix epoch, so shift timestamps or pre-1970 rows would be late.
    micros_since_year_zero = epoch_micros(F.col("enqueued_time")) + _MICROS_BEFORE_1970
    deduplicated_df = (
        events.get_events_with_id(messages, schemas.TRANSACTION_FIELDS)
        .withColumn("arrived", F.timestamp_micros(micros_since_year_zero))
        .withColumn("salt", F.pmod(F.xxhash64("message_id"), _SALT_BUCKETS))
        .withWatermark("arrived", horizon)
        .dropDuplicatesWithinWatermark(["event_id", "salt"])
        .dropDuplicatesWithinWatermark(["event_id"])
        .select(*_SCHEMA.names)
    )
    writer = deduplicated_df.writeStream.format("parquet").option(
        "path", lake.path(DISTINCT_EVENTS)
    )
    runner.run(lake, "horizon", writer, every, has_state=True)


def read_distinct_events(lake: Lake) -> DataFrame:
    """Read the deduplicated events, with their fields flattened into string columns."""
    return lake.read(DISTINCT_EVENTS, _SCHEMA)
