"""Serialize records into event envelopes and parse them back from broker messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.functions.identity import event_id_from_fields, has_event_id
from tillwatch.functions.json_text import is_json, parse_json_object
from tillwatch.validation import require_columns

_MESSAGE_METADATA_COLUMNS = ("message_id", "partition_id", "enqueued_time")
_UTC_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"}


def wrap_in_envelopes(records: DataFrame, published_at: Column) -> DataFrame:
    """Wrap each record in a JSON envelope, with ``published_at`` (UTC) as its ingestion time."""
    field_mapping = {
        "": "csv_index",
        **{name: name for name in schemas.TRANSACTION_FIELDS},
    }
    payload = F.struct(
        *(
            F.coalesce(field, F.lit("")).alias(key)
            for key, field in field_mapping.items()
        )
    )
    enriched_df = records.withColumns(
        {
            "event_id": event_id_from_fields(),
            "event_time": F.col("trans_date_trans_time"),
            "ingestion_time": published_at,
            "source": F.lit(schemas.DEFAULT_SOURCE),
        }
    )
    body = F.to_json(
        F.struct(*schemas.ENVELOPE_FIELDS, payload.alias("payload")), _UTC_JSON_OPTIONS
    )
    return enriched_df.select(
        "line_id", "event_id", "event_time", "source", body.alias("body")
    )


def filter_json_messages(messages: DataFrame) -> DataFrame:
    """Keep messages whose body is any valid JSON value, collapsing the body to a single line."""
    require_columns(messages, schemas.BROKER_MESSAGES.names, "the event feed")
    # Valid JSON has raw line breaks only between tokens, so replacing them with spaces is safe.
    single_line = F.replace(
        F.replace("body", F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(" ")
    )
    return messages.filter(is_json(F.col("body"))).select(
        *_MESSAGE_METADATA_COLUMNS, single_line.alias("body")
    )


def flatten(
    messages: DataFrame, fields: Sequence[str] = schemas.TRANSACTION_FIELDS
) -> DataFrame:
    """Flatten each event (a JSON object whose ``payload`` is an object) into string columns.

    Other messages are dropped. Envelope values are never read from the payload. Passing fewer
    payload ``fields`` lets the parser skip the rest.
    """
    require_columns(messages, schemas.BROKER_MESSAGES.names, "the event feed")
    envelope_schema = schemas.text(*schemas.ENVELOPE_FIELDS).add(
        "payload", schemas.text(*fields)
    )
    # Drop non-events with a generator; a row filter would be pushed down and parse the JSON twice.
    events = F.filter(
        F.array(parse_json_object(F.col("body"), envelope_schema)),
        lambda event: event["payload"].isNotNull(),
    )
    return messages.select(*_MESSAGE_METADATA_COLUMNS, F.inline(events)).select(
        *_MESSAGE_METADATA_COLUMNS, *schemas.ENVELOPE_FIELDS, "payload.*"
    )


def get_events_with_id(messages: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Return the events that have an id, whether or not they would pass the quality gate."""
    return flatten(messages, fields).filter(has_event_id())
