"""Data quality gate shared by the batch and streaming ingest paths.

A *record* is a transaction as string fields, plus its envelope values and its position in the
input. Records are validated individually and then deduplicated by event id, which gives each at
most one ``quarantine_reason``. Records without one form the Silver table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.functions.identity import event_id_from_fields, has_event_id
from tillwatch.functions.numbers import (
    to_number,
    total,
    whole_or_null,
    is_within_magnitude,
)
from tillwatch.functions.times import to_wall_clock, timestamp_ntz_literal
from tillwatch.operators import events, membership
from tillwatch.schemas import (
    ENVELOPE_FIELDS,
    NUMBER_FIELDS,
    TIME_FIELDS,
    TRANSACTION_FIELDS,
)
from tillwatch.session import materialize
from tillwatch.validation import require_columns

DUPLICATE = "duplicate_event_id"

# Unique key per record. Its sort order decides which duplicate is first ("batch" < "streaming").
POSITION_COLUMNS = ("ingest_path", "partition_id", "record_id")

MAX_BROADCAST_BYTES = 128 * 1024 * 1024

_RECORD_COLUMNS = (
    *POSITION_COLUMNS,
    "enqueued_time",
    *ENVELOPE_FIELDS,
    *TRANSACTION_FIELDS,
)


def validation_rules() -> dict[str, Column]:
    """Map each quarantine reason to its failure condition, in order of precedence."""
    return {
        "missing_event_id": ~has_event_id(),
        "missing_amount": F.col("amt").isNull(),
        "negative_amount": F.coalesce(F.col("amt") < 0, F.lit(False)),
        "invalid_latitude": ~is_within_magnitude(F.col("lat"), 90),
        "invalid_longitude": ~is_within_magnitude(F.col("long"), 180),
        "invalid_merchant_latitude": ~is_within_magnitude(F.col("merch_lat"), 90),
        "invalid_merchant_longitude": ~is_within_magnitude(F.col("merch_long"), 180),
        "invalid_fraud_flag": ~F.coalesce(
            F.col("is_fraud").isin(0.0, 1.0), F.lit(False)
        ),
    }


def batch_records(bronze_df: DataFrame, run_time: datetime) -> DataFrame:
    """Convert Bronze batch rows to records, adding the envelope values a producer would set."""
    require_columns(bronze_df, schemas.BRONZE_BATCH.names, "the Bronze batch table")
    return bronze_df.withColumns(
        {
            "ingest_path": F.lit(schemas.BATCH),
            "partition_id": F.lit(0),
            "record_id": F.col("row_no"),
            "enqueued_time": timestamp_ntz_literal(run_time),
            "event_id": event_id_from_fields(),
            "event_time": F.col("trans_date_trans_time"),
            "ingestion_time": F.lit(run_time.isoformat()),
            "source": F.lit(schemas.DEFAULT_SOURCE),
        }
    ).select(*_RECORD_COLUMNS)


def event_records(messages: DataFrame) -> DataFrame:
    """Convert broker messages to records, dropping messages that are not events."""
    position_cols = {
        "ingest_path": F.lit(schemas.STREAMING),
        "record_id": F.col("message_id"),
    }
    return events.flatten(messages).withColumns(position_cols).select(*_RECORD_COLUMNS)


def all_records(
    bronze_df: DataFrame, messages: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the union of the batch and streaming records."""
    return batch_records(bronze_df, run_time).unionByName(event_records(messages))


def parse_numeric_fields(records: DataFrame) -> DataFrame:
    """Parse the numeric fields. Unparseable values become null."""
    parsed_df = records.withColumns(
        {name: to_number(F.col(name)) for name in NUMBER_FIELDS}
    )
    return parsed_df.withColumn("unix_time", whole_or_null(F.col("unix_time")))


def validate_records(records: DataFrame) -> DataFrame:
    """Cast each record's fields and add ``broken_rule``, the first validation rule it fails.

    Invalid records keep the raw strings of the cast fields in ``received`` for later repair.
    """
    failed_rule = F.coalesce(
        *(F.when(condition, rule) for rule, condition in validation_rules().items())
    )
    return (
        parse_numeric_fields(
            records.withColumn("received", F.struct(*NUMBER_FIELDS, *TIME_FIELDS))
        )
        .withColumns({name: to_wall_clock(F.col(name)) for name in TIME_FIELDS})
        .withColumns({"dob": F.col("dob").cast("date"), "broken_rule": failed_rule})
        .withColumn("received", F.when(~is_valid(), F.col("received")))
    )


def is_valid() -> Column:
    """Return whether a validated record passed every validation rule."""
    return F.col("broken_rule").isNull()


def find_first_occurrences(
    validated_df: DataFrame, order_cols: Sequence[str] = POSITION_COLUMNS
) -> DataFrame:
    """Return each event id's valid record count (``copies``) and first position (``winner``).

    The position is a struct of ``order_cols``. An invalid record never blocks a later valid one.
    Ranking in a window would skew a heavily replayed id into one task, whereas an aggregate
    combines duplicates before the shuffle.
    """
    grouped_by_id = validated_df.filter(is_valid()).groupBy("event_id")
    return grouped_by_id.agg(
        F.min(F.struct(*order_cols)).alias("winner"), F.count("*").alias("copies")
    )


def mark_duplicates(validated_df: DataFrame, first_seen_df: DataFrame) -> DataFrame:
    """Set ``quarantine_reason`` on all but the valid records matching a first-seen ``winner``.

    The join key is the unique record position, so duplicate ids cannot skew the join.
    """
    position = F.struct(*first_seen_df.schema["winner"].dataType.names)
    first_position = F.col("winner")
    joined_df = validated_df.join(
        first_seen_df.select(first_position).hint("shuffle_hash"),
        position == first_position,
        "left",
    )
    return with_quarantine_reason(
        joined_df, is_valid() & first_position.isNotNull()
    ).drop("winner")


def classify_records(
    validated_df: DataFrame,
    existing_df: DataFrame | None = None,
    order_cols: Sequence[str] = POSITION_COLUMNS,
) -> DataFrame:
    """Set ``quarantine_reason`` on invalid and duplicate records, shuffling few or no full rows.

    A first pass over ids and positions finds the duplicate ids: those already in ``existing_df``
    or with more than one valid record. All other records are classified by validation alone. The
    duplicate ids are broadcast if they fit; otherwise a Bloom filter of them selects the records
    that go through :func:`mark_duplicates`.
    """
    first_seen_df = find_first_occurrences(validated_df, order_cols)
    first_position = F.col("winner")
    if existing_df is not None:
        first_seen_df = materialize(first_seen_df)
        existing_ids_df = membership.prefilter_for_join(
            existing_df.select("event_id", F.lit(True).alias("taken")), first_seen_df
        )
        first_seen_df = first_seen_df.join(
            existing_ids_df.distinct(), "event_id", "left"
        )
        first_seen_df = first_seen_df.withColumn(
            "winner", F.when(F.col("taken").isNull(), first_position)
        )
    duplicate_id = F.when(
        first_position.isNull() | (F.col("copies") > 1), F.col("event_id")
    )
    id_hash = F.xxhash64("event_id")
    first_seen_df = materialize(
        first_seen_df.select(
            duplicate_id.alias("id"), id_hash.alias("hash"), first_position
        )
    )
    duplicate_ids_df = first_seen_df.filter(F.col("id").isNotNull())

    if (
        duplicate_ids_df.select(total(F.octet_length("id") + 64)).first()[0]
        <= MAX_BROADCAST_BYTES
    ):
        lookup_df = F.broadcast(duplicate_ids_df.select("id", first_position))
        joined_df = validated_df.join(
            lookup_df, F.col("event_id") == F.col("id"), "left"
        )
        is_first = F.col("id").isNull() | first_position.eqNullSafe(
            F.struct(*order_cols)
        )
        return with_quarantine_reason(joined_df, is_valid() & is_first).drop(
            "id", "winner"
        )

    bloom_filter = membership.build_bloom_filter(duplicate_ids_df, F.col("hash"))
    probed_df = membership.with_bloom_match(
        validated_df, id_hash, bloom_filter, "suspect"
    )
    first_seen_df = membership.with_bloom_match(
        first_seen_df, F.col("hash"), bloom_filter, "suspect"
    )
    maybe_duplicate = is_valid() & F.col("suspect")
    non_duplicate_df = with_quarantine_reason(
        probed_df.filter(~maybe_duplicate), is_valid()
    )
    return non_duplicate_df.union(
        mark_duplicates(
            probed_df.filter(maybe_duplicate), first_seen_df.filter("suspect")
        )
    ).drop("suspect")


def with_quarantine_reason(validated_df: DataFrame, is_accepted: Column) -> DataFrame:
    """Add ``quarantine_reason``: null if accepted, otherwise the failed rule or ``DUPLICATE``."""
    reason = F.coalesce("broken_rule", F.lit(DUPLICATE))
    return validated_df.withColumn("quarantine_reason", F.when(~is_accepted, reason))
