"""Column names and types of every table that the library reads or writes."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BATCH = "batch"
STREAMING = "streaming"
UNDATED = "undated"
INGEST_PATHS = (BATCH, STREAMING)

DEFAULT_SOURCE = "simulated_transactions"

# Card transaction fields, in source CSV column order.
TRANSACTION_FIELDS = (
    "trans_date_trans_time",
    "cc_num",
    "merchant",
    "category",
    "amt",
    "first",
    "last",
    "gender",
    "street",
    "city",
    "state",
    "zip",
    "lat",
    "long",
    "city_pop",
    "dob",
    "trans_num",
    "unix_time",
    "merch_lat",
    "merch_long",
    "is_fraud",
)

# Metadata fields of the event envelope that wraps a transaction payload.
ENVELOPE_FIELDS = ("event_id", "event_time", "ingestion_time", "source")

# Fields that the quality gate parses as numbers and as dates or timestamps.
NUMBER_FIELDS = (
    "amt",
    "lat",
    "long",
    "merch_lat",
    "merch_long",
    "city_pop",
    "unix_time",
    "is_fraud",
)
TIME_FIELDS = ("event_time", "ingestion_time", "dob")

# Model features. Saved trees reference them by index, so the order must not change.
PASSTHROUGH_FEATURES = ("amt", "city_pop", "lat", "long", "merch_lat", "merch_long")
DERIVED_FEATURES = (
    "transaction_hour",
    "day_of_week",
    "month",
    "customer_age",
    "distance_km",
)
FEATURES = PASSTHROUGH_FEATURES + DERIVED_FEATURES
FEATURE_INPUTS = ("event_time", "dob", *PASSTHROUGH_FEATURES)

# Published columns of a scored transaction, in order. The card number is excluded.
GOLD_COLUMNS = (
    "trans_num",
    "event_id",
    "event_time",
    "ingestion_time",
    "merchant",
    "category",
    "amt",
    "first",
    "last",
    "gender",
    "street",
    "city",
    "state",
    "zip",
    "dob",
    "lat",
    "long",
    "city_pop",
    "merch_lat",
    "merch_long",
    *DERIVED_FEATURES,
    "is_fraud",
    "fraud_probability",
    "predicted_fraud",
    "risk_band",
    "model_threshold",
    "model_version",
    "source",
)

# Column types shared by all typed tables. Unlisted columns default to StringType.
_COLUMN_TYPES = {
    **dict.fromkeys(PASSTHROUGH_FEATURES, DoubleType()),
    **dict.fromkeys(("customer_age", "distance_km"), DoubleType()),
    **dict.fromkeys(
        ("fraud_probability", "model_threshold", "base_margin"), DoubleType()
    ),
    **dict.fromkeys(("transaction_hour", "day_of_week", "month"), IntegerType()),
    **dict.fromkeys(("is_fraud", "predicted_fraud"), IntegerType()),
    **dict.fromkeys(("partition_id", "boost_round"), IntegerType()),
    **dict.fromkeys(
        ("line_id", "row_no", "message_id", "record_id", "tree_id"), LongType()
    ),
    **dict.fromkeys(
        ("event_time", "ingestion_time", "quarantine_time"), TimestampNTZType()
    ),
    **dict.fromkeys(("enqueued_time", "received_at"), TimestampNTZType()),
    **dict.fromkeys(("left_children", "right_children"), ArrayType(IntegerType())),
    **dict.fromkeys(("leaf_values", "covers", "gains"), ArrayType(DoubleType())),
    "split_indices": ArrayType(IntegerType()),
    "split_conditions": ArrayType(DoubleType()),
    "default_left": ArrayType(BooleanType()),
    "model_features": ArrayType(StringType()),
    "unix_time": LongType(),
    "dob": DateType(),
}


def build_schema(*names: str) -> StructType:
    """Build a schema using each column's standard type, defaulting to string."""
    return StructType(
        [StructField(n, _COLUMN_TYPES.get(n, StringType())) for n in names]
    )


def text(*names: str) -> StructType:
    """Build an all-string schema, as used in the raw layers."""
    return StructType([StructField(name, StringType()) for name in names])


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of the given schemas in order."""
    return StructType([field for schema in schemas for field in schema])


SOURCE_LINES = build_schema("line_id", "file_name", "line")
DELIVERED_RECORD = text("csv_index", *TRANSACTION_FIELDS)
LANDED_RECORDS = concat_schemas(
    build_schema("line_id", "file_name"), text(*TRANSACTION_FIELDS)
)
BRONZE_BATCH = concat_schemas(build_schema("row_no"), text(*TRANSACTION_FIELDS))
BROKER_MESSAGES = build_schema("message_id", "partition_id", "enqueued_time", "body")
SCORING_REQUESTS = build_schema("request_id", "received_at", "body")

SILVER = build_schema(
    "event_id",
    "ingest_path",
    "event_time",
    "ingestion_time",
    "source",
    *TRANSACTION_FIELDS[1:],
)

# "is_fraud" is a double because a rejected label can be any number.
# "received" preserves the raw strings that the typed values were parsed from.
QUARANTINE = concat_schemas(
    build_schema(
        "ingest_path",
        "partition_id",
        "record_id",
        *ENVELOPE_FIELDS,
        *TRANSACTION_FIELDS[:-1],
    ),
    StructType().add("is_fraud", DoubleType()),
    StructType().add("received", text(*NUMBER_FIELDS, *TIME_FIELDS)),
    build_schema("quarantine_reason", "quarantine_time"),
)

GOLD = build_schema(*GOLD_COLUMNS)
PUBLISHED_SCORES = build_schema(
    *(
        c
        for c in GOLD_COLUMNS
        if c not in (*DERIVED_FEATURES, "predicted_fraud", "risk_band")
    )
)

MODEL_RUNS = build_schema(
    "run_id", "model_version", "manifest", "model_features", "base_margin"
)
MODEL_TREES = build_schema(
    "tree_id",
    "run_id",
    "boost_round",
    "left_children",
    "right_children",
    "split_indices",
    "split_conditions",
    "default_left",
    "leaf_values",
    "covers",
    "gains",
)
