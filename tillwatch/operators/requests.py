"""Parse and validate JSON scoring requests, then score them like any other transaction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.json_text import json_members
from tillwatch.functions.numbers import finite_or_null, to_number
from tillwatch.functions.times import to_wall_clock
from tillwatch.operators import scoring
from tillwatch.operators.features import DAYS_PER_YEAR, MAX_AGE_YEARS
from tillwatch.operators.models import SavedModel
from tillwatch.operators.reshape import names_where
from tillwatch.schemas import FEATURE_INPUTS
from tillwatch.validation import require_columns

# Inclusive bounds for the numeric request fields.
NUMBER_LIMITS = {
    "amt": (0, 1_000_000),
    "city_pop": (0, 100_000_000),
    "lat": (-90, 90),
    "long": (-180, 180),
    "merch_lat": (-90, 90),
    "merch_long": (-180, 180),
}
TIME_FIELDS = ("event_time", "dob")
MAX_AGE_DAYS = int(MAX_AGE_YEARS * DAYS_PER_YEAR)


def request_body() -> Column:
    """Serialize the feature inputs to JSON at full precision; non-finite numbers become null."""
    time_cols = [F.col(name).cast("string").alias(name) for name in TIME_FIELDS]
    numeric_cols = [finite_or_null(F.col(name)).alias(name) for name in NUMBER_LIMITS]
    return F.to_json(F.struct(*time_cols, *numeric_cols), {"ignoreNullFields": "false"})


def validate_request_bodies(requests: DataFrame) -> DataFrame:
    """Replace ``body`` with typed inputs and ``errors``, which holds error codes, never values."""
    return _with_errors(_parse_bodies(requests))


def validate_request_log(log: DataFrame) -> DataFrame:
    """Validate a log like :func:`validate_request_bodies`, deduplicating by ``request_id``.

    Duplicates are dropped after parsing, when rows are fixed-width and can be aggregated in place.
    """
    require_columns(log, ("request_id", "body"), "the request log")
    parsed = _parse_bodies(log.select("request_id", "body"))
    return _with_errors(parsed.dropDuplicates(["request_id"]))


def is_accepted() -> Column:
    """Return whether a request has no validation errors."""
    return F.size("errors") == 0


def with_response(requests: DataFrame, model: SavedModel) -> DataFrame:
    """Replace the inputs of validated requests with an ``answer`` struct, null if rejected."""
    passthrough_cols = [name for name in requests.columns if name not in FEATURE_INPUTS]
    response = F.when(is_accepted(), response_struct()).alias("answer")
    return scoring.score(requests, model).select(*passthrough_cols, response)


def response_struct() -> Column:
    """Build the response struct for a scored row."""
    fields = (
        "fraud_probability",
        "predicted_fraud",
        "risk_band",
        "model_version",
        "model_run_id",
    )
    return F.struct(*fields, F.col("model_threshold").alias("threshold"))


def _parse_bodies(requests: DataFrame) -> DataFrame:
    members = F.col("members")
    extra_fields = F.array_except(F.map_keys(members), F.lit(list(FEATURE_INPUTS)))
    return requests.withColumn("members", json_members(F.col("body"))).select(
        *(name for name in requests.columns if name != "body"),
        members.isNotNull().alias("is_object"),
        (F.size(extra_fields) > 0).alias("has_extra"),
        *(to_wall_clock(members[name]).alias(name) for name in TIME_FIELDS),
        *(to_number(members[name]).alias(name) for name in NUMBER_LIMITS),
    )


def _with_errors(parsed: DataFrame) -> DataFrame:
    violations = {name: F.col(name).isNull() for name in TIME_FIELDS}
    for name, (lower, upper) in NUMBER_LIMITS.items():
        violations[name] = ~F.coalesce(F.col(name).between(lower, upper), F.lit(False))
    violations["extra_field"] = F.col("has_extra")
    event_time, dob = map(F.col, TIME_FIELDS)
    errors = (
        F.when(~F.col("is_object"), F.lit(["body"]))
        .when(
            F.greatest(*violations.values()),
            names_where(dict(sorted(violations.items()))),
        )
        .when(dob >= event_time, F.lit(["dob_order"]))
        .when(
            event_time - dob > F.make_dt_interval(F.lit(MAX_AGE_DAYS)),
            F.lit(["age_limit"]),
        )
        .otherwise(F.array())
    )
    return parsed.withColumn("errors", errors).drop("is_object", "has_extra")
