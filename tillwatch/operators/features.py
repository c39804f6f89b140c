"""Model feature definitions shared by training, scoring and monitoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tillwatch.functions.geo import great_circle_km
from tillwatch.functions.numbers import is_finite, is_missing, is_within_magnitude
from tillwatch.functions.times import to_wall_clock, whole_days_between
from tillwatch.operators.reshape import aggregate_rows, names_where
from tillwatch.schemas import FEATURE_INPUTS, FEATURES
from tillwatch.validation import ContractError, require_columns

DAYS_PER_YEAR = 365.25
MAX_AGE_YEARS = 120


def with_features(transactions: DataFrame) -> DataFrame:
    """Add the derived features. A feature is null if any of its inputs is null.

    ``event_time`` and ``dob`` may be date/time or string columns. Customer age is computed as of
    the transaction time, so the features do not depend on when a row is scored.
    """
    require_columns(transactions, FEATURE_INPUTS, "the input of the features")
    event_time, dob = (
        _time_column(transactions, name) for name in ("event_time", "dob")
    )
    coordinates = (F.col(name) for name in ("lat", "long", "merch_lat", "merch_long"))
    return transactions.withColumns(
        {
            "transaction_hour": F.hour(event_time),
            "day_of_week": F.weekday(event_time),
            "month": F.month(event_time),
            "customer_age": whole_days_between(dob, event_time) / DAYS_PER_YEAR,
            "distance_km": great_circle_km(*coordinates),
        }
    )


def feature_table(transactions: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``passthrough_cols`` followed by the features in model input order."""
    return with_features(transactions).select(*passthrough_cols, *FEATURES)


def feature_vector() -> Column:
    """Return a row's features as an array of doubles in model input order."""
    return F.array(*(F.col(name).cast("double") for name in FEATURES))


def has_finite_features() -> Column:
    """Return whether none of the row's features is null, NaN or infinite."""
    return F.least(*(is_finite(F.col(name)) for name in FEATURES))


def find_unscorable_rows(transactions: DataFrame) -> DataFrame:
    """The rows with a missing or infinite feature, with those features in ``bad_features``."""
    bad_features = names_where({name: ~is_finite(F.col(name)) for name in FEATURES})
    return (
        with_features(transactions)
        .filter(~has_finite_features())
        .withColumn("bad_features", bad_features)
    )


def require_scorable(transactions: DataFrame) -> None:
    """Fail if any row has a missing or infinite feature."""
    count = find_unscorable_rows(transactions).count()
    if count:
        raise ContractError(f"{count} transactions have missing or infinite features")


def require_feature_layout(features: DataFrame) -> None:
    """Raise unless all feature columns are present, numeric and in model input order."""
    require_columns(features, FEATURES, "the feature table")
    if tuple(name for name in features.columns if name in FEATURES) != FEATURES:
        raise ContractError(f"the features must be in the order {', '.join(FEATURES)}")
    non_numeric = [
        n for n in FEATURES if not isinstance(features.schema[n].dataType, NumericType)
    ]
    if non_numeric:
        raise ContractError(f"these features are not numeric: {', '.join(non_numeric)}")


def feature_quality(features: DataFrame) -> DataFrame:
    """Count missing, infinite and out-of-range values per feature in a single pass.

    Invalid values are reported without raising an error.
    """
    require_feature_layout(features)
    in_range = _range_checks()

    def build_row(name: str) -> list[Column]:
        value = F.col(name)
        return [
            F.lit(name).alias("feature"),
            F.count("*").alias("rows_checked"),
            F.count_if(is_missing(value)).alias("missing_values"),
            F.count_if(F.abs(value) == float("inf")).alias("infinite_values"),
            F.count_if(is_finite(value) & ~in_range[name]).alias("out_of_range"),
        ]

    invalid_count = (
        F.col("missing_values") + F.col("infinite_values") + F.col("out_of_range")
    )
    report_df = aggregate_rows(features, [build_row(name) for name in FEATURES])
    return report_df.withColumn(
        "passed", (invalid_count == 0) & (F.col("rows_checked") > 0)
    )


def _range_checks() -> dict[str, Column]:
    age = F.col("customer_age")
    return {
        "amt": F.col("amt") >= 0,
        "city_pop": F.lit(True),
        "lat": is_within_magnitude(F.col("lat"), 90),
        "long": is_within_magnitude(F.col("long"), 180),
        "merch_lat": is_within_magnitude(F.col("merch_lat"), 90),
        "merch_long": is_within_magnitude(F.col("merch_long"), 180),
        "transaction_hour": F.col("transaction_hour").between(0, 23),
        "day_of_week": F.col("day_of_week").between(0, 6),
        "month": F.col("month").between(1, 12),
        "customer_age": (age >= 0) & (age < MAX_AGE_YEARS),
        "distance_km": F.col("distance_km") >= 0,
    }


def _time_column(df: DataFrame, name: str) -> Column:
    if isinstance(df.schema[name].dataType, StringType):
        return to_wall_clock(F.col(name))
    return F.col(name).cast("timestamp_ntz")
