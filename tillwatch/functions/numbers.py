"""Numeric parsing and safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal notation or infinity. A plain cast would also accept 1f, 7d, 0x1p3 and nan.
_NUMBER_PATTERN = (
    r"\A *+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:inf|infinity)) *+\z"
)

_LARGEST_EXACT_INTEGER = float(2**53)


def to_number(text: Column) -> Column:
    """Parse ``text`` as a double; null if invalid. The result is never NaN."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def whole_or_null(number: Column) -> Column:
    """Cast ``number`` to bigint if it is an integer in a double's exact range; otherwise null."""
    is_safe_integer = (F.abs(number) < _LARGEST_EXACT_INTEGER) & (
        number == F.rint(number)
    )
    return F.when(is_safe_integer, number.try_cast("bigint"))


def is_within_magnitude(number: Column, magnitude: float) -> Column:
    """Return whether ``number`` is in ``[-magnitude, magnitude]``; false for null and NaN."""
    return F.coalesce(F.abs(number) <= magnitude, F.lit(False))


def is_finite(number: Column) -> Column:
    """Return whether ``number`` is finite; false for null, NaN and both infinities."""
    return F.coalesce(F.abs(number) < float("inf"), F.lit(False))


def is_missing(number: Column) -> Column:
    """Return whether ``number`` is null or NaN; infinity does not count as missing."""
    return number.isNull() | F.isnan(number)


def finite_or_null(number: Column) -> Column:
    """Cast ``number`` to double, replacing non-finite values with null so aggregates skip them."""
    return F.when(is_finite(number), number.cast("double"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 on division by zero or null input."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent_change(value: Column, baseline: Column) -> Column:
    """Return the percent change from ``baseline``; null when the baseline is 0."""
    return F.try_divide(value - baseline, baseline) * 100


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))
