"""Locale-independent display formatting for stored values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.numbers import is_finite


def category_label(category: Column) -> Column:
    """Format ``pantry_pos`` as ``Pantry Pos``, splitting only on spaces and underscores."""
    return F.array_join(F.transform(F.split(category, "[_ ]"), _capitalize), " ")


def merchant_label(merchant: Column) -> Column:
    """Strip the ``fraud_`` prefix from a merchant name; it does not indicate actual fraud."""
    return F.regexp_replace(merchant, r"\Afraud_", "")


def dollars(amount: Column) -> Column:
    """Format ``2045.5`` as ``$2,045.50``, rounding half up; null for non-finite amounts."""
    return F.when(
        is_finite(amount), F.concat(F.lit("$"), F.format_number(F.round(amount, 2), 2))
    )


def percentage(probability: Column) -> Column:
    """Format ``0.00125`` as ``0.13%``, using decimal arithmetic so that ties round correctly."""
    percent = (probability.try_cast("decimal(5,4)") * 100).cast("decimal(5,2)")
    return F.concat(percent.cast("string"), F.lit("%"))


def _capitalize(word: Column) -> Column:
    # Use the root collation for case mapping; otherwise a Turkish locale uppercases i to U+0130.
    initial = F.upper(F.collate(F.substr(word, F.lit(1), F.lit(1)), "UNICODE"))
    rest = F.lower(F.collate(F.substr(word, F.lit(2)), "UNICODE"))
    return F.concat(initial, rest).cast("binary").cast("string")
