"""Wall-clock (``timestamp_ntz``) helpers, independent of the session and system time zones."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_OF_DAY_PATTERN = r"[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)?"
_END_PATTERN = r" *+\z"
# Group 1 captures the local date and time; a UTC offset is only valid after a time component.
_TIMESTAMP_PATTERN = rf"\A *+({_DATE_PATTERN}(?:{_TIME_OF_DAY_PATTERN}(?={_OFFSET_PATTERN}{_END_PATTERN})|(?={_END_PATTERN})))"

_MICROS_PER_DAY = 86_400_000_000


def to_wall_clock(text: Column) -> Column:
    """Parse an ISO date or timestamp, dropping any UTC offset; null if invalid.

    A purchase at 10:00 local time is a morning purchase wherever it happened, so the offset is
    never applied.
    """
    return F.regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; a plain ``lit`` would apply the system time zone."""
    return F.lit(moment.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the lake's run timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    seconds = F.unix_micros(timestamp).cast("decimal(18,0)") / 1_000_000
    return timestamp_ntz_literal(datetime(1970, 1, 1)) + F.make_dt_interval(
        secs=seconds
    )


def whole_days_between(start: Column, end: Column) -> Column:
    """Count the 24-hour periods from ``start`` to ``end``, rounding toward negative infinity."""
    interval = end - start
    truncated_days = F.extract(F.lit("DAY"), interval)
    return truncated_days - (interval < F.make_dt_interval(truncated_days)).cast("int")


def epoch_micros(moment: Column) -> Column:
    """Convert a wall-clock time to microseconds since 1970-01-01 00:00:00."""
    days = F.unix_date(moment.cast("date")).cast("bigint")
    minutes = (F.hour(moment) * 60 + F.minute(moment)).cast("bigint")
    micros = (F.extract(F.lit("SECOND"), moment) * 1_000_000).cast("bigint")
    return days * _MICROS_PER_DAY + minutes * 60_000_000 + micros


def start_of_hour(moment: Column) -> Column:
    """Truncate ``moment`` to the hour; ``date_trunc`` would depend on the session time zone."""
    midnight = moment.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(F.lit(0), F.hour(moment))


def start_of_month(moment: Column) -> Column:
    """Truncate ``moment`` to the first day of its month."""
    return F.trunc(moment.cast("date"), "month")


def day_partition_value(moment: Column) -> Column:
    """Format the date of ``moment`` as a partition value; nulls map to ``undated``."""
    return F.coalesce(moment.cast("date").cast("string"), F.lit("undated"))
