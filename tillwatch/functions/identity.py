"""The event ID used to deduplicate redelivered transactions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The natural key of a transaction, in the order in which producers hash its fields.
IDENTITY_FIELDS = ("trans_date_trans_time", "cc_num", "amt", "merchant")


def event_id_from_fields() -> Column:
    """Return the SHA-256 hash of the raw identity fields, joined by ``|``.

    Hashing raw strings rather than parsed values gives a record the same ID whether it arrives
    in a file or as an event. Nulls are hashed as empty strings, matching the source file.
    """
    parts = [F.coalesce(F.col(name), F.lit("")) for name in IDENTITY_FIELDS]
    return F.sha2(F.concat_ws("|", *parts), 256)


def has_event_id() -> Column:
    """Return whether ``event_id`` is neither null nor empty."""
    return F.coalesce(F.col("event_id") != "", F.lit(False))
