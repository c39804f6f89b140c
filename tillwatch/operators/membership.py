"""Anti-joins and membership filters that find missing event ids with minimal shuffling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import total
from tillwatch.session import materialize

# Hashes are fixed-width, so this caps a broadcast at 16 MB of keys regardless of id length.
MAX_BROADCAST_HASHES = 2_000_000
_HASH_BYTES = 8
_FILTER_CELLS = 2_000_000


def find_new_rows(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return incoming rows whose ``event_id`` is not in the usually much larger ``existing_df``.

    Only the ids are compared; full rows are shuffled only if the overlapping ids are too large to
    broadcast. Reusing the result does not rescan the inputs or repeat a shuffle.
    """
    incoming_df = materialize(incoming_df)
    candidate_ids = prefilter_for_join(existing_df.select("event_id"), incoming_df)
    matched_ids = incoming_df.select("event_id").join(
        candidate_ids, "event_id", "left_semi"
    )
    overlapping_ids = materialize(matched_ids.distinct())
    (key_bytes,) = overlapping_ids.select(
        total(F.octet_length("event_id") + _HASH_BYTES)
    ).first()
    if key_bytes <= MAX_BROADCAST_HASHES * _HASH_BYTES:
        return incoming_df.join(F.broadcast(overlapping_ids), "event_id", "left_anti")
    return materialize(incoming_df.join(overlapping_ids, "event_id", "left_anti"))


def find_missing_rows(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Return rows of a wide ``source`` whose ``event_id`` is not in a nearly complete ``copy``.

    The anti-join runs on the ids alone; full rows are then fetched only for the missing ids.
    """
    missing_ids = materialize(
        source.select("event_id").join(copy, "event_id", "left_anti")
    )
    return prefilter_for_join(source, missing_ids).join(
        missing_ids, "event_id", "left_semi"
    )


def prefilter_for_join(df: DataFrame, wanted: DataFrame) -> DataFrame:
    """Drop rows that cannot match ``wanted``, using a broadcast semi-join on ``event_id`` hashes.

    If ``wanted`` is too large to broadcast, ``df`` is returned unfiltered. The downstream shuffle
    join produces the same result either way.
    """
    if wanted.count() > MAX_BROADCAST_HASHES:
        return df
    hashes_df = F.broadcast(wanted.select(F.xxhash64("event_id").alias("wanted_hash")))
    return df.join(
        hashes_df, F.xxhash64("event_id") == F.col("wanted_hash"), "left_semi"
    )


def with_bloom_match(
    df: DataFrame, hash_col: Column, bloom_df: DataFrame, name: str
) -> DataFrame:
    """Add the flag ``name``: whether a :func:`build_bloom_filter` table may contain ``hash_col``."""
    cell_index, bitmask = _cell_and_bits(hash_col)
    joined_df = df.join(
        F.broadcast(bloom_df), cell_index == F.col("filter_cell"), "left"
    )
    might_contain = F.col("filter_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return joined_df.select(*df.columns, might_contain.alias(name))


def build_bloom_filter(df: DataFrame, hash_col: Column) -> DataFrame:
    """Build a Bloom filter over ``hash_col`` as a table of 64-bit cells.

    The table is always small enough to broadcast. The false positive rate is 5 percent at
    20 million hashes and increases beyond that.
    """
    cell_index, bitmask = _cell_and_bits(hash_col)
    bloom_df = df.groupBy(cell_index.alias("filter_cell")).agg(
        F.bit_or(bitmask).alias("filter_bits")
    )
    return materialize(bloom_df)


def _cell_and_bits(hash_col: Column) -> tuple[Column, Column]:
    one = F.lit(1).cast("bigint")
    a, b, c = (
        F.call_function("shiftleft", one, F.hash(hash_col, F.lit(seed)))
        for seed in range(3)
    )
    return F.pmod(hash_col, _FILTER_CELLS), a.bitwiseOR(b).bitwiseOR(c)
