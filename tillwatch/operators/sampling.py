"""Seeded, exact-size sampling that is independent of input order and partitioning.

Rows are identified by ``event_id``. The population can be any size; only each stratum's sample
is sorted in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.risk import RISK_BANDS
from tillwatch.session import materialize

DEFAULT_SEED = 42
FILL = "fill"

_MARGIN_IN_DEVIATIONS = 6.0


def sample_uniform(df: DataFrame, size: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample ``size`` rows uniformly, or all if there are fewer, numbered in ``draw_no``."""
    single_stratum = df.withColumn("stratum", F.lit("all"))
    return sample_stratified(single_stratum, "stratum", {"all": size}, seed).drop(
        "stratum"
    )


def sample_stratified(
    df: DataFrame, stratum: str, sizes: Mapping[str, int], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample uniformly from each stratum in ``sizes``, numbering its rows from 1 in ``draw_no``."""
    return _take_lowest_keys(
        df, stratum, sizes, _count_by_stratum(df, stratum, sizes), _sampling_key(seed)
    )


def sample_across_bands(
    candidates: DataFrame, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample an equal quota from each risk band present, then fill to ``size`` from the remainder.

    ``drawn_as`` is the band name or ``fill``, and ``slot`` is the row number ordered by that label.
    """
    if size < 1:
        raise ValueError("the sample size must be at least 1")
    candidates = materialize(candidates.select("event_id", "risk_band"))
    band_counts = _count_by_stratum(candidates, "risk_band", dict.fromkeys(RISK_BANDS))
    quotas = dict.fromkeys(RISK_BANDS, max(size // max(len(band_counts), 1), 1))

    band_pool = candidates.withColumn("drawn_as", F.col("risk_band"))
    band_sample = _take_lowest_keys(
        band_pool, "drawn_as", quotas, band_counts, _sampling_key(seed)
    )
    # Use an independent key for the fill: rows outside the quotas all have high original keys.
    fill_pool = candidates.withColumn("drawn_as", F.lit(FILL))
    fill_counts = {FILL: sum(band_counts.values())}
    fill_sample = _take_lowest_keys(
        fill_pool, "drawn_as", {FILL: size}, fill_counts, _sampling_key(seed, FILL)
    )
    return (
        band_sample.unionByName(fill_sample.join(band_sample, "event_id", "left_anti"))
        .withColumn("slot", F.row_number().over(Window.orderBy("drawn_as", "draw_no")))
        .filter(F.col("slot") <= size)
        .select("slot", "drawn_as", "event_id", "risk_band")
    )


def _sampling_key(seed: int, salt: str = "") -> Column:
    """Hash ``event_id`` to a uniform value in [0, 1), deterministic for a given seed and salt."""
    hash_value = F.xxhash64(F.lit(f"{seed}{salt}"), "event_id")
    return F.shiftrightunsigned(hash_value, 11) / float(2**53)


def _count_by_stratum(
    df: DataFrame, stratum: str, names: Mapping[str, object]
) -> dict[str, int]:
    return dict(
        df.filter(F.col(stratum).isin(*names)).groupBy(stratum).count().collect()
    )


def _take_lowest_keys(
    df: DataFrame,
    stratum: str,
    sizes: Mapping[str, int],
    populations: Mapping[str, int],
    sampling_key: Column,
) -> DataFrame:
    """Return the rows with the lowest sampling keys in each stratum.

    A key cutoff estimated from the population size prefilters the input to slightly more than the
    sample size before the shuffle. If too few rows remain, sampling is retried with a wider margin.
    """

    def lookup_by_stratum(values: Mapping[str, float]) -> Column:
        return F.create_map(*map(F.lit, chain.from_iterable(values.items())))[
            F.col(stratum)
        ]

    expected_count = sum(
        min(size, populations.get(name, 0)) for name, size in sizes.items()
    )
    draw_no = F.row_number().over(
        Window.partitionBy(stratum).orderBy(sampling_key, "event_id")
    )
    margin = _MARGIN_IN_DEVIATIONS
    while True:
        cutoffs = {
            name: (size + margin * (math.sqrt(size) + margin))
            / max(populations.get(name, 0), 1)
            for name, size in sizes.items()
        }
        sample = materialize(
            df.filter(sampling_key < lookup_by_stratum(cutoffs))
            .withColumn("draw_no", draw_no.cast("bigint"))
            .filter(F.col("draw_no") <= lookup_by_stratum(sizes))
        )
        if min(cutoffs.values()) >= 1 or sample.count() == expected_count:
            return sample
        margin = 2 * margin + 1
