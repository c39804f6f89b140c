"""Exact running totals, quantiles and ranks without a single-partition sort.

An unpartitioned window, or the built-in ``percentile``, moves every value of a group into a single
task. Here the values are first split into range buckets (the ``slice`` column) with roughly equal
row counts. Each bucket is processed independently, and only one summary row per bucket is sorted
globally. The boundaries are approximate, but they only affect load balancing, never the results.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.numbers import total
from tillwatch.session import broadcast_if_small, materialize

# Maximum rows sorted by one task, subject to sampling error in the bucket boundaries.
ROWS_PER_SLICE = 4_000_000

_MIN_BUCKETS = 128
_SAMPLES_PER_BUCKET = 32
_MIN_SAMPLE_SIZE = 4096


def compute_range_boundaries(
    df: DataFrame, value_col: str, slices: int | None = None
) -> list[float]:
    """Sample ``value_col`` to find boundaries for ``slices`` buckets of roughly equal row count.

    By default a bucket holds at most ``ROWS_PER_SLICE`` rows. The limit applies to all groups
    combined, so it also holds for each group regardless of its distribution.
    """
    count = df.count()
    slices = slices or max(math.ceil(count / ROWS_PER_SLICE), _MIN_BUCKETS)
    fraction = min(
        max(slices * _SAMPLES_PER_BUCKET, _MIN_SAMPLE_SIZE) / max(count, 1), 1.0
    )
    sample_df = (
        df.select(F.col(value_col).cast("double")).dropna().sample(fraction, seed=0)
    )
    samples = np.sort(sample_df.toArrow()[0].to_numpy())
    return (
        samples[np.arange(1, slices) * len(samples) // slices].tolist()
        if len(samples)
        else []
    )


def with_range_bucket(
    df: DataFrame, value_col: str, boundaries: Sequence[float]
) -> DataFrame:
    """Add ``slice``, a 0-based bucket index, non-decreasing in ``value_col`` and null for nulls."""
    # Adding 0.0 normalizes -0.0 to 0.0; the binary search would otherwise treat them as distinct.
    inner_splits = sorted(
        {bound + 0.0 for bound in boundaries if math.isfinite(bound)}
    ) or [sys.float_info.max]
    bucketizer = Bucketizer(
        splits=[-math.inf, *inner_splits, math.inf], inputCol="key", outputCol="slice"
    )
    bucketed_df = bucketizer.transform(df.withColumn("key", F.col(value_col) + 0.0))
    return bucketed_df.select(
        *df.columns, F.col("slice").cast("int").alias("slice", metadata={})
    )


def running_totals(
    df: DataFrame,
    value_col: str,
    measures: Sequence[str],
    boundaries: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute running totals of ``measures`` per group in descending order of ``value_col``.

    Values must be unique within each group. For every measure this adds ``<measure>_so_far``, the
    running total including the current row, and ``<measure>_in_all``, the group total.
    """
    bucketed_df = with_range_bucket(df, value_col, boundaries)
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy(F.desc("slice")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Prepend an offset row to each bucket with the totals of all higher buckets. Unlike a join,
    # this needs no extra shuffle.
    offsets_df = (
        bucketed_df.groupBy(*by, "slice")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            *by,
            "slice",
            *(F.sum(name).over(preceding_window).alias(name) for name in measures),
            *(
                F.sum(name).over(group_window).alias(f"{name}_in_all")
                for name in measures
            ),
        )
    )
    running_window = (
        Window.partitionBy(*by, "slice")
        .orderBy(F.desc_nulls_first(value_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {f"{name}_so_far": F.sum(name).over(running_window) for name in measures}
    totals |= {
        f"{name}_in_all": F.max(f"{name}_in_all").over(running_window)
        for name in measures
    }
    return (
        bucketed_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumns(totals)
        .filter(F.col(value_col).isNotNull())
        .drop("slice")
    )


def describe(
    df: DataFrame,
    value_col: str,
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``count``, ``mean``, sample ``std``, ``min``, ``max`` and exact quantiles per group.

    Nulls are ignored and all other values must be finite. A quantile ``q`` is the value at position
    ``q * (count - 1)`` in sorted order, interpolated linearly. ``df`` is counted and then scanned
    three times: to sample the bucket boundaries, to summarize the buckets, and to shuffle only the
    buckets that contain a quantile position.
    """
    values_df = df.select(*by, F.col(value_col).cast("double").alias("value"))
    bucketed_df = with_range_bucket(
        values_df, "value", compute_range_boundaries(values_df, "value")
    )
    slices = materialize(_summarize_buckets(bucketed_df, by))
    runs_df = _find_quantile_runs(bucketed_df, slices, list(quantiles.values()), by)
    combined_df = slices.select(
        *by, "size", "sum", "squares", "min", "max"
    ).unionByName(runs_df, allowMissingColumns=True)
    count = total("size")
    return combined_df.groupBy(*by).agg(
        count.alias("count"),
        F.try_divide(F.sum("sum"), count).alias("mean"),
        F.when(count > 1, F.sqrt(F.try_divide(F.sum("squares"), count - 1))).alias(
            "std"
        ),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        *(_interpolate_quantile(q).alias(name) for name, q in quantiles.items()),
    )


def top_rows(df: DataFrame, order_by: Sequence[Column], count: int) -> DataFrame:
    """Return the top ``count`` rows by ``order_by``, with a 1-based ``rank`` column."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(count).select(rank.alias("rank"), "*")


def top_rows_per_group(
    df: DataFrame, by: str, order_by: Sequence[Column], count: int
) -> DataFrame:
    """Return the top ``count`` rows of each group by ``order_by``, with a 1-based ``rank`` column.

    Up to ``windowGroupLimitThreshold``, Spark applies the limit before the shuffle, so a skewed
    group sends only ``count`` rows per task. Above it, groups are salted and limited in two stages.
    """

    def limit_per_group(candidates_df: DataFrame, *keys: Column | str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return candidates_df.withColumn("rank", rank).filter(F.col("rank") <= count)

    conf = df.sparkSession.conf
    if count > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = F.pmod(
            F.xxhash64(*df.columns), int(conf.get("spark.sql.shuffle.partitions"))
        )
        df = limit_per_group(df, by, salt)
    return limit_per_group(df, by)


def with_rank_by_count(df: DataFrame, count: str) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows with a greater value in the column ``count``.

    Only the distinct counts are sorted. Counts that sum to n have fewer than ``sqrt(2n) + 1``
    distinct values, regardless of the number of rows.
    """
    preceding_window = Window.orderBy(F.desc(count)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = F.coalesce(F.sum("holders").over(preceding_window), F.lit(0)) + 1
    ranks_df = df.groupBy(count).agg(F.count("*").alias("holders"))
    ranks_df = ranks_df.select(count, rank.cast("int").alias("rank"))
    return df.join(ranks_df, count).select(*df.columns, "rank")


def _summarize_buckets(bucketed_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each bucket's moments and its position range ``[start, stop)`` in the sorted group."""
    group_window = Window.partitionBy(*by)
    size = F.col("size")
    count = F.sum("size").over(group_window)
    stop = F.sum("size").over(group_window.orderBy("slice"))
    mean_diff = F.try_divide("sum", size) - F.try_divide(
        F.sum("sum").over(group_window), count
    )
    return (
        bucketed_df.groupBy(*by, "slice")
        .agg(
            F.count("value").alias("size"),
            F.sum("value").alias("sum"),
            F.var_pop("value").alias("variance"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
        )
        .withColumns(
            {
                "squares": size * (F.col("variance") + F.pow(mean_diff, 2)),
                "group_size": count,
                "start": stop - size,
                "stop": stop,
            }
        )
    )


def _find_quantile_runs(
    bucketed_df: DataFrame,
    slices: DataFrame,
    quantiles: Sequence[float],
    by: Sequence[str],
) -> DataFrame:
    """Return the runs of equal values that cover a position needed to interpolate a quantile."""
    conditions = [
        _covers_position(round_fn(_quantile_position(q)))
        for q in quantiles
        for round_fn in (F.floor, F.ceil)
    ]
    covers_quantile = F.greatest(*conditions)
    target_buckets = (
        slices.filter(covers_quantile)
        .select(*by, "slice", "start", "group_size")
        .alias("needed")
    )
    join_condition = [
        F.col(f"sliced.{key}").eqNullSafe(F.col(f"needed.{key}"))
        for key in (*by, "slice")
    ]
    stop = F.col("start") + F.sum("count").over(
        Window.partitionBy(*by, "slice").orderBy("value")
    )
    return (
        bucketed_df.alias("sliced")
        .join(broadcast_if_small(target_buckets), join_condition)
        .select("sliced.*", "start", "group_size")
        .groupBy(*by, "slice", "start", "group_size", "value")
        .count()
        .withColumns({"stop": stop, "start": stop - F.col("count")})
        .filter(covers_quantile)
        .select(*by, "value", "start", "stop", "group_size")
    )


def _quantile_position(quantile: float) -> Column:
    return (F.col("group_size") - 1) * float(quantile)


def _covers_position(position: Column) -> Column:
    return (F.col("start") <= position) & (position < F.col("stop"))


def _interpolate_quantile(quantile: float) -> Column:
    position = _quantile_position(quantile)
    lower = F.max(F.when(_covers_position(F.floor(position)), F.col("value")))
    upper = F.max(F.when(_covers_position(F.ceil(position)), F.col("value")))
    return lower + F.max(position - F.floor(position)) * (upper - lower)
