"""Data profiles and drift metrics for the training and evaluation datasets."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import finite_or_null, is_missing, percent_change
from tillwatch.functions.risk import REPORTED_THRESHOLDS
from tillwatch.functions.sketches import sketch_salt
from tillwatch.functions.times import start_of_month
from tillwatch.operators.features import with_features
from tillwatch.operators.ordering import describe
from tillwatch.operators.periods import in_evaluation, in_training, training_rows
from tillwatch.operators.reshape import aggregate_rows, pad_groups
from tillwatch.schemas import FEATURES

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p95": 0.95, "p99": 0.99}

# At this size the rank of an estimated quantile has a standard error of about 0.015 percent.
_SKETCH_SIZE = 8192


def dataset_profile(silver_df: DataFrame) -> DataFrame:
    """Profile each ingest path: row count, time range, labels and missing values per feature."""
    return (
        with_features(silver_df)
        .groupBy("ingest_path")
        .agg(
            F.count("*").alias("row_count"),
            F.min("event_time").alias("period_start"),
            F.max("event_time").alias("period_end"),
            F.count_if(_is_fraud()).alias("fraud_rows"),
            F.count_if(~_is_fraud()).alias("non_fraud_rows"),
            _fraud_rate(F.lit(True)).alias("fraud_rate"),
            *(
                F.count_if(is_missing(F.col(name))).alias(f"{name}_nulls")
                for name in FEATURES
            ),
        )
    )


def training_summary(silver_df: DataFrame, run_id: str) -> DataFrame:
    """Summarize a training run's data in one row: counts, periods, class balance and weight."""
    periods = {"training": in_training(), "evaluation": in_evaluation()}
    class_counts = [
        F.count_if(p & c) for p in periods.values() for c in (_is_fraud(), ~_is_fraud())
    ]
    train_positives, train_negatives = class_counts[:2]
    return silver_df.agg(
        F.lit(run_id).alias("run_id"),
        *(F.count_if(period).alias(f"{name}_rows") for name, period in periods.items()),
        *(
            agg_fn(F.when(period, F.col("event_time"))).alias(f"{name}_{suffix}")
            for name, period in periods.items()
            for suffix, agg_fn in (("start", F.min), ("end", F.max))
        ),
        train_positives.alias("training_fraud_rows"),
        train_negatives.alias("training_non_fraud_rows"),
        *(
            _fraud_rate(period).alias(f"{name}_fraud_rate")
            for name, period in periods.items()
        ),
        F.try_divide(train_negatives, train_positives).alias("scale_pos_weight"),
        (F.least(*class_counts) > 0).alias("trainable"),
        F.lit(list(FEATURES)).alias("features"),
        F.lit(list(REPORTED_THRESHOLDS)).alias("thresholds_reported"),
    )


def label_drift(silver_df: DataFrame) -> DataFrame:
    """Compute the training and evaluation fraud rates and their signed difference."""
    train_rate = _fraud_rate(in_training())
    eval_rate = _fraud_rate(in_evaluation())
    return silver_df.agg(
        train_rate.alias("train_fraud_rate"),
        eval_rate.alias("eval_fraud_rate"),
        (eval_rate - train_rate).alias("absolute_change"),
    )


def feature_drift(silver_df: DataFrame) -> DataFrame:
    """Compare the mean, exact median and stddev of each feature's finite values across periods."""
    by = ["ingest_path", "feature"]
    stats_df = describe(
        _unpivot_features(silver_df, "ingest_path"), "value", {"median": 0.5}, by
    )

    def pivot_by_period(stat: str) -> list[Column]:
        periods = {"train": in_training(), "eval": in_evaluation()}
        return [
            F.max(F.when(period, F.col(stat))).alias(f"{name}_{stat}")
            for name, period in periods.items()
        ]

    train_mean, eval_mean = pivot_by_period("mean")
    return (
        pad_groups(stats_df, feature=FEATURES)
        .groupBy("feature")
        .agg(
            train_mean,
            eval_mean,
            percent_change(eval_mean, train_mean).alias("mean_change_pct"),
            *pivot_by_period("median"),
            *pivot_by_period("std"),
        )
    )


def monthly_drift(silver_df: DataFrame) -> DataFrame:
    """Compute feature statistics per calendar month, with the drift from the training mean."""
    dated_df = silver_df.filter(F.col("event_time").isNotNull())
    long_df = _unpivot_features(
        dated_df.withColumn("month_start", start_of_month(F.col("event_time"))),
        "month_start",
    )
    baseline = baseline_of_feature(training_means(silver_df))
    return describe(
        long_df, "value", {"median": 0.5}, ["month_start", "feature"]
    ).select(
        "month_start",
        "feature",
        F.col("count").alias("value_count"),
        *(F.col(stat).alias(f"feature_{stat}") for stat in ("mean", "median", "std")),
        percent_change(F.col("mean"), baseline).alias("mean_change_pct"),
    )


def daily_drift(
    transactions: DataFrame, baseline: Mapping[str, float | None]
) -> DataFrame:
    """Compare each feature's daily mean with the baseline. Supports streaming DataFrames."""
    features_df = with_features(transactions).filter(F.col("event_time").isNotNull())
    rows = [
        [
            F.lit(name).alias("feature"),
            F.count(finite_or_null(F.col(name))).alias("value_count"),
            F.avg(finite_or_null(F.col(name))).alias("day_mean"),
        ]
        for name in FEATURES
    ]
    dated_df = features_df.withColumn(
        "transaction_date", F.col("event_time").cast("date")
    )
    train_mean = baseline_of_feature(baseline)
    return aggregate_rows(dated_df, rows, ["transaction_date"]).withColumns(
        {
            "train_mean": train_mean,
            "mean_change_pct": percent_change(F.col("day_mean"), train_mean),
        }
    )


def training_means(silver_df: DataFrame) -> dict[str, float | None]:
    """Return the mean of each feature's finite values in the training period."""
    means = [F.avg(finite_or_null(F.col(name))).alias(name) for name in FEATURES]
    return with_features(training_rows(silver_df)).agg(*means).first().asDict()


def baseline_of_feature(means: Mapping[str, float | None]) -> Column:
    """Look up each row's ``feature`` in ``means``."""
    values = F.array(*(F.lit(mean).cast("double") for mean in means.values()))
    return F.map_from_arrays(F.lit(list(means)), values)[F.col("feature")]


def estimated_quantiles(silver_df: DataFrame) -> DataFrame:
    """Estimate percentiles per ingest path and feature in a single pass using KLL sketches."""

    def build_row(name: str) -> list[Column]:
        value = finite_or_null(F.col(name))
        sketch = F.kll_sketch_agg_double(value, _SKETCH_SIZE)
        return [
            F.lit(name).alias("feature"),
            F.count(value).alias("size"),
            sketch.alias("sketch"),
        ]

    def estimate_quantile(q: float) -> Column:
        quantile = F.kll_sketch_get_quantile_double("sketch", F.lit(q))
        return F.when(F.col("value_count") > 0, quantile)

    salted_df = with_features(silver_df).withColumn("pool", sketch_salt())
    return (
        aggregate_rows(
            salted_df, [build_row(name) for name in FEATURES], ["ingest_path", "pool"]
        )
        .groupBy("ingest_path", "feature")
        .agg(
            F.sum("size").alias("value_count"),
            F.kll_merge_agg_double("sketch").alias("sketch"),
        )
        .withColumns({name: estimate_quantile(q) for name, q in PERCENTILES.items()})
        .drop("sketch")
    )


def _unpivot_features(transactions: DataFrame, group_col: str) -> DataFrame:
    """Unpivot to one row per transaction and feature, replacing non-finite values with null."""
    feature_cols = [finite_or_null(F.col(name)).alias(name) for name in FEATURES]
    wide_df = with_features(transactions).select(group_col, *feature_cols)
    return wide_df.unpivot(group_col, list(FEATURES), "feature", "value")


def _is_fraud() -> Column:
    return F.col("is_fraud") == 1


def _fraud_rate(row_filter: Column) -> Column:
    return F.try_divide(F.count_if(row_filter & _is_fraud()), F.count_if(row_filter))
