"""Classification and ranking metrics for fraud scores.

Every function reads the label from ``is_fraud`` and expects a score that is neither null nor NaN.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.numbers import ratio_or_zero, total
from tillwatch.functions.risk import DECISION_THRESHOLD, REPORTED_THRESHOLDS
from tillwatch.operators.ordering import running_totals, compute_range_boundaries
from tillwatch.operators.reshape import aggregate_rows, explode_rows
from tillwatch.session import broadcast_if_small, materialize

PROBABILITY = "fraud_probability"
CONFUSION_COLUMNS = (
    "true_positive",
    "false_positive",
    "false_negative",
    "true_negative",
)
_CLASS_METRICS = ("precision", "recall", "f1_score")

# Maximum absolute error of the estimates from binned_ranking_metrics.
ROC_AUC_TOLERANCE = 0.002
PR_AUC_TOLERANCE = 0.01
_BINS_PER_LOG_ODDS = 1024
_LOG_ODDS_LIMIT = 40.0
_MAX_BIN_SPLITS_PER_PASS = 128
_SUB_BINS_PER_SPLIT = 512


def confusion_aggregates(
    is_flagged: Column, positives: Column | None = None, negatives: Column | None = None
) -> list[Column]:
    """Return aggregate expressions for precision, recall and the four confusion matrix counts.

    By default each row is one transaction. For pre-aggregated rows, pass the class counts as
    ``positives`` and ``negatives``.
    """
    if positives is None or negatives is None:
        positives, negatives = _is_fraud().cast("bigint"), (~_is_fraud()).cast("bigint")
    counts = [
        total(F.when(cond, n))
        for cond in (is_flagged, ~is_flagged)
        for n in (positives, negatives)
    ]
    tp, fp, fn, _ = counts
    return [
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, tp + fn).alias("recall"),
        *(count.alias(name) for name, count in zip(CONFUSION_COLUMNS, counts)),
    ]


def threshold_metrics(
    scored_df: DataFrame, thresholds: Sequence[float] = REPORTED_THRESHOLDS
) -> DataFrame:
    """Compute precision, recall and confusion matrix counts at each threshold in one pass."""
    rows = [
        [_threshold(t), *confusion_aggregates(F.col(PROBABILITY) >= t)]
        for t in thresholds
    ]
    return aggregate_rows(scored_df, rows)


def classification_report(
    scored_df: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute per-class, macro and weighted precision, recall, F1 and support, plus accuracy."""
    tp, fp, fn, tn = map(F.col, CONFUSION_COLUMNS)
    total_count = tp + fp + fn + tn

    def class_metrics(
        true_pos: Column, false_pos: Column, false_neg: Column
    ) -> list[Column]:
        f1_score = ratio_or_zero(2 * true_pos, 2 * true_pos + false_pos + false_neg)
        return [
            ratio_or_zero(true_pos, true_pos + false_pos),
            ratio_or_zero(true_pos, true_pos + false_neg),
            f1_score,
        ]

    def build_row(
        label: str, values: Sequence[Column], support: Column
    ) -> list[Column]:
        return [
            F.lit(label).alias("label"),
            *(value.alias(name) for name, value in zip(_CLASS_METRICS, values)),
            support.alias("support"),
            ratio_or_zero(tp + tn, total_count).alias("accuracy"),
        ]

    neg_metrics = class_metrics(tn, fn, fp)
    neg_support = tn + fp
    pos_metrics = class_metrics(tp, fp, fn)
    pos_support = tp + fn
    macro = [(a + b) / 2 for a, b in zip(neg_metrics, pos_metrics)]
    weighted = [
        ratio_or_zero(a * neg_support + b * pos_support, total_count)
        for a, b in zip(neg_metrics, pos_metrics)
    ]
    rows = [
        build_row("0", neg_metrics, neg_support),
        build_row("1", pos_metrics, pos_support),
        build_row("macro avg", macro, total_count),
        build_row("weighted avg", weighted, total_count),
    ]
    return scored_df.agg(*confusion_aggregates(F.col(PROBABILITY) >= threshold)).select(
        explode_rows(rows)
    )


def cumulative_counts_by_score(
    scored_df: DataFrame, score: str = PROBABILITY, by: Sequence[str] = ()
) -> DataFrame:
    """Return class counts per group and distinct ``score``, the basis of all exact ranking metrics.

    ``frauds`` and ``others`` count the rows with that score. The ``_so_far`` columns count the rows
    with at least that score, and the ``_in_all`` columns hold the group totals. ``scored_df`` is
    read twice, so materialize it first if the scores are expensive to compute.
    """
    counts_df = scored_df.groupBy(*by, F.col(score).alias("score")).agg(
        *_class_counts()
    )
    return running_totals(
        counts_df,
        "score",
        ["frauds", "others"],
        compute_range_boundaries(scored_df, score),
        by,
    )


def areas() -> list[Column]:
    """Return ``roc_auc`` and ``pr_auc`` as aggregates over :func:`cumulative_counts_by_score`.

    Both are null unless both classes are present. A tied positive-negative pair counts as one half.
    ``pr_auc`` is step-wise average precision; trapezoidal integration would overestimate the area
    under a curve with few points.
    """
    positives = F.col("frauds").cast("double")
    negatives = F.col("others").cast("double")
    has_both_classes = (F.sum(positives) > 0) & (F.sum(negatives) > 0)
    concordant_pairs = F.sum(negatives * (F.col("frauds_so_far") - positives / 2))
    roc_auc = F.try_divide(concordant_pairs, F.sum(positives) * F.sum(negatives))
    pr_auc = F.try_divide(F.sum(positives * _cumulative_precision()), F.sum(positives))
    return [
        F.when(has_both_classes, roc_auc).alias("roc_auc"),
        F.when(has_both_classes, pr_auc).alias("pr_auc"),
    ]


def confusion_at_threshold(threshold: float) -> list[Column]:
    """Return :func:`confusion_aggregates` at a threshold over :func:`cumulative_counts_by_score`."""
    return confusion_aggregates(
        F.col("score") >= threshold, F.col("frauds"), F.col("others")
    )


def score_curve(scored_df: DataFrame) -> DataFrame:
    """Compute the ROC and precision-recall curves, with one point per distinct probability."""
    return cumulative_counts_by_score(scored_df).select(
        F.col("score").alias("threshold"),
        F.col("frauds_so_far").alias("true_positive"),
        F.col("others_so_far").alias("false_positive"),
        _cumulative_precision().alias("precision"),
        ratio_or_zero(F.col("frauds_so_far"), F.col("frauds_in_all")).alias("recall"),
        ratio_or_zero(F.col("others_so_far"), F.col("others_in_all")).alias(
            "false_positive_rate"
        ),
    )


def ranking_metrics(
    scored_df: DataFrame, score: str = PROBABILITY, by: Sequence[str] = ()
) -> DataFrame:
    """Compute row counts, exact ROC-AUC and exact average precision per group."""
    return (
        cumulative_counts_by_score(scored_df, score, by)
        .groupBy(*by)
        .agg(*_row_counts(), *areas())
    )


def classifier_metrics(
    scored_df: DataFrame, thresholds: Sequence[float] = REPORTED_THRESHOLDS
) -> DataFrame:
    """Build the published evaluation table: an ``overall`` row, then one row per threshold."""
    row_specs = [
        ("overall", DECISION_THRESHOLD),
        *(("threshold_analysis", t) for t in thresholds),
    ]
    auc_cols = areas()
    rows = [
        [
            F.lit(metric_type).alias("metric_type"),
            _threshold(t),
            *auc_cols,
            *confusion_at_threshold(t),
        ]
        for metric_type, t in row_specs
    ]
    return aggregate_rows(cumulative_counts_by_score(scored_df), rows)


def thresholds_for_capacity(
    scored_df: DataFrame, capacities_per_mille: Sequence[int]
) -> DataFrame:
    """Find the lowest threshold whose flagged rows fit each capacity, without splitting ties."""
    cumulative_count = F.col("frauds_so_far") + F.col("others_so_far")

    def build_row(per_mille: int) -> list[Column]:
        capacity = F.expr(
            f"(frauds_in_all + others_in_all) * {int(per_mille)} div 1000"
        )
        within_capacity = cumulative_count <= capacity
        flagged_count = total(
            F.when(within_capacity, F.col("frauds") + F.col("others"))
        )
        tp = total(F.when(within_capacity, F.col("frauds")))
        return [
            F.lit(per_mille).alias("capacity_per_mille"),
            F.coalesce(F.max(capacity), F.lit(0)).alias("capacity"),
            F.min(F.when(within_capacity, F.col("score"))).alias("threshold"),
            flagged_count.alias("flagged"),
            tp.alias("true_positive"),
            ratio_or_zero(tp, flagged_count).alias("precision"),
            ratio_or_zero(tp, total("frauds")).alias("recall"),
        ]

    return aggregate_rows(
        cumulative_counts_by_score(scored_df),
        [build_row(per_mille) for per_mille in capacities_per_mille],
    )


def binned_ranking_metrics(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Approximate :func:`ranking_metrics` from a log-odds histogram, usually in one pass.

    Each group starts with at most 81,921 bins, regardless of its size. Only the order within a bin
    is lost, and the histogram itself gives a bound on the resulting error. If the bound exceeds the
    tolerances, for example when scores are concentrated in a narrow range, another pass splits that
    group's highest-error bins.
    """
    probability = F.col(PROBABILITY)
    log_odds = F.coalesce(
        F.log(probability) - F.log1p(-probability), (probability - 0.5) * 1000
    )
    clipped = F.greatest(
        F.least(log_odds, F.lit(_LOG_ODDS_LIMIT)), F.lit(-_LOG_ODDS_LIMIT)
    )
    bin_key = F.struct(
        *by, F.floor(clipped * _BINS_PER_LOG_ODDS).alias("log_odds")
    ).alias("cell")
    keyed_df = scored_df.select(bin_key, PROBABILITY, "is_fraud")
    bins = _mark_bins_to_refine(_histogram(keyed_df, F.lit(0)), by)
    while not (bins_to_refine := bins.filter("is_doubtful")).isEmpty():
        candidates_df = keyed_df.join(
            broadcast_if_small(bins_to_refine.select("cell", "low", "high")), "cell"
        )
        sub_bins = _histogram(
            candidates_df.filter(probability.between(F.col("low"), F.col("high"))),
            _sub_bin_index(),
        )
        bins = _mark_bins_to_refine(
            bins.filter("NOT is_doubtful").select(*sub_bins.columns).union(sub_bins), by
        )
    return bins.groupBy(*by).agg(*_row_counts(), *areas())


def _histogram(df: DataFrame, sub_bin: Column) -> DataFrame:
    bounds = F.min(PROBABILITY).alias("low"), F.max(PROBABILITY).alias("high")
    return (
        df.groupBy("cell", sub_bin.alias("part"))
        .agg(*_class_counts(), *bounds)
        .drop("part")
    )


def _sub_bin_index() -> Column:
    """Return a score's sub-bin between ``low`` and ``high``, using a log scale for wide ranges."""
    score = F.col(PROBABILITY)
    low = F.col("low")
    high = F.col("high")
    logs = [
        F.log(F.greatest(value, F.lit(math.ulp(0.0)))) for value in (score, low, high)
    ]
    log_fraction = F.when(
        logs[2] - logs[1] > 1, (logs[0] - logs[1]) / (logs[2] - logs[1])
    )
    return F.struct(
        low,
        F.floor(
            F.coalesce(log_fraction, (score - low) / (high - low)) * _SUB_BINS_PER_SPLIT
        ),
    )


def _mark_bins_to_refine(bins: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add running totals and flag the highest-error bins of groups that may exceed a tolerance."""
    group_window = Window.partitionBy(*by)
    running_window = group_window.orderBy(F.desc("low"))
    positives = F.col("frauds").cast("double")
    negatives = F.col("others").cast("double")
    tp = F.col("frauds_so_far")
    fp = F.col("others_so_far")
    max_precision = F.try_divide(tp, tp + fp - negatives)
    min_precision = (tp - positives + 1) / (tp - positives + 1 + fp)
    unranked_fraction = ratio_or_zero(
        F.when(F.col("low") < F.col("high"), positives),
        F.sum(positives).over(group_window),
    )
    # Worst-case error from the unknown row order within a bin, as a fraction of each tolerance.
    errors = {
        "roc_error": unranked_fraction
        * ratio_or_zero(negatives / 2, F.sum(negatives).over(group_window))
        / ROC_AUC_TOLERANCE,
        "pr_error": F.when(
            unranked_fraction > 0,
            unranked_fraction * (max_precision - min_precision) / PR_AUC_TOLERANCE,
        ),
    }
    max_error = F.greatest(*errors)
    needs_refinement = (
        (F.greatest(*(F.sum(name).over(group_window) for name in errors)) > 1)
        & (
            F.row_number().over(group_window.orderBy(max_error.desc(), "low"))
            <= _MAX_BIN_SPLITS_PER_PASS
        )
        & (max_error > 0)
    )
    return materialize(
        bins.select("*", *(F.col("cell")[name].alias(name) for name in by))
        .withColumns(
            {f"{n}_so_far": F.sum(n).over(running_window) for n in ("frauds", "others")}
        )
        .withColumns(errors)
        .withColumn("is_doubtful", needs_refinement)
    )


def _is_fraud() -> Column:
    return F.col("is_fraud") == 1


def _class_counts() -> list[Column]:
    return [
        F.count_if(_is_fraud()).alias("frauds"),
        F.count_if(~_is_fraud()).alias("others"),
    ]


def _row_counts() -> list[Column]:
    fraud_count = total("frauds")
    return [
        (fraud_count + total("others")).alias("row_count"),
        fraud_count.alias("fraud_rows"),
    ]


def _cumulative_precision() -> Column:
    return ratio_or_zero(
        F.col("frauds_so_far"), F.col("frauds_so_far") + F.col("others_so_far")
    )


def _threshold(value: float) -> Column:
    return F.lit(float(value)).alias("threshold")
