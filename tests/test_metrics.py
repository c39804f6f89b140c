"""Tests for ranking metrics against reference implementations."""

import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.brute_force import roc_auc_and_average_precision
from tests.builders import values
from tillwatch.operators import metrics
from tillwatch.queries import evaluation, inputs


def make_scores_df(spark, groups):
    rows = [
        (name, score, label) for name, pairs in groups.items() for score, label in pairs
    ]
    return spark.createDataFrame(
        rows, "g string, fraud_probability double, is_fraud int"
    )


def random_labelled_scores(count, score_fn):
    rng = random.Random(count)
    samples = [rng.random() for _ in range(count)]
    return [(score_fn(value), int(rng.random() < value**3)) for value in samples]


def test_auc_metrics_match_brute_force(spark):
    groups = {
        "distinct": random_labelled_scores(900, lambda value: value),
        "a third tied": random_labelled_scores(
            600, lambda value: 0.5 if 0.4 < value < 0.73 else value
        ),
        "only the ends": random_labelled_scores(200, lambda value: float(value > 0.8)),
        None: [(0.2, 0), (0.2, 1)],
        "no fraud": [(0.1, 0), (0.9, 0)],
        "only fraud": [(0.1, 1)],
    }
    actual = metrics.ranking_metrics(make_scores_df(spark, groups), by=["g"]).collect()
    assert len(actual) == len(groups)
    for row in actual:
        assert (row.roc_auc, row.pr_auc) == pytest.approx(
            roc_auc_and_average_precision(groups[row.g]), abs=1e-13
        )


def test_roc_auc_matches_mllib_and_is_invariant_to_increasing_transform(
    spark, data_dir
):
    scores_df = inputs.read_stored_scores(spark, data_dir)
    exact = metrics.ranking_metrics(scores_df).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="fraud_probability", labelCol="is_fraud", numBins=0
    )
    assert exact.roc_auc == pytest.approx(evaluator.evaluate(scores_df), rel=1e-12)
    rescaled_df = scores_df.withColumn(
        "stretched", F.col("fraud_probability") * 1024 - 512
    )
    assert metrics.ranking_metrics(rescaled_df, "stretched").first() == pytest.approx(
        exact
    )


def test_binned_metrics_skip_exact_fallback_for_typical_scores(
    spark, large_data_dir, monkeypatch
):
    group_cols = ["model_version"]
    scores_df = inputs.read_stored_scores(spark, large_data_dir)
    exact = sorted(metrics.ranking_metrics(scores_df, by=group_cols).collect())
    monkeypatch.delattr(metrics, "ranking_metrics")
    binned = sorted(evaluation.approx_ranking_metrics(spark, large_data_dir).collect())
    assert [row[:3] for row in binned] == [row[:3] for row in exact]
    for estimate, expected in zip(binned, exact):
        assert estimate.roc_auc == pytest.approx(
            expected.roc_auc, abs=metrics.ROC_AUC_TOLERANCE
        )
        assert estimate.pr_auc == pytest.approx(
            expected.pr_auc, abs=metrics.PR_AUC_TOLERANCE
        )


def test_binned_metrics_are_within_tolerance_when_scores_share_one_bin(spark):
    groups = {
        "crowded": random_labelled_scores(400, lambda value: 0.6 + value * 1e-9),
        "ends": [(0.0, 0), (1e-300, 1), (1.0, 1), (1 - 1e-16, 0)],
        "one class": [(0.0, 0), (1.0, 0)],
    }
    metrics_df = metrics.binned_ranking_metrics(make_scores_df(spark, groups), ["g"])
    for name, *aucs in values(metrics_df, "g", "roc_auc", "pr_auc"):
        assert aucs == pytest.approx(
            roc_auc_and_average_precision(groups[name]), abs=metrics.ROC_AUC_TOLERANCE
        )


def test_exact_fallback_does_not_affect_other_groups(spark):
    typical_groups = {"usual": random_labelled_scores(20_000, lambda value: value)}
    all_groups = typical_groups | {
        "tiny": [(0.5, 0), (0.5 + 1e-9, 1)],
        None: [(0.0, 1), (5e-324, 0)],
    }
    (baseline,) = metrics.binned_ranking_metrics(
        make_scores_df(spark, typical_groups), ["g"]
    ).collect()
    metrics_df = metrics.binned_ranking_metrics(
        make_scores_df(spark, all_groups), ["g"]
    )
    actual = {row.g: row for row in metrics_df.collect()}
    exact = metrics.ranking_metrics(make_scores_df(spark, typical_groups)).first()
    assert (
        actual["usual"].pr_auc
        == pytest.approx(baseline.pr_auc, abs=1e-12)
        != exact.pr_auc
    )
    assert (actual["tiny"][3:], actual[None][3:]) == ((1.0, 1.0), (0.0, 0.5))
