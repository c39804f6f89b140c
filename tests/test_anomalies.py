"""Test the isolation forest and the anomaly reports."""

import math
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests import builders
from tests.brute_force import roc_auc_and_average_precision
from tests.builders import silver_row, values
from tests.side_by_side import started
from tillwatch.kernels.isolation import (
    PathLengthScorer,
    expected_path_length,
    grow_tree,
)
from tillwatch.operators import anomalies
from tillwatch.operators.anomalies import ForestParameters
from tillwatch.plans import serving
from tillwatch.queries import anomalies as queries
from tillwatch.queries.scoring import score_to_gold
from tillwatch.sources import registry

SMALL_FOREST = ForestParameters(trees=40, rows_per_tree=128, sample_rows=300)
QUERIES = (
    queries.detect_anomalies,
    queries.anomaly_metrics,
    queries.anomaly_score_summary,
    queries.top_anomalies,
    queries.fraud_rate_by_anomaly_flag,
    queries.anomaly_by_risk_band,
)


@pytest.fixture(scope="module")
def history(spark):
    rng = random.Random(0)
    rows = [
        silver_row(n, amt=rng.gauss(50, 5), lat=rng.gauss(35, 1)) for n in range(600)
    ]
    return builders.silver(
        spark, [*rows, silver_row(601, amt=math.inf), silver_row(602, dob=None)]
    )


@pytest.fixture(scope="module")
def result_of(spark, data_dir):
    """Yield a function that returns an anomaly query's sorted rows on the sample tables."""
    with started(
        spark, QUERIES, lambda session, query: query(session, data_dir).collect()
    ) as futures:
        yield lambda query: sorted(futures[query].result())


@pytest.fixture(scope="module")
def detected(result_of):
    return pd.DataFrame(row.asDict() for row in result_of(queries.detect_anomalies))


def test_expected_path_length_matches_unsuccessful_bst_search():
    harmonic = sum(1 / n for n in range(1, 10_000))
    assert expected_path_length([0, 1, 2]).tolist() == [0, 0, 1]
    assert expected_path_length(10_000) == pytest.approx(
        2 * harmonic - 2 * 9_999 / 10_000, rel=1e-5
    )


def test_tree_splits_are_nonempty_and_path_length_adjusts_for_leaf_size():
    rng = np.random.default_rng(0)
    rows = np.column_stack([rng.integers(0, 9, 200), np.ones(200), rng.random(200)])
    rows[:70], rows[70, 2], rows[71, 2] = rows[0], 1.7e308, -1.7e308
    tree = grow_tree(rows, rng)
    expected = np.zeros(200)

    def traverse(node, indices, depth):
        if tree["child"][node] == node:
            assert depth == 8 or (rows[indices] == rows[indices[0]]).all()
            expected[indices] = depth + expected_path_length(len(indices))
            return
        right_mask = rows[indices, tree["feature"][node]] > tree["cut"][node]
        assert 0 < right_mask.sum() < len(indices)
        traverse(tree["child"][node], indices[~right_mask], depth + 1)
        traverse(tree["child"][node] + 1, indices[right_mask], depth + 1)

    traverse(0, np.arange(200), 0)
    excess = PathLengthScorer(pa.Table.from_pylist([{"tree_id": 0, **tree}]), 200, 1)(
        rows
    )
    np.testing.assert_allclose((1 + excess[:, 0]) * expected_path_length(200), expected)


def test_flags_outlier_and_drops_rows_with_missing_features(spark, history):
    scoring_rows = [
        silver_row(1, amt=50.0, lat=35.0),
        silver_row(2, amt=50.0, lat=35.0, is_fraud=1),
        silver_row(3, amt=5000.0, lat=-60.0),
        silver_row(4, city_pop=math.nan),
    ]
    scored = anomalies.fit_forest(history, SMALL_FOREST).score(
        builders.silver(spark, scoring_rows)
    )
    inlier, fraud_inlier, outlier = scored.orderBy("event_id").collect()
    assert (
        -0.5
        < inlier.anomaly_score
        == fraud_inlier.anomaly_score
        < 0
        < outlier.anomaly_score
        < 0.5
    )
    assert (inlier.anomaly_flag, outlier.anomaly_flag) == (0, 1)


def test_forest_is_deterministic_for_a_given_seed(history):
    def fit_and_score(train_df, parameters=SMALL_FOREST, **options):
        forest = anomalies.fit_forest(train_df, parameters, **options)
        return [
            score
            for _, score in values(forest.score(history), "event_id", "anomaly_score")
        ]

    expected = fit_and_score(history)
    assert (
        fit_and_score(history.repartition(7).withColumn("is_fraud", F.lit(1)))
        == expected
    )
    assert fit_and_score(history, max_broadcast_nodes=1_500) == pytest.approx(
        expected, abs=1e-12
    )
    assert fit_and_score(history, ForestParameters(40, 128, 300, seed=7)) != expected


@pytest.mark.parametrize("count", [0, 1, 5])
def test_empty_or_constant_training_data_flags_no_anomalies(spark, count):
    forest = anomalies.fit_forest(builders.silver(spark, map(silver_row, range(count))))
    (row,) = forest.score(builders.silver(spark, [silver_row(amt=1e9)])).collect()
    assert (row.anomaly_score, row.anomaly_flag) == (pytest.approx(0, abs=1e-12), 0)


def test_detects_held_out_fraud(result_of, detected):
    (metrics,) = result_of(queries.anomaly_metrics)
    by_flag = detected.groupby("anomaly_flag").is_fraud
    aucs = roc_auc_and_average_precision(
        list(zip(detected.anomaly_score, detected.is_fraud))
    )
    counts = (len(detected), by_flag.size()[1], by_flag.size()[0])
    rates = (detected.anomaly_flag.mean(), *by_flag.mean())
    assert metrics == pytest.approx((*aucs, *counts, *rates))
    assert metrics.roc_auc > 0.7 and 0.01 < metrics.anomaly_rate < 0.4
    assert metrics.anomaly_group_fraud_rate > metrics.normal_group_fraud_rate


def test_reports_match_scores(result_of, detected):
    score = detected.anomaly_score
    quantiles = score.quantile([0, 0.5, 0.9, 0.95, 0.99, 1])
    (summary,) = result_of(queries.anomaly_score_summary)
    assert summary == pytest.approx(
        (len(score), score.mean(), score.std(), *quantiles), rel=1e-9
    )

    ranked = detected.sort_values(
        ["anomaly_score", "event_id"], ascending=[False, True]
    )
    top = [(row.rank, row.event_id) for row in result_of(queries.top_anomalies)]
    assert top == list(enumerate(ranked.event_id[:10], 1))

    by_flag = detected.groupby("anomaly_flag").is_fraud.agg(["size", "sum", "mean"])
    actual = result_of(queries.fraud_rate_by_anomaly_flag)
    assert actual == list(by_flag.itertuples(name=None))


def test_crosstab_covers_every_risk_band_and_flag(spark, data_dir, result_of, detected):
    bands = score_to_gold(spark, data_dir).select("event_id", "risk_band")
    merged = detected.merge(bands.toPandas())
    cells = result_of(queries.anomaly_by_risk_band)
    assert len(cells) == 6
    for cell in cells:
        band_rows = merged[merged.risk_band == cell.risk_band]
        cell_rows = band_rows[band_rows.anomaly_flag == cell.anomaly_flag]
        assert cell[2:] == (
            len(cell_rows),
            cell_rows.is_fraud.sum(),
            len(band_rows),
            band_rows.is_fraud.sum(),
        )


def test_reports_without_transactions(spark, empty_data_dir):
    assert queries.anomaly_score_summary(spark, empty_data_dir).first() == (
        0,
        *[None] * 8,
    )
    assert queries.anomaly_metrics(spark, empty_data_dir).first()[1:6] == (
        None,
        0,
        0,
        0,
        None,
    )
    by_flag = queries.fraud_rate_by_anomaly_flag(spark, empty_data_dir)
    assert by_flag.collect() == [(0, 0, 0, None), (1, 0, 0, None)]


@pytest.mark.parametrize("count", [1, 200])
def test_forest_save_and_load_preserves_scores(spark, lake, count):
    df = builders.silver(spark, [silver_row(n, amt=float(n**2)) for n in range(count)])
    fitted = anomalies.fit_forest(df, SMALL_FOREST)
    registry.save_forest(lake, fitted)
    before, after = (
        forest.score(df) for forest in (fitted, registry.load_forest(lake))
    )
    assert values(after, "anomaly_score") == pytest.approx(
        values(before, "anomaly_score")
    )


def test_missing_or_unparseable_metric_is_served_as_null(spark):
    metric_rows = [
        ("roc_auc", "0.8"),
        ("pr_auc", "n/a"),
        ("evaluation_rows", "12.0"),
        ("other", "1"),
    ]
    metrics_df = spark.createDataFrame(metric_rows, "metric string, value string")
    view_df = serving.standard_view(
        spark, "anomaly_metrics", anomaly_figures=metrics_df
    )
    assert view_df.first() == (0.8, None, 12, *[None] * 5)
