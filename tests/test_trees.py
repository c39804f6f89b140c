"""Test scores and Shapley values against brute-force tree traversal and coalition enumeration."""

import dataclasses
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests import awkward_tables, brute_force, builders
from tests.builders import silver_row, decision_stump, values
from tillwatch.kernels.leaves import MarginPredictor
from tillwatch.kernels.shapley import ShapleyExplainer
from tillwatch.operators import explanations, features, scoring
from tillwatch.queries import explanations as queries
from tillwatch.queries import inputs
from tillwatch.schemas import FEATURES

EDGE_VALUES = [-math.inf, -1.0, -0.0, 0.0, 0.5, 2.0, math.inf]


def random_case(seed, tree_count, depth, row_count, leaf_probability=0.2):
    rng = random.Random(seed)
    thresholds = dict.fromkeys(range(len(FEATURES)), EDGE_VALUES)
    trees = [
        builders.random_tree(rng, depth, thresholds, leaf_probability)
        for _ in range(tree_count)
    ]
    rows = [
        rng.choices([*EDGE_VALUES, math.nan, 0.25], k=len(FEATURES))
        for _ in range(row_count)
    ]
    return trees, pa.Table.from_pylist(builders.tree_rows("r1", trees)[::-1]), rows


@pytest.mark.parametrize(
    ("trees", "depth", "leaf_share"), [(300, 3, 0.3), (3, 9, 0), (2, 0, 0)]
)
def test_margins_match_brute_force_across_tree_shapes(trees, depth, leaf_share):
    trees, table, rows = random_case(depth, trees, depth, 600, leaf_share)
    stages = [0, 1, 150, math.inf]
    actual = MarginPredictor(table, len(FEATURES), stages)(np.array(rows))
    expected = [
        [brute_force.margin(trees[: min(n, 999)], row) for n in stages] for row in rows
    ]
    assert actual.tolist() == expected


@pytest.mark.parametrize(
    ("trees", "depth", "leaf_share"), [(12, 3, 0.2), (1, 11, 0.1), (2, 0, 0)]
)
def test_shapley_values_match_brute_force_across_tree_shapes(trees, depth, leaf_share):
    trees, table, rows = random_case(depth, trees, depth, 4, leaf_share)
    actual = ShapleyExplainer(table, len(FEATURES))(np.array(rows))
    base_value = sum(
        brute_force.expected_tree_value(tree, rows[0], ()) for tree in trees
    )
    expected = [[*brute_force.shapley_values(trees, row), base_value] for row in rows]
    np.testing.assert_allclose(actual, expected, atol=1e-12)


def test_edge_case_explanations_match_brute_force(spark, awkward_data_dir):
    all_trees = awkward_tables.model_tables()["model_trees"]
    trees = [tree for tree in all_trees if tree["run_id"] == inputs.PINNED_RUN_ID]
    eval_df = inputs.later_transactions(spark, awkward_data_dir)
    rows = {
        row[0]: row[1:] for row in features.feature_table(eval_df, "event_id").collect()
    }
    exact_shap = {
        event_id: brute_force.shapley_values(trees, row)
        for event_id, row in rows.items()
    }
    margins = {
        event_id: 0.25 + brute_force.margin(trees, row)
        for event_id, row in rows.items()
    }

    contributions = queries.explain_transactions(spark, awkward_data_dir).collect()
    assert len(contributions) == len(rows) * len(FEATURES)
    for row in contributions:
        feature_index = FEATURES.index(row.feature)
        assert row.shap_value == pytest.approx(
            exact_shap[row.event_id][feature_index], abs=1e-12
        )
        assert row.feature_value == pytest.approx(
            rows[row.event_id][feature_index], nan_ok=True
        )
        assert row.base_value + sum(exact_shap[row.event_id]) == pytest.approx(
            margins[row.event_id]
        )

    means = dict(zip(FEATURES, np.abs(list(exact_shap.values())).mean(axis=0)))
    for row in queries.shap_feature_importance(spark, awkward_data_dir).collect():
        assert row.mean_absolute_shap == pytest.approx(means[row.feature])
        assert row.rank == 1 + sum(mean > means[row.feature] for mean in means.values())

    def rank_features(event_id, key_fn):
        return sorted(
            FEATURES,
            key=lambda name: -key_fn(exact_shap[event_id][FEATURES.index(name)]),
        )

    top_event_id = min(margins, key=lambda event_id: (-margins[event_id], event_id))
    actual = queries.explain_top_transaction(spark, awkward_data_dir)
    assert values(actual, "event_id", "rank", "feature") == [
        (top_event_id, rank, name)
        for rank, name in enumerate(rank_features(top_event_id, abs)[:10], 1)
    ]

    expected = [
        (event_id, rank, name)
        for event_id in sorted(rows)
        for rank, name in enumerate(rank_features(event_id, float)[:3], 1)
        if margins[event_id] >= 0 and exact_shap[event_id][FEATURES.index(name)] > 0
    ]
    actual = queries.alert_reason_codes(spark, awkward_data_dir)
    assert expected and values(actual, "event_id", "reason_rank", "feature") == expected


def test_reason_code_ties_are_broken_by_feature_order(spark):
    model = builders.build_model(
        spark, [decision_stump("month", 1, -1, 1), decision_stump("amt", 1, -1, 1)]
    )
    reasons_df = explanations.reason_codes(
        builders.silver(spark, [silver_row()]), model
    )
    assert values(reasons_df, "reason_rank", "feature") == [(1, "amt"), (2, "month")]


def test_summed_contributions_reproduce_pinned_model_scores(
    spark, data_dir, pinned_model
):
    eval_df = inputs.later_transactions(spark, data_dir)
    margin = F.sum("shap_value") + F.max("base_value")
    contributions_df = explanations.contributions(eval_df, pinned_model)
    margins_df = contributions_df.groupBy("event_id").agg(margin.alias("m"))
    abs_error = F.abs(1 / (1 + F.exp(-F.col("m"))) - F.col("fraud_probability"))
    joined_df = scoring.score(eval_df, pinned_model).join(margins_df, "event_id")
    assert joined_df.filter(abs_error < 1e-12).count() == eval_df.count()


def test_sampled_importance_is_within_five_standard_errors(spark, data_dir):
    abs_shap = F.abs("shap_value")
    by_feature = queries.explain_transactions(spark, data_dir).groupBy("feature")
    population_stats = {
        row[0]: row[1:]
        for row in by_feature.agg(F.avg(abs_shap), F.stddev(abs_shap)).collect()
    }
    sampled = queries.sampled_shap_importance(spark, data_dir, size=300).collect()
    assert {row.feature for row in sampled} == set(FEATURES)
    for row in sampled:
        mean, stddev = population_stats[row.feature]
        assert row.explained_rows == 300
        assert row.mean_absolute_shap == pytest.approx(
            mean, abs=5 * stddev / math.sqrt(300)
        )


def test_model_exceeding_broadcast_limit_is_applied_in_chunks(
    spark, small_data_dir, pinned_model
):
    eval_df = inputs.later_transactions(spark, small_data_dir)
    chunked_model = dataclasses.replace(pinned_model, max_broadcast_nodes=7_000)
    assert len(chunked_model.margin_parts) == 3
    for operator, key_cols, value_col in (
        (scoring.score, ["event_id"], "fraud_probability"),
        (explanations.contributions, ["event_id", "feature"], "shap_value"),
    ):
        expected, actual = (
            values(operator(eval_df, m), *key_cols, value_col)
            for m in (pinned_model, chunked_model)
        )
        assert [row[-1] for row in actual] == pytest.approx(
            [row[-1] for row in expected], abs=1e-12
        )
