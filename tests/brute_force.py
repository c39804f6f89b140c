"""Brute-force reference implementations for verifying the library's optimized algorithms."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from itertools import combinations


def expected_tree_value(
    tree: dict, row: Sequence[float | None], coalition: Collection[int], node=0
) -> float:
    """Return the tree's expected output given only the features indexed by ``coalition``."""
    left = tree["left_children"][node]
    right = tree["right_children"][node]
    if left == -1:
        return tree["leaf_values"][node]
    feature_idx = tree["split_indices"][node]
    if feature_idx not in coalition:
        weights = {child: tree["covers"][child] for child in (left, right)}
        weighted_sum = sum(
            w * expected_tree_value(tree, row, coalition, child)
            for child, w in weights.items()
        )
        return weighted_sum / sum(weights.values())
    value = row[feature_idx]
    is_missing = value is None or math.isnan(value)
    go_left = (
        tree["default_left"][node]
        if is_missing
        else value < tree["split_conditions"][node]
    )
    return expected_tree_value(tree, row, coalition, left if go_left else right)


def margin(trees: Sequence[dict], row: Sequence[float | None]) -> float:
    return sum(expected_tree_value(tree, row, range(len(row))) for tree in trees)


def shapley_values(trees: Sequence[dict], row: Sequence[float | None]) -> list[float]:
    """Compute exact Shapley values by enumerating all coalitions of each tree's split features."""
    contributions = [0.0] * len(row)
    for tree in trees:
        features = {
            f
            for f, left in zip(tree["split_indices"], tree["left_children"])
            if left != -1
        }
        coalitions = [
            frozenset(c)
            for n in range(len(features) + 1)
            for c in combinations(features, n)
        ]
        payoffs = {
            coalition: expected_tree_value(tree, row, coalition)
            for coalition in coalitions
        }
        for coalition in coalitions:
            for feature_idx in features - coalition:
                normalizer = len(features) * math.comb(
                    len(features) - 1, len(coalition)
                )
                contributions[feature_idx] += (
                    payoffs[coalition | {feature_idx}] - payoffs[coalition]
                ) / normalizer
    return contributions


def roc_auc_and_average_precision(
    predictions: Sequence[tuple[float, int]],
) -> tuple[float | None, float | None]:
    """Compute ROC-AUC and average precision of ``(score, label)`` pairs by pairwise comparison."""
    positives = [score for score, label in predictions if label == 1]
    negatives = [score for score, label in predictions if label == 0]
    if not positives or not negatives:
        return None, None
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    flagged_labels = [
        [label for score, label in predictions if score >= threshold]
        for threshold in positives
    ]
    average_precision = sum(
        sum(labels) / len(labels) for labels in flagged_labels
    ) / len(positives)
    return u_statistic / (len(positives) * len(negatives)), average_precision
