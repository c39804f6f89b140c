"""Level-wise growth of a regression tree from aggregated histograms, without row access."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np

from tillwatch.kernels.draws import feature_subsets
from tillwatch.kernels.histograms import RESIDUAL, ROWS, SQUARE, WEIGHT, histograms

# Use histogram subtraction (parent minus sibling) only for large nodes in large trees.
# Elsewhere it saves little, and its rounding error would break ties between equal-gain splits.
_LARGE_TREE_ROWS = 350_000
_LARGE_NODE_ROWS = 10_000


@dataclass(frozen=True)
class TreeSettings:
    """Settings shared by all trees in a training run."""

    cuts: list
    fraud_weight: float
    max_depth: int
    learning_rate: float
    feature_share: float
    min_rows_per_leaf: int
    seed: int


def grow_tree(
    aggregate: Callable, settings: TreeSettings, tree_index: int
) -> tuple[list, np.ndarray, list]:
    """Grow one tree and return its splits, per-node margin updates and serialized nodes.

    ``aggregate(fn)`` sums ``fn`` over all samples and is called once per level.
    ``tree_index`` is zero-based.
    """
    feature_count = len(settings.cuts)
    bin_count = max(map(len, settings.cuts)) + 1
    subset_size = math.ceil(settings.feature_share * feature_count)
    subsets = feature_subsets(settings.seed + tree_index, feature_count, subset_size)
    build_histograms = partial(
        histograms, bin_count=bin_count, fraud_weight=settings.fraud_weight
    )
    splits, gains, node_stats, level, derived_nodes = [], [], [], [0], {}
    for depth in range(max(settings.max_depth, 1)):
        scan_nodes = [node for node in level if node not in derived_nodes]
        hist_by_node = dict(
            zip(
                scan_nodes,
                aggregate(partial(build_histograms, splits=splits, nodes=scan_nodes)),
            )
        )
        for node, (parent_hist, sibling) in derived_nodes.items():
            hist = parent_hist - hist_by_node[sibling]
            hist_by_node[node] = np.where(hist[..., [ROWS]] > 0, hist, 0.0)
        children, derived_nodes = [], {}
        for node, subset in zip(level, subsets):
            subset = [
                feature for feature in subset if len(settings.cuts[feature])
            ] or subset
            left = hist_by_node[node][subset].cumsum(axis=1)
            right = left[:, -1:] - left
            if node == 0:
                node_stats.append(left[0, 0] + right[0, 0])
            gain = _split_gains(
                node_stats[node], left, right, settings.min_rows_per_leaf
            )
            best = divmod(int(gain.argmax()), bin_count)
            if gain[best] <= 0 or depth == settings.max_depth:
                continue
            splits.append((node, subset[best[0]], best[1]))
            gains.append(gain[best])
            node_stats += [left[best], right[best]]
            child_ids = (len(node_stats) - 2, len(node_stats) - 1)
            impure = [
                child
                for child in child_ids
                if abs(_variance(node_stats[child])) >= np.finfo(float).eps
            ]
            children += impure
            smaller, larger = sorted(
                child_ids, key=lambda child: node_stats[child][ROWS]
            )
            is_large = (
                node_stats[0][ROWS] >= _LARGE_TREE_ROWS
                and node_stats[larger][ROWS] >= _LARGE_NODE_ROWS
            )
            if is_large and len(impure) == 2:
                derived_nodes[larger] = hist_by_node[node], smaller
        if not (level := children[::-1]):
            break

    means = [
        stats[RESIDUAL] / stats[WEIGHT] if stats[ROWS] else 0.0 for stats in node_stats
    ]
    steps = np.array(means) * (settings.learning_rate if tree_index else 1.0)
    return (
        splits,
        steps,
        _serialize_nodes(splits, gains, node_stats, steps, settings.cuts),
    )


def _variance(stats: np.ndarray) -> np.ndarray:
    weight = stats[..., WEIGHT]
    residual = stats[..., RESIDUAL]
    return (stats[..., SQUARE] - residual * residual / weight) / weight


def _split_gains(
    parent: np.ndarray, left: np.ndarray, right: np.ndarray, min_rows: int
) -> np.ndarray:
    """Return each split's variance reduction, or 0 if a child has fewer than ``min_rows`` rows."""
    with np.errstate(divide="ignore", invalid="ignore"):
        gain, weight = _variance(parent), left[..., WEIGHT] + right[..., WEIGHT]
        for child in (left, right):
            gain = gain - child[..., WEIGHT] / weight * _variance(child)
    return np.where(
        np.minimum(left[..., ROWS], right[..., ROWS]) >= min_rows, gain, 0.0
    )


def _serialize_nodes(
    splits: list, gains: list, node_stats: list, steps: np.ndarray, thresholds: list
) -> list:
    """Serialize nodes in preorder to the ``model_trees`` schema, merging equal sibling leaves."""
    split_index_by_node = {
        split[0]: split_index for split_index, split in enumerate(splits)
    }

    def serialize_subtree(node: int, offset: int) -> list[dict]:
        cover = float(node_stats[node][WEIGHT])
        leaf = {
            "left_children": -1,
            "right_children": -1,
            "split_indices": -1,
            "split_conditions": 0.0,
            "default_left": False,
            "leaf_values": 2 * float(steps[node]),
            "covers": cover,
            "gains": 0.0,
        }
        if (split_index := split_index_by_node.get(node)) is None:
            return [leaf]
        left = serialize_subtree(2 * split_index + 1, offset + 1)
        right = serialize_subtree(2 * split_index + 2, offset + 1 + len(left))
        if len(left + right) == 2 and left[0]["leaf_values"] == right[0]["leaf_values"]:
            return [left[0] | {"covers": cover}]
        _, feature, split_bin = splits[split_index]
        split = leaf | {
            "left_children": offset + 1,
            "right_children": offset + 1 + len(left),
            "split_indices": feature,
            # Bin upper bounds are inclusive, but saved trees branch left on value < condition.
            "split_conditions": math.nextafter(
                thresholds[feature][split_bin], math.inf
            ),
            "default_left": True,
            "leaf_values": 0.0,
            "gains": float(gains[split_index]) * cover,
        }
        return [split, *left, *right]

    return serialize_subtree(0, 0)
