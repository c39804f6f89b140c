"""Isolation trees (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate."""

import numpy as np
import pyarrow as pa


def expected_path_length(sizes) -> np.ndarray:
    """Return the average number of splits needed to isolate a row, for each node size."""
    sizes = np.asarray(sizes, float)
    clipped = np.maximum(sizes, 3)
    harmonic = np.log(clipped - 1) + np.euler_gamma
    return np.where(
        sizes > 2, 2 * harmonic - 2 * (clipped - 1) / clipped, np.maximum(sizes - 1, 0)
    )


def grow_tree(rows: np.ndarray, rng: np.random.Generator) -> dict:
    """Grow one isolation tree level by level and return it as per-node arrays.

    A row goes to ``child`` if its ``feature`` is at most ``cut``, otherwise to ``child + 1``. A
    leaf points to itself, and its ``path_length`` includes an adjustment for its unsplit rows.
    """
    max_depth = int(np.ceil(np.log2(max(len(rows), 2))))
    levels = []
    first_node = 0
    sizes = np.array([len(rows)])
    while sizes.size:
        offsets = np.cumsum(sizes) - sizes
        nodes = np.arange(sizes.size)
        low = np.minimum.reduceat(rows, offsets)
        high = np.maximum.reduceat(rows, offsets)
        is_splittable = high > low
        is_split = is_splittable.any(axis=1) & (len(levels) < max_depth)
        feature = (rng.random(is_splittable.shape) + is_splittable).argmax(axis=1)
        low = low[nodes, feature]
        high = high[nodes, feature]
        fraction = rng.random(sizes.size)
        threshold = np.clip(
            (1 - fraction) * low + fraction * high, low, np.nextafter(high, low)
        )
        left_child = first_node + sizes.size + 2 * (np.cumsum(is_split) - 1)
        levels.append(
            {
                "child": np.where(is_split, left_child, first_node + nodes),
                "feature": feature,
                "cut": np.where(is_split, threshold, np.inf),
                "path_length": len(levels) + expected_path_length(sizes),
            }
        )
        first_node += sizes.size
        row_nodes = np.repeat(nodes, sizes)
        active_rows = np.flatnonzero(is_split[row_nodes])
        row_nodes = row_nodes[active_rows]
        target = (
            left_child[row_nodes]
            - first_node
            + (rows[active_rows, feature[row_nodes]] > threshold[row_nodes])
        )
        rows = rows[active_rows[np.argsort(target, kind="stable")]]
        sizes = np.bincount(target)
    tree = {
        name: np.concatenate([level[name] for level in levels]) for name in levels[0]
    }
    return {"depth": len(levels) - 1, **tree}


class PathLengthScorer:
    """Computes each row's relative deviation from the expected path length.

    Features must be finite. The result is the contribution of ``trees`` to the mean over a forest
    of ``forest_size`` trees.
    """

    def __init__(self, trees: pa.Table, rows_per_tree: int, forest_size: int):
        trees = trees.sort_by("tree_id")
        names = ("child", "feature", "cut", "path_length")
        columns = [[nodes.values.to_numpy() for nodes in trees[name]] for name in names]
        self.trees = list(zip(trees["depth"].to_pylist(), *columns))
        self.usual_length = float(expected_path_length(rows_per_tree))
        self.forest_size = forest_size

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        values = rows.ravel()
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        deviation = np.zeros(len(rows))
        for depth, child, feature, threshold, path_length in self.trees:
            node = np.zeros(len(rows), np.int64)
            for _ in range(depth):
                goes_right = values.take(
                    row_offsets + feature.take(node)
                ) > threshold.take(node)
                node = child.take(node) + goes_right
            deviation += path_length.take(node) - self.usual_length
        return deviation[:, None] / (self.usual_length * self.forest_size)
