"""Exact Shapley values for boosted trees, marginalizing absent features by training weight.

Uses the value function of path-dependent TreeSHAP (Lundberg et al., 2018). It is a sum of one term
per leaf, which depends only on which of a row's features are within the leaf's bounds. With
``in_bounds`` as a 0/1 indicator and ``z`` the cover fraction, feature ``i`` contributes

    value * (in_bounds[i] - z[i]) * integral over t in [0, 1] of the product,
                                    for j != i, of (t * in_bounds[j] + (1 - t) * z[j])

Each leaf depends on few features, so contributions are precomputed for every ``in_bounds`` pattern.
"""

import numpy as np
import pyarrow as pa

from tillwatch.kernels.leaves import LeafBounds, to_bins

_LEAVES_PER_BATCH = 64
_TABLE_CACHE_BYTES = 64 * 1024 * 1024


class ShapleyExplainer:
    """Computes each row's per-feature contributions, followed by the expected margin."""

    def __init__(self, trees: pa.Table, feature_count: int):
        self.boxes = bounds = LeafBounds(trees, feature_count)
        self.expected = float(bounds.value @ bounds.cover_share.prod(axis=1))
        # Gauss-Legendre quadrature: rule n is exact for a leaf with n + 1 features.
        self.rules = [
            np.polynomial.legendre.leggauss(n // 2 + 1) for n in range(feature_count)
        ]
        feature_masks = bounds.is_tested @ (1 << np.arange(feature_count))
        self.groups = []
        self.tables = {}
        self.table_bytes = 0
        for feature_mask in np.unique(feature_masks[feature_masks > 0]):
            leaves = np.flatnonzero(feature_masks == feature_mask)
            self.groups += np.split(
                leaves, range(_LEAVES_PER_BATCH, len(leaves), _LEAVES_PER_BATCH)
            )

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        result = np.zeros((rows.shape[1] + 1, len(rows)))
        result[-1] = self.expected
        bin_dtype = np.min_scalar_type(max(map(len, self.boxes.cuts)) + 1)
        bins = [column.astype(bin_dtype) for column in to_bins(rows, self.boxes.cuts)]
        missing_indices = [np.flatnonzero(np.isnan(values)) for values in rows.T]
        for leaves in self.groups:
            features = np.flatnonzero(self.boxes.is_tested[leaves[0]])
            patterns = self._patterns(leaves, features, bins, missing_indices)
            contributions = np.zeros((len(rows), len(features)))
            for leaf_table, pattern in zip(self._table(leaves, features), patterns):
                contributions += leaf_table.take(pattern, axis=0)
            result[features] += contributions.T
        return result.T

    def _patterns(self, leaves, features, bins, missing_indices) -> np.ndarray:
        """Return a bitmask per leaf and row, with bit ``k`` set if ``features[k]`` is in bounds."""
        patterns = np.zeros(
            (len(leaves), len(bins[0])), np.min_scalar_type(2 ** len(features) - 1)
        )
        for feature in features[::-1]:
            column = bins[feature]
            first_bin = self.boxes.first[leaves, feature, None].astype(column.dtype)
            last_bin = self.boxes.last[leaves, feature, None].astype(column.dtype)
            in_bounds = (column >= first_bin) & (column <= last_bin)
            in_bounds[:, missing_indices[feature]] = self.boxes.takes_missing[
                leaves, feature, None
            ]
            patterns += patterns
            patterns += in_bounds.view(np.uint8)
        return patterns

    def _table(self, leaves, features) -> np.ndarray:
        """Return the :meth:`_answers` table, caching it for the task's later batches if it fits."""
        if leaves[0] in self.tables:
            return self.tables[leaves[0]]
        table = self._answers(leaves, features)
        if self.table_bytes + table.nbytes <= _TABLE_CACHE_BYTES:
            self.tables[leaves[0]], self.table_bytes = (
                table,
                self.table_bytes + table.nbytes,
            )
        return table

    def _answers(self, leaves, features) -> np.ndarray:
        """Compute the contribution lookup table, indexed by leaf, pattern and feature."""
        feature_count = len(features)
        in_bounds = (
            np.arange(2**feature_count)[:, None] >> np.arange(feature_count)
        ) & 1
        cover_fraction = self.boxes.cover_share[leaves][:, None, features]
        integral = 0.0
        for point, weight in zip(*self.rules[feature_count - 1]):
            t = (point + 1) / 2
            factors = t * in_bounds + (1 - t) * cover_fraction
            integral = (
                integral + weight / 2 * factors.prod(axis=2, keepdims=True) / factors
            )
        table = (
            self.boxes.value[leaves, None, None]
            * (in_bounds - cover_fraction)
            * integral
        )
        return np.ascontiguousarray(table)
