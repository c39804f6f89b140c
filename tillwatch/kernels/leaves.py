"""Boosted tree inference using per-leaf feature bounds and bitmask lookups."""

import numpy as np
import pyarrow as pa

_WORD_BITS = 64
_BLOCK_NODES = 16_384
_ROWS_PER_BATCH = 512


class LeafBounds:
    """The feature ranges that reach each leaf of a tree ensemble.

    Split thresholds divide each feature into bins. For leaf ``l`` and feature ``f``, bins
    ``first[l, f]`` through ``last[l, f]`` satisfy the leaf's decision path. ``takes_missing[l, f]``
    is true if missing values do, and ``cover_share[l, f]`` is the fraction of training weight that
    does.
    """

    def __init__(self, trees: pa.Table, feature_count: int):
        def flatten_column(name):
            return trees[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)

        sizes = node_counts(trees)
        roots = np.cumsum(sizes) - sizes
        tree_by_node = np.repeat(np.arange(len(sizes)), sizes)
        left = flatten_column("left_children")
        right = flatten_column("right_children")
        feature = flatten_column("split_indices")
        condition = flatten_column("split_conditions")
        default_left = flatten_column("default_left")
        cover = flatten_column("covers")
        is_split = left != -1

        self.cuts = []
        split_bins = np.zeros(len(left), np.int32)
        for index in range(feature_count):
            uses_feature = is_split & (feature == index)
            thresholds, split_bins[uses_feature] = np.unique(
                condition[uses_feature], return_inverse=True
            )
            self.cuts.append(thresholds)

        shape = (len(left), feature_count)
        first_bin = np.zeros(shape, np.int32)
        last_bin = np.tile(
            np.array([len(thresholds) for thresholds in self.cuts], np.int32),
            (len(left), 1),
        )
        accepts_missing = np.ones(shape, bool)
        cover_fraction = np.ones(shape)
        is_tested = np.zeros(shape, bool)
        level = roots
        while (level := level[is_split[level]]).size:
            split_feature = feature[level]
            split_bin = split_bins[level]
            left_child, right_child = (
                side[level] + roots[tree_by_node[level]] for side in (left, right)
            )
            for child, is_default in (
                (left_child, default_left[level]),
                (right_child, ~default_left[level]),
            ):
                for inherited in (
                    first_bin,
                    last_bin,
                    accepts_missing,
                    cover_fraction,
                    is_tested,
                ):
                    inherited[child] = inherited[level]
                accepts_missing[child, split_feature] &= is_default
                cover_fraction[child, split_feature] *= cover[child] / (
                    cover[left_child] + cover[right_child]
                )
                is_tested[child, split_feature] = True
            last_bin[left_child, split_feature] = np.minimum(
                last_bin[left_child, split_feature], split_bin
            )
            first_bin[right_child, split_feature] = np.maximum(
                first_bin[right_child, split_feature], split_bin + 1
            )
            level = np.concatenate([left_child, right_child])

        is_leaf = ~is_split
        self.tree = tree_by_node[is_leaf]
        self.value = flatten_column("leaf_values")[is_leaf]
        self.first = first_bin[is_leaf]
        self.last = last_bin[is_leaf]
        self.takes_missing = accepts_missing[is_leaf]
        self.cover_share = cover_fraction[is_leaf]
        self.is_tested = is_tested[is_leaf]


class LeafLookup:
    """Finds a row's leaf in every tree without tree traversal.

    For each feature and bin, a bitmask marks the reachable leaves. The bitwise AND of a row's
    masks has one bit set per tree. This is the bit-vector scheme of Lucchese et al., SIGIR 2015.
    """

    def __init__(self, trees: pa.Table, feature_count: int):
        bounds = LeafBounds(trees, feature_count)
        leaf_counts = np.bincount(bounds.tree)
        word_counts = -(-leaf_counts // _WORD_BITS)
        leaf_index = (
            np.arange(len(bounds.tree))
            - (np.cumsum(leaf_counts) - leaf_counts)[bounds.tree]
        )
        word = (np.cumsum(word_counts) - word_counts)[
            bounds.tree
        ] + leaf_index // _WORD_BITS
        bit = leaf_index % _WORD_BITS

        self.cuts = bounds.cuts
        self.boost_round = np.repeat(trees["boost_round"].to_numpy(), word_counts)
        # Large trees span several words; a word with no bit set maps to its last slot, which is 0.
        self.values = np.zeros((word_counts.sum(), _WORD_BITS + 1))
        self.values[word, bit] = bounds.value
        self.masks = []
        leaf_bit = np.uint64(1) << bit.astype(np.uint64)
        for index, thresholds in enumerate(bounds.cuts):
            first_bin = bounds.first[:, index]
            last_bin = bounds.last[:, index]
            # Toggle each leaf's bit on at its first bin and off after its last bin.
            toggles = np.zeros((len(thresholds) + 2, word_counts.sum()), np.uint64)
            np.bitwise_xor.at(toggles, (first_bin, word), leaf_bit)
            np.bitwise_xor.at(
                toggles, (np.maximum(last_bin + 1, first_bin), word), leaf_bit
            )
            masks = np.bitwise_xor.accumulate(toggles, axis=0)
            np.bitwise_or.at(masks[-1], word, leaf_bit * bounds.takes_missing[:, index])
            self.masks.append(masks)

    def add_margins(
        self, rows: np.ndarray, round_limits: np.ndarray, margins: np.ndarray
    ) -> None:
        """Add the leaf values through boosting round ``round_limits[i]`` to ``margins[:, i]``."""
        bins = to_bins(rows, self.cuts)
        offsets = np.arange(len(self.values)) * (_WORD_BITS + 1)
        stops = np.searchsorted(self.boost_round, round_limits, side="right")
        for start in range(0, len(rows), _ROWS_PER_BATCH):
            batch = slice(start, start + _ROWS_PER_BATCH)
            reachable = self.masks[0].take(bins[0][batch], axis=0)
            for masks, column in zip(self.masks[1:], bins[1:]):
                reachable &= masks.take(column[batch], axis=0)
            values = self.values.take(
                np.bitwise_count(reachable - np.uint64(1)) + offsets
            )
            for stop in np.unique(stops):
                margins[batch, stops == stop] += values[:, :stop].sum(
                    axis=1, keepdims=True
                )


class MarginPredictor:
    """Predicts each row's margin (sum of leaf values) after each round in ``round_limits``."""

    def __init__(self, trees: pa.Table, feature_count: int, round_limits):
        trees = trees.sort_by([("boost_round", "ascending"), ("tree_id", "ascending")])
        # Mask tables scale with thresholds times trees, so build them per block of trees.
        block_ids = (
            np.cumsum(np.maximum(node_counts(trees), 2 * _WORD_BITS)) // _BLOCK_NODES
        )
        tree_blocks = [
            trees.filter(block_ids == block_id) for block_id in np.unique(block_ids)
        ]
        self.blocks = [LeafLookup(block, feature_count) for block in tree_blocks]
        self.up_to = np.asarray(round_limits)

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        margins = np.zeros((len(rows), len(self.up_to)))
        for block in self.blocks:
            block.add_margins(rows, self.up_to, margins)
        return margins


def node_counts(trees: pa.Table) -> np.ndarray:
    """Return the number of nodes in each tree."""
    return trees["left_children"].combine_chunks().value_lengths().to_numpy()


def to_bins(rows: np.ndarray, thresholds_by_feature) -> list:
    """Return each row's bin index per feature; missing values go in an extra final bin."""
    return [
        np.where(
            np.isnan(values),
            len(thresholds) + 1,
            np.searchsorted(thresholds, values, side="right"),
        )
        for values, thresholds in zip(rows.T, thresholds_by_feature)
    ]
