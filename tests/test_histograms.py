"""Tests for the exactness and memory overhead of the histograms used to choose tree splits."""

import tracemalloc

import numpy as np
import pytest

from tillwatch.kernels.histograms import histograms, sample_block, with_tree

FEATURES, FRAUD_WEIGHT = 11, 97 / 3


def random_block(row_count, bin_count=64, row_share=0.8):
    rng = np.random.default_rng(row_count)
    bins = rng.integers(
        0, bin_count, (FEATURES, row_count), np.min_scalar_type(bin_count - 1)
    )
    sample_masks = np.packbits(rng.random((1, row_count)) < row_share, axis=1)
    return bins, rng.random(row_count) < 0.1, rng.normal(size=row_count), sample_masks


def random_tree(split_count, bin_count=64):
    rng = np.random.default_rng(split_count)
    return [
        (node, *rng.integers([FEATURES, bin_count]).tolist())
        for node in range(split_count)
    ]


def assign_leaves(bins, splits):
    leaves = np.zeros(bins.shape[1], int)
    for split_index, (node, feature, threshold_bin) in enumerate(splits):
        leaves = np.where(
            leaves == node,
            2 * split_index + 1 + (bins[feature] > threshold_bin),
            leaves,
        )
    return leaves


@pytest.mark.parametrize("split_count", [0, 1, 7, 300])
@pytest.mark.parametrize("bin_count", [2, 64, 256, 300])
@pytest.mark.parametrize("rows, row_share", [(3, 0.0), (13, 1.0), (25_001, 0.8)])
def test_histograms_match_sequential_sums_per_leaf(
    rows, row_share, bin_count, split_count
):
    block = random_block(rows, bin_count, row_share)
    splits = random_tree(split_count, bin_count)
    sample = sample_block(block, False)
    nodes = list(range(2 * split_count, split_count - 1, -2))
    bins, *_, residuals = sample
    weights = np.where(
        block[1][np.unpackbits(block[3][0], count=rows) == 1], FRAUD_WEIGHT, 1.0
    )
    weighted_residuals = weights * residuals
    terms = np.column_stack(
        [
            weights,
            weighted_residuals,
            weighted_residuals * residuals,
            np.ones(len(weights)),
        ]
    )
    expected = np.zeros((max(nodes) + 1, FEATURES, bin_count, 4))
    leaves = assign_leaves(bins, splits)
    for feature, feature_bins in enumerate(bins):
        np.add.at(expected, (leaves, feature, feature_bins), terms)
    actual = histograms(sample, splits, nodes, bin_count, FRAUD_WEIGHT)
    assert np.array_equal(actual, expected[nodes])

    leaf_values = np.arange(2 * split_count + 1) / 7 + 1
    expected_margins = block[2] + leaf_values[assign_leaves(block[0], splits)]
    assert np.array_equal(with_tree(block, splits, leaf_values)[2], expected_margins)


@pytest.mark.parametrize("margin", [-1e6, 0.0, 1e6])
def test_residual_sign_encodes_label_even_at_extreme_margins(margin):
    bins, is_fraud, _, sample_masks = random_block(100, row_share=1.0)
    _, residuals = sample_block(
        (bins, is_fraud, np.full(100, margin), sample_masks), False
    )
    assert np.array_equal(residuals > 0, is_fraud)


@pytest.mark.parametrize("splits, nodes", [([], [0]), ([(0, 0, 31)], [1])])
def test_histogram_peak_memory_is_below_sample_memory(splits, nodes):
    sample = sample_block(random_block(200_000), False)
    tracemalloc.start()
    try:
        histograms(sample, splits, nodes, 64, FRAUD_WEIGHT)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < sum(array.nbytes for array in sample)
