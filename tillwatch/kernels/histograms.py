"""Feature binning and histogram aggregation for split finding.

A block is ``(bins, is_fraud, margins, sample_masks)``: an array of bin indices per feature, the
labels, half the current log-odds, and a bitmap of sampled rows for each remaining tree.
A sample is ``(bins, residuals)`` for one tree's training rows. It is scanned once per level, so
labels are omitted: residuals are positive for fraud and negative otherwise.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# Indices into a histogram's last axis: the sums of w, w * r and w * r * r, and the row count.
WEIGHT, RESIDUAL, SQUARE, ROWS = range(4)

# A split is (node, feature, last bin of the left child). Split n creates nodes 2n + 1 and 2n + 2.
Splits = Sequence[tuple[int, int, int]]

# Small enough for intermediate arrays to fit in the CPU cache, unlike those of a full block.
_ROWS_PER_BATCH = 8_192

_LN2_HIGH = 6.93147180369123816490e-01
_LN2_LOW = 1.90821492927058770002e-10
_EXP_POLYNOMIAL = (
    4.13813679705723846039e-08,
    -1.65339022054652515390e-06,
    6.61375632143793436117e-05,
    -2.77777777770155933842e-03,
    1.66666666666666019037e-01,
)


def compute_bin_thresholds(
    values: np.ndarray, weights: np.ndarray, expected_weight: float, max_bins: int
) -> np.ndarray:
    """Compute thresholds that split a sampled feature into up to ``max_bins`` of similar weight.

    Any ``expected_weight`` not accounted for by nonzero values is assigned to the value zero.
    """
    is_nonzero = values != 0
    distinct, inverse = np.unique(values[is_nonzero], return_inverse=True)
    weights = np.bincount(inverse, weights[is_nonzero])
    if (zero_weight := expected_weight - weights.sum()) > np.finfo(float).eps * len(
        inverse
    ) * 100:
        zero_index = np.searchsorted(distinct, 0.0)
        distinct = np.insert(distinct, zero_index, 0.0)
        weights = np.insert(weights, zero_index, zero_weight)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    thresholds = []
    target = expected_weight / max_bins
    cum_weights = np.cumsum(weights)
    for midpoint, weight_before, weight_after in zip(
        midpoints, cum_weights, cum_weights[1:]
    ):
        if abs(weight_before - target) < abs(weight_after - target):
            thresholds.append(midpoint)
            target += expected_weight / max_bins
    return np.array(thresholds)


def iter_blocks(
    batches: Iterable[pa.RecordBatch], thresholds: list, block_size: int
) -> Iterator[tuple]:
    """Yield blocks of up to ``block_size`` rows.

    Input columns must be ordered as features, label, then one sampling flag per tree.
    """
    bin_dtype = np.min_scalar_type(max(map(len, thresholds)))

    def build_block(rows: pa.Table) -> tuple:
        columns = (column.to_numpy() for column in rows.columns)
        bins = np.array(
            [np.searchsorted(edges, next(columns)) for edges in thresholds], bin_dtype
        )
        return (
            bins,
            next(columns),
            np.zeros(len(rows)),
            np.array(list(map(np.packbits, columns))),
        )

    pending = []
    for batch in batches:
        rows = pa.Table.from_batches([*pending, batch])
        while len(rows) >= block_size:
            yield build_block(rows[:block_size])
            rows = rows[block_size:]
        pending = rows.to_batches() if len(rows) else []
    if pending:
        yield build_block(pa.Table.from_batches(pending))


def sample_block(block: tuple, is_first: bool) -> tuple:
    """Return the next tree's sample. The first tree fits labels, later trees pseudo-residuals."""
    bins, is_fraud, margins, sample_masks = block
    rows = _bitmap_to_indices(sample_masks[0], len(margins))
    residuals = is_fraud.take(rows) * 2.0 - 1.0
    if not is_first:
        for batch in _batch_slices(len(rows)):
            sign = residuals[batch]
            residuals[batch] = (
                4 * sign / (1 + _exp(2 * sign * margins.take(rows[batch])))
            )
    return bins.take(rows, axis=1), residuals


def with_tree(block: tuple, splits: Splits, steps: np.ndarray) -> tuple:
    """Return the block with a tree's ``steps`` added to the margins and its sample mask dropped."""
    bins, is_fraud, margins, sample_masks = block
    leaves = _leaf_bitmaps(bins, splits)
    leaf_indices = _membership_indices(list(leaves.values()), len(margins))
    return (
        bins,
        is_fraud,
        margins + steps[list(leaves)].take(leaf_indices),
        sample_masks[1:],
    )


def histograms(
    sample: tuple, splits: Splits, nodes: list[int], bin_count: int, fraud_weight: float
) -> np.ndarray:
    """Aggregate the sample's statistics by node, feature and bin for the given ``nodes``."""
    sums = np.zeros((len(sample[0]), len(nodes) * bin_count, 2), complex)
    for cells, residuals in _iter_node_batches(sample, splits, nodes, bin_count):
        # Pack pairs of statistics into complex numbers to accumulate two per pass.
        first_pair, second_pair = np.empty((2, len(residuals)), complex)
        first_pair.real = weights = np.where(residuals > 0, fraud_weight, 1.0)
        first_pair.imag = weighted_residuals = weights * residuals
        second_pair.real, second_pair.imag = weighted_residuals * residuals, 1.0
        for feature_sums, feature_cells in zip(sums, cells):
            indices = feature_cells.astype(np.intp)
            np.add.at(feature_sums[:, 0], indices, first_pair)
            np.add.at(feature_sums[:, 1], indices, second_pair)
    return sums.view(float).reshape(len(sums), len(nodes), bin_count, 4).swapaxes(0, 1)


def _iter_node_batches(
    sample: tuple, splits: Splits, nodes: list[int], bin_count: int
) -> Iterator[tuple]:
    """Yield batches of per-feature histogram indices and residuals for ``nodes``, in row order."""
    bins, residuals = sample
    if not splits:
        yield from (
            (bins[:, batch], residuals[batch])
            for batch in _batch_slices(len(residuals))
        )
        return
    leaves = _leaf_bitmaps(bins, splits)
    bitmaps = [leaves[node] for node in nodes]
    row_indices = _bitmap_to_indices(np.bitwise_or.reduce(bitmaps), len(residuals))
    node_indices = _membership_indices(bitmaps, len(residuals))
    for batch in _batch_slices(len(row_indices)):
        rows = row_indices[batch]
        offsets = (
            node_indices.take(rows).astype(np.min_scalar_type(len(nodes) * bin_count))
            * bin_count
        )
        yield bins.take(rows, axis=1) + offsets, residuals.take(rows)


def _batch_slices(row_count: int) -> Iterator[slice]:
    return (
        slice(start, start + _ROWS_PER_BATCH)
        for start in range(0, row_count, _ROWS_PER_BATCH)
    )


def _bitmap_to_indices(bitmap: np.ndarray, row_count: int) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap, count=row_count).view(bool))


def _leaf_bitmaps(bins: np.ndarray, splits: Splits) -> dict[int, np.ndarray]:
    """Map each leaf node to a bitmap of the rows assigned to it."""
    leaves = {0: np.packbits(np.ones(bins.shape[1], bool))}
    for split_index, (node, feature, split_bin) in enumerate(splits):
        parent = leaves.pop(node)
        right = np.packbits(bins[feature] > split_bin) & parent
        leaves[2 * split_index + 1], leaves[2 * split_index + 2] = parent ^ right, right
    return leaves


def _membership_indices(bitmaps: list[np.ndarray], row_count: int) -> np.ndarray:
    """Return the index of the bitmap containing each row, or 0 if none. Bitmaps are disjoint."""
    max_index = len(bitmaps) - 1
    indices = np.zeros(row_count, np.min_scalar_type(max_index))
    for bit in reversed(range(max_index.bit_length())):
        selected_bitmaps = [
            bitmap for index, bitmap in enumerate(bitmaps) if index >> bit & 1
        ]
        indices += indices
        indices += np.unpackbits(
            np.bitwise_or.reduce(selected_bitmaps), count=row_count
        )
    return indices


def _exp(values: np.ndarray) -> np.ndarray:
    """Compute ``exp`` with fdlibm rounding.

    The last bit of NumPy's result is platform-dependent and can break ties between splits.
    """
    values = values.clip(-700, 700)
    exponents = np.rint(values / np.log(2))
    high = values - exponents * _LN2_HIGH
    low = exponents * _LN2_LOW
    reduced = high - low
    square = reduced * reduced
    series = np.zeros(len(values))
    for coefficient in _EXP_POLYNOMIAL:
        series += coefficient
        series *= square
    series = reduced - series
    return np.ldexp(
        1 - ((low - reduced * series / (2 - series)) - high), exponents.astype(np.int32)
    )
