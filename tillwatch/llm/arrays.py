"""NumPy helpers shared by the executor-side code of several operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + np.uint64((seed + 1) * int(GOLDEN_GAMMA) % 2**64)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window of ``length`` values by repeatedly doubling the window width."""
    width = 1
    while width < length:
        step = min(width, length - width)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:], width + step)
        width += step
    return hashes


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert the lengths of contiguous ranges to start offsets, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the ``size`` positions, true where covered by a range. Ranges may overlap."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of rows that are equal in all columns."""
    size = len(columns[0])
    is_start = np.arange(size) == 0
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=size)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, with their counts."""
    values = np.sort(values)
    starts, counts = runs(values)
    return values[starts], counts


def find_in_sorted(
    sorted_hashes: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching hashes in ``queries`` and in ``sorted_hashes``."""
    # Most queries miss, so prefilter on the low bits, which is much faster than a binary search.
    low_mask = (1 << (16 * len(sorted_hashes)).bit_length()) - 1
    prefilter = np.zeros(low_mask + 1, bool)
    prefilter[(sorted_hashes & low_mask).astype(np.intp)] = True
    candidates = np.flatnonzero(prefilter[(queries & low_mask).astype(np.intp)])
    positions = np.searchsorted(sorted_hashes, queries[candidates]).clip(
        max=len(sorted_hashes) - 1
    )
    is_match = sorted_hashes[positions] == queries[candidates]
    return candidates[is_match], positions[is_match]


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``; an oversized item gets its own."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop
