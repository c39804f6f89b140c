"""The seeded choices of a fit that no SQL function makes.

They are drawn as MLlib draws them, so that a seed stands for the same model in both.
"""

import itertools
import math
import struct
from collections.abc import Iterator

_32_BITS = 2**32 - 1
_48_BITS = 2**48 - 1
_64_BITS = 2**64 - 1

# Up to this share, the gaps between sampled rows are drawn instead of a number for each row.
_GAP_SAMPLING_MAX_FRACTION = 0.4


def feature_subsets(seed: int, features: int, size: int) -> Iterator[list[int]]:
    """For one node after the other, the ``size`` features that it may split on."""
    for node_seed in _java_random_longs(seed):
        chosen = list(range(size))
        for feature, chance in zip(range(size, features), _uniforms(node_seed)):
            if (place := int(chance * (feature + 1))) < size:
                chosen[place] = feature
        yield chosen


def sample_row_indices(seed: int, shard: int, share: float) -> Iterator[int]:
    """The places of a ``share`` of the rows of a shard, ascending and without end."""
    (sample_seed,) = struct.unpack(
        "<i", struct.pack("<I", next(_xorshift(seed)) & _32_BITS)
    )
    chances = _uniforms(
        next(itertools.islice(_java_random_longs(sample_seed), shard, None))
    )
    if share > _GAP_SAMPLING_MAX_FRACTION:
        return (place for place, chance in enumerate(chances) if chance <= share)
    steps = (
        1 + int(math.log(max(chance, 5e-11)) / math.log1p(-share)) for chance in chances
    )
    return (end - 1 for end in itertools.accumulate(steps))


def _java_random_longs(seed: int) -> Iterator[int]:
    """The longs of ``java.util.Random``."""
    state = seed ^ 0x5DEECE66D
    while True:
        halves = []
        for _ in range(2):
            state = (state * 0x5DEECE66D + 11) & _48_BITS
            halves.append((state >> 16) - (state >> 47 << 32))
        yield (halves[0] << 32) + halves[1]


def _uniforms(seed: int) -> Iterator[float]:
    for high, low in itertools.batched(_xorshift(seed), 2):
        yield (high % 2**26 * 2**27 + low % 2**27) / 2**53


def _xorshift(seed: int) -> Iterator[int]:
    words = struct.unpack("<2I", struct.pack(">Q", seed & _64_BITS))
    low = _murmur3(words, 0x3C074A61)
    state = _murmur3(words, low) << 32 | low
    while True:
        state ^= (state << 21) & _64_BITS
        state ^= state >> 35
        state ^= (state << 4) & _64_BITS
        yield state


def _murmur3(words: tuple[int, ...], state: int) -> int:
    for word in words:
        state ^= _rotate_left(word * 0xCC9E2D51, 15) * 0x1B873593
        state = (_rotate_left(state, 13) * 5 + 0xE6546B64) & _32_BITS
    state ^= 4 * len(words)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = ((state ^ (state >> shift)) * factor) & _32_BITS
    return state


def _rotate_left(word: int, bits: int) -> int:
    word &= _32_BITS
    return (word << bits | word >> (32 - bits)) & _32_BITS
