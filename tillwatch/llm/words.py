"""Vectorized word tokenization using offsets into a shared buffer instead of Python strings."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillwatch.llm.arrays import mix64, counts_to_offsets, slices_by_size, concat_ranges

# Amount of text a task processes at a time, regardless of partition size.
CHUNK_BYTES = 2 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 256


def _build_translation_table(separators: bytes, fold_case: bool) -> bytes:
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if fold_case else table


# Normalization modes, as byte translation tables that map every separator to a space.
CASE_SENSITIVE = _build_translation_table(string.whitespace.encode(), fold_case=False)
LOWER_CASE = _build_translation_table(string.whitespace.encode(), fold_case=True)
ALPHANUMERIC = _build_translation_table(
    bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True
)

_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def iter_chunks[T: (pa.Array, pa.RecordBatch)](
    batches: Iterable[T], max_bytes: int = CHUNK_BYTES
) -> Iterator[T]:
    """Chunk text arrays, or batches with a ``text`` column, by ``max_bytes`` at row boundaries."""
    for batch in batches:
        texts = batch if isinstance(batch, pa.Array) else batch["text"]
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
        for rows in slices_by_size(sizes + _ROW_OVERHEAD_BYTES, max_bytes):
            yield batch[rows]
            # Workers are reused across tasks, and the pools would otherwise retain peak memory.
            pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def concatenate_texts(
    texts: pa.Array, separator: bytes = b""
) -> tuple[bytes, np.ndarray]:
    """Return the texts as one UTF-8 buffer, each followed by ``separator``, and their offsets."""
    parts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return separator.join([*parts, b""]), counts_to_offsets(
        [len(p) + len(separator) for p in parts]
    )


class TokenizedTexts:
    """A batch of texts tokenized into words, stored as offsets into one buffer.

    Word ``w`` is ``data[starts[w]:stops[w]]``; text ``t`` contains words ``bounds[t]:bounds[t+1]``.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes) -> None:
        data, self.text_offsets = concatenate_texts(texts, b" ")
        # Pad the buffer so that a 16-byte read from the start of any word stays in bounds.
        self.data = data.translate(translation_table) + b" " * 16
        self.codes = np.frombuffer(self.data, np.uint8)
        boundaries = np.flatnonzero(np.diff(self.codes != ord(" "), prepend=False))
        self.starts = boundaries[::2].copy()
        self.stops = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def of_text(self, row: int) -> list[bytes]:
        """Return the words of the text at index ``row``."""
        return self.data[self.text_offsets[row] : self.text_offsets[row + 1]].split()

    def windows(self, length: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Return the text and first-word indices of every ``length``-word window within a text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        lengths = self.stops - self.starts
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        head = uint64_view[self.starts] & _PREFIX_MASKS[lengths.clip(max=8)]
        tail = uint64_view[self.starts + 8] & _PREFIX_MASKS[(lengths - 8).clip(0, 8)]
        hashes = mix64(mix64(mix64(head, seed) + tail) + lengths.view(np.uint64))
        long_word_idx = np.flatnonzero(lengths > 16)
        spans = zip(
            self.starts[long_word_idx].tolist(), self.stops[long_word_idx].tolist()
        )
        hashes[long_word_idx] = [
            xxhash.xxh3_64_intdigest(self.data[a:b], seed) for a, b in spans
        ]
        return hashes
