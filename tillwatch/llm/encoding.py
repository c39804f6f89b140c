"""Batch-encode texts to token ids using a ``tokenizers`` file.

A tokenizer first splits a text into pre-tokens and never merges across them. Texts are therefore
split into *segments* at guaranteed pre-token boundaries, and each worker caches the ids of the
segments it has encoded. The result is identical to encoding the whole text.
"""

from __future__ import annotations

import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillwatch.llm.words import concatenate_texts

# The segment cache lookup has a fixed cost per chunk, so chunks are larger here than elsewhere.
CHUNK_BYTES = 4 * 1024 * 1024

_MAX_CACHE_BYTES = 32 * 1024 * 1024

# UTF-8 lead bytes that cannot start a whitespace character or a special token.
_IS_WORD_START = ~np.isin(
    np.arange(256), [*range(33), ord("<"), 0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))

_PROBE_TEXT = (
    "It's 12 o'clock,  isn't it.\n\n  Grüße, señor... (a.b, c) 3.5 e.g. don't  "
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def segment_starts(utf8_bytes: np.ndarray) -> np.ndarray:
    """Mark bytes that start a segment: a space before a word, or a period or comma after a letter.

    The result for a byte depends only on that byte and its two neighbours.
    """
    is_start = np.zeros(len(utf8_bytes), bool)
    spaces = np.flatnonzero(utf8_bytes[:-1] == ord(" "))
    is_start[spaces] = _IS_WORD_START[utf8_bytes[spaces + 1]]
    before_punctuation = np.flatnonzero(
        (utf8_bytes[1:] == ord(".")) | (utf8_bytes[1:] == ord(","))
    )
    is_start[before_punctuation + 1] = _IS_LETTER[utf8_bytes[before_punctuation]]
    return is_start


class Encoder:
    """A tokenizer that is loaded on the driver and can be broadcast.

    No special tokens are added, and truncation and padding are disabled. A tokenizer whose tokens
    can span segments is rejected with a ``ValueError``.
    """

    def __init__(self, path: str) -> None:
        self.__setstate__(Path(path).read_text(encoding="utf-8"))
        if self.ids(pa.array([_PROBE_TEXT])).to_pylist() != self.encode([_PROBE_TEXT]):
            raise ValueError(
                f"{path} does not split its input at spaces and punctuation"
            )

    def __getstate__(self) -> str:
        return self._definition

    def __setstate__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._definition, self._tokenizer = definition, Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Encode each text directly with the tokenizer, bypassing the segment cache."""
        return [
            e.ids
            for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def segments(self, texts: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
        """Return all segments, the token ids of each, and each text's offset into the segments."""
        data, offsets = concatenate_texts(texts)
        is_boundary = np.append(segment_starts(np.frombuffer(data, np.uint8)), True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        dict_encoded = segments.dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return segments, ids, np.searchsorted(boundaries, offsets)

    def ids(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each text, or an empty list for a null."""
        _, ids, text_offsets = self.segments(texts)
        return pa.LargeListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def _recall(self, segments: pa.Array) -> pa.Array:
        """Return the token ids of distinct segments, caching new ones if they fit the size limit."""
        match_indices = pc.index_in(self._known, segments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(segments), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        misses = segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        id_chunks = [self._known_ids]
        for start in range(0, len(misses), 1024):
            texts = [
                s.decode(errors="replace")
                for s in misses[start : start + 1024].to_pylist()
            ]
            id_chunks.append(pa.array(self.encode(texts), self._known_ids.type))
        ids = pa.concat_arrays(id_chunks)
        if self._known.nbytes + misses.nbytes + ids.nbytes <= _MAX_CACHE_BYTES:
            self._known, self._known_ids = pa.concat_arrays([self._known, misses]), ids
        return ids.take(cache_indices)
