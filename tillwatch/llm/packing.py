"""Pack tokenized documents into training sequences using sum-of-squares online bin packing.

The algorithm (Csirik et al., 2006) tracks the number of partially filled windows at each fill
level. It assigns each incoming piece to the level that minimizes the sum of the squared counts.
This keeps many different gap sizes available, so most windows end up exactly full.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm import encoding
from tillwatch.llm.arrays import counts_to_offsets, concat_ranges
from tillwatch.llm.corpus import broadcast_by_value, select_texts
from tillwatch.llm.words import iter_chunks

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 2048,
    docs_per_shard: int = 16_384,
) -> DataFrame:
    """Return one row per document piece, with its assigned ``sequence_id`` and ``offset``.

    Each document is encoded as its token ids followed by ``end_id`` (``doc_tokens`` in total), so
    an empty text is one token. Only documents longer than a window are split, into full windows
    plus a remainder. A piece covers ``length`` tokens from ``start``, stored in ``ids`` as
    little-endian unsigned 32-bit integers. All rows are packed, including duplicates and rows with
    a null id.

    Pieces are hash-partitioned into shards that are packed independently. The shard count depends
    only on the row count, so the result is the same regardless of files, partitions or retries.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    texts = select_texts(docs)
    num_shards = texts.count() // docs_per_shard + 1
    encoder = broadcast_by_value(docs.sparkSession, encoding.Encoder(tokenizer_path))
    pack_partition = partial(_pack_pieces, window=window, shards=num_shards)
    return (
        texts.mapInArrow(
            partial(_encode_pieces, encoder=encoder, end_id=end_id, window=window),
            _PIECE_SCHEMA,
        )
        .withColumn(
            "shard",
            F.pmod(F.xxhash64("doc_id", "start", "ids"), num_shards).cast("int"),
        )
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("doc_id", "start", "doc_tokens", "ids")
        .mapInArrow(pack_partition, f"{_PIECE_SCHEMA}, sequence_id long, offset long")
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, ``input_ids`` and its source ``pieces``.

    ``input_ids`` is padded to ``window`` unless its length is already a power of two.
    """
    piece = F.struct("offset", "length", "doc_id", "start", "ids")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(piece)).alias("pieces"),
    )
    pad_length = F.when(
        F.bit_count("n_tokens") > 1, window - F.col("n_tokens")
    ).otherwise(0)
    token_ids = F.arrow_udf(_concat_token_ids, "array<int>")(F.col("pieces.ids"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.concat(
            token_ids, F.array_repeat(F.lit(pad_id), pad_length.cast("int"))
        ).alias("input_ids"),
        F.transform("pieces", lambda p: p.dropFields("ids")).alias("pieces"),
    )


class SumOfSquaresPacker:
    """Online bin packer for one shard. ``levels[h]`` counts the open windows with ``h`` tokens."""

    def __init__(self, window: int) -> None:
        self.window = window
        self.levels = np.zeros(window + 1, np.int64)
        self._waiting = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a window and return the window index and the piece's offset in it."""
        offset = self._best_level(length)
        if offset:
            self.levels[offset] -= 1
            window_idx = self._waiting[offset].pop()
        else:
            window_idx, self._opened = self._opened, self._opened + 1
        if offset + length < self.window:
            self.levels[offset + length] += 1
            self._waiting[offset + length].append(window_idx)
        return window_idx, offset

    def _best_level(self, length: int) -> int:
        """Return the best fill level to append to, or 0 for a new window. Ties go to the fullest."""
        source_counts = self.levels[: self.window - length + 1]
        target_counts = self.levels[length:]
        cost_delta = (2 * target_counts + 1) - (2 * source_counts - 1)
        # Empty and full windows are excluded from the sum of squares.
        cost_delta[0] -= 1
        cost_delta[-1] -= 1
        cost_delta[1:][source_counts[1:] == 0] = np.iinfo(np.int64).max
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())


def _encode_pieces(
    batches: Iterable[pa.RecordBatch], encoder: Broadcast, end_id: int, window: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, encoding.CHUNK_BYTES):
        encoded = encoder.value.ids(chunk["text"])
        doc_offsets = encoded.offsets.to_numpy()
        token_ids = np.insert(
            encoded.values.to_numpy(), doc_offsets[1:], end_id
        ).astype("<u4", copy=False)
        doc_tokens = np.diff(doc_offsets) + 1
        piece_counts = -(-doc_tokens // window)
        row_idx = np.repeat(np.arange(len(chunk)), piece_counts)
        starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * window
        lengths = np.minimum(doc_tokens[row_idx] - starts, window)
        buffers = [
            None,
            pa.py_buffer(counts_to_offsets(4 * lengths).astype(np.int32)),
            pa.py_buffer(token_ids),
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(row_idx),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[row_idx],
                "ids": pa.Array.from_buffers(pa.binary(), len(row_idx), buffers),
            }
        )


def _pack_pieces(
    batches: Iterable[pa.RecordBatch], window: int, shards: int
) -> Iterator[pa.RecordBatch]:
    packers = defaultdict(lambda: SumOfSquaresPacker(window))
    for batch in batches:
        shard_ids, lengths = batch["shard"].to_pylist(), batch["length"].to_pylist()
        placements = [
            packers[shard_id].place(length)
            for shard_id, length in zip(shard_ids, lengths)
        ]
        window_indices, offsets = np.array(placements, np.int64).reshape(-1, 2).T
        batch = batch.append_column(
            "sequence_id", pa.array(window_indices * shards + shard_ids)
        )
        yield batch.append_column("offset", pa.array(offsets)).drop_columns("shard")


def _concat_token_ids(parts: pa.Array) -> pa.Array:
    sequences = [
        np.frombuffer(b"".join(buffers), "<i4") for buffers in parts.to_pylist()
    ]
    return pa.array(sequences, pa.list_(pa.int32()))
