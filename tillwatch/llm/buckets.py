"""Shuffle one value per word without the overhead of one Spark row per word.

The 64-bit hash space is range-partitioned into buckets whose number scales with the corpus size.
Each task emits one row per bucket, with the values packed into binary columns, and a grouped map
function then receives all values of a bucket. Tasks pre-aggregate frequent hashes before the
shuffle, so repetition in the corpus does not skew the buckets.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillwatch.functions.numbers import total
from tillwatch.llm.arrays import runs

TEXT_BYTES_PER_BUCKET = 8 * 1024 * 1024

# With more buckets than this, a chunk of text would yield only a few values per bucket.
MAX_DIRECT_BUCKETS = 16_384

_MAX_BUCKETS_PER_TASK = 64


def bucket_count(docs: DataFrame, text_bytes_per_bucket: int) -> int:
    """Return the number of buckets needed for about ``text_bytes_per_bucket`` of text each."""
    total_bytes = docs.select(
        total(F.coalesce(F.octet_length("text"), F.lit(0)) + 8)
    ).first()[0]
    return total_bytes // text_bytes_per_bucket + 1


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each hash to a bucket by its high 32 bits. The mapping is non-decreasing."""
    return (((hashes >> 32) * np.uint64(num_buckets)) >> 32).view(np.int64)


def truncate_hashes(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Reduce each hash to its bucket and low 32 bits, so that the high bits compress well."""
    min_high = -(-(hash_to_bucket(hashes, num_buckets) << 32) // num_buckets)
    return combine_hash_halves(min_high, hashes.astype(np.uint32))


def combine_hash_halves(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Reassemble 64-bit hashes from their high and low 32-bit columns."""
    return high.astype(np.uint64) << 32 | low


def group_by_bucket(df: DataFrame, num_buckets: int) -> GroupedData:
    """Group ``df`` by ``bucket``, spread evenly over a partition count that scales with the data."""
    num_partitions = max(
        min(num_buckets, MAX_DIRECT_BUCKETS), num_buckets // _MAX_BUCKETS_PER_TASK
    )
    return df.repartitionById(num_partitions, "bucket").groupBy("bucket")


class Exchange:
    """Shuffles NumPy columns to their buckets, keeping values of different ``kind`` separate.

    Above ``MAX_DIRECT_BUCKETS`` the shuffle has two stages, first by bucket range and then within
    the range, so the rows a map task emits are limited to the square root of the bucket count.
    """

    def __init__(self, num_buckets: int, **dtypes: type) -> None:
        self.buckets, self._types = num_buckets, dtypes
        self._range = (
            1 if num_buckets <= MAX_DIRECT_BUCKETS else math.isqrt(num_buckets)
        )
        self._arrived = ", ".join(
            ["bucket int, kind int", *(f"{name} binary" for name in dtypes)]
        )
        self.schema = self._arrived + ", within binary" * (self._range > 1)

    def pack(
        self, bucket: np.ndarray, *columns: np.ndarray, kind: int = 0
    ) -> pa.RecordBatch:
        """Pack the values into rows of ``schema``, keyed by their target ``bucket``."""
        typed_columns = {
            name: values.astype(dtype, copy=False)
            for (name, dtype), values in zip(self._types.items(), columns, strict=True)
        }
        if self._range > 1:
            bucket, bucket_offset = np.divmod(bucket, self._range)
            typed_columns["within"] = bucket_offset.astype(np.uint16)
        return _pack_batch(bucket, kind, typed_columns)

    def deliver(self, packed_df: DataFrame) -> GroupedData:
        """Shuffle the packed rows and group them by bucket."""
        if self._range > 1:
            by_range = packed_df.hint("rebalance", "bucket").sortWithinPartitions(
                "bucket", "kind"
            )
            packed_df = by_range.mapInArrow(self._forward, self._arrived)
        return group_by_bucket(packed_df, self.buckets)

    def unpack(
        self, rows: pa.Table | pa.RecordBatch, kind: int = 0
    ) -> list[np.ndarray]:
        """Unpack the values of the given ``kind`` into one NumPy array per column."""
        rows = rows.filter(pc.equal(rows["kind"], kind))
        return [
            _concat_buffers(rows[name], dtype) for name, dtype in self._types.items()
        ]

    def _forward(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind in batch["kind"].unique().to_pylist():
                rows = batch.filter(pc.equal(batch["kind"], kind))
                counts = pc.binary_length(rows["within"]).to_numpy() // 2
                range_starts = rows["bucket"].to_numpy().astype(np.int64) * self._range
                bucket = np.repeat(range_starts, counts) + _concat_buffers(
                    rows["within"], np.uint16
                )
                yield _pack_batch(
                    bucket, kind, dict(zip(self._types, self.unpack(rows, kind)))
                )


def _pack_batch(
    bucket: np.ndarray, kind: int, columns: Mapping[str, np.ndarray]
) -> pa.RecordBatch:
    # The sort is stable within a bucket, so runs of the same document id compress well.
    order = np.sort(bucket << 32 | np.arange(len(bucket))) & 0xFFFFFFFF
    starts, _ = runs(bucket[order])
    arrays = {"bucket": bucket[order[starts]].astype(np.int32)}
    arrays["kind"] = np.full(len(starts), kind, np.int32)
    for name, values in columns.items():
        offsets = (np.append(starts, len(order)) * values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values[order])]
        arrays[name] = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return pa.record_batch(arrays)


def _concat_buffers(parts: pa.Array, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(parts.to_pylist()), dtype)
