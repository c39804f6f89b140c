"""Look up each text's hashes in a table stored as one shard per hash bucket.

A table within the broadcast limit is broadcast. For a larger table the hashes are shuffled instead:
each group of texts requests its distinct hashes and receives their values. Both strategies produce
the same result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillwatch.llm.arrays import distinct, find_in_sorted, counts_to_offsets
from tillwatch.llm.buckets import (
    Exchange,
    bucket_count,
    hash_to_bucket,
    combine_hash_halves,
    group_by_bucket,
)
from tillwatch.llm.corpus import row_key
from tillwatch.llm.words import CHUNK_BYTES, iter_chunks

# Shards concatenated in bucket order. Maps each binary column to a single array of 64-bit words
# and the start offset of each shard in that array.
Shards = Mapping[str, tuple[np.ndarray, np.ndarray]]


class Reader(Protocol):
    """Defines which keys a task looks up and how their values become result columns."""

    buckets: int
    schema: str

    def keys(self, texts: pa.Array) -> tuple[np.ndarray, Any]:
        """Return the hashes to look up and any additional context that :meth:`finish` needs."""

    def answer(
        self, shards: Shards, shard_indices: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Return a 64-bit integer for each key, read from the shard given by ``shard_indices``."""

    def finish(self, values: np.ndarray, context: Any) -> dict[str, np.ndarray]:
        """Build the result columns after ``doc_id``. A key whose bucket has no shard has value 0."""


def by_broadcast(texts: DataFrame, shards: DataFrame, reader: Reader) -> DataFrame:
    """Apply ``reader`` without a shuffle. The caller must check ``shards`` fits the broadcast limit."""
    lookup_table = _concat_shards(
        row.asDict() for row in shards.orderBy("bucket").toLocalIterator()
    )
    broadcast_table = texts.sparkSession.sparkContext.broadcast(lookup_table)

    def lookup_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            keys, context = reader.keys(chunk["text"])
            unique_keys, inverse = np.unique(keys, return_inverse=True)
            columns = reader.finish(
                _lookup_values(reader, *broadcast_table.value, unique_keys)[inverse],
                context,
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], **columns})

    return texts.mapInArrow(lookup_batches, reader.schema)


def by_shuffle(texts: DataFrame, shards: DataFrame, reader: Reader) -> DataFrame:
    """Apply ``reader`` with at most one shard, or one chunk of text, in memory per task."""
    num_senders = bucket_count(texts, CHUNK_BYTES)
    # A sender's keys for one bucket stay contiguous and ordered through both shuffles. Columns that
    # are constant within such a run, like the upper bytes of small values, compress very well.
    request_exchange = Exchange(
        reader.buckets, high=np.uint32, low=np.uint32, sender=np.int64
    )
    response_exchange = Exchange(
        num_senders, origin=np.int32, upper=np.int64, lowest=np.uint8
    )

    def build_requests(group: pa.Table) -> pa.Table:
        keys, _ = distinct(reader.keys(group["text"])[0])
        sender_ids = np.full(len(keys), group["bucket"][0].as_py())
        return pa.table(
            request_exchange.pack(
                hash_to_bucket(keys, reader.buckets), keys >> 32, keys, sender_ids
            )
        )

    def build_responses(requests: pa.Table, shard: pa.Table) -> pa.Table:
        *hash_halves, sender_ids = request_exchange.unpack(requests)
        keys = combine_hash_halves(*hash_halves)
        values = _lookup_values(reader, *_concat_shards(shard.to_pylist()), keys)
        return pa.table(
            response_exchange.pack(
                sender_ids, hash_to_bucket(keys, reader.buckets), values >> 8, values
            )
        )

    def build_results(group: pa.Table, responses: pa.Table) -> pa.Table:
        keys, context = reader.keys(group["text"])
        source_buckets, upper_bytes, low_byte = response_exchange.unpack(responses)
        values = (upper_bytes << 8 | low_byte)[
            np.argsort(source_buckets, kind="stable")
        ]
        inverse = np.unique(keys, return_inverse=True)[1]
        return pa.table(
            {"doc_id": group["doc_id"], **reader.finish(values[inverse], context)}
        )

    def group_texts() -> GroupedData:
        bucketed = texts.withColumn(
            "bucket", F.pmod(row_key(), num_senders).cast("int")
        )
        # Both calls reuse one shuffle, but the cogroup needs unambiguous column references.
        return group_by_bucket(bucketed.toDF(*bucketed.columns), num_senders)

    requests = request_exchange.deliver(
        group_texts().applyInArrow(build_requests, request_exchange.schema)
    )
    responses = requests.cogroup(group_by_bucket(shards, reader.buckets)).applyInArrow(
        build_responses, response_exchange.schema
    )
    return (
        group_texts()
        .cogroup(response_exchange.deliver(responses))
        .applyInArrow(build_results, reader.schema)
    )


def _concat_shards(rows: Iterable[dict]) -> tuple[np.ndarray, Shards]:
    buckets = []
    buffers = defaultdict(bytearray)
    sizes = defaultdict(list)
    for row in rows:
        buckets.append(row.pop("bucket"))
        for name, value in row.items():
            buffers[name] += value
            sizes[name].append(len(value) // 8)
    shards = {
        name: (np.frombuffer(buffers[name], np.uint64), counts_to_offsets(sizes[name]))
        for name in buffers
    }
    return np.array(buckets, np.int64), shards


def _lookup_values(
    reader: Reader, buckets: np.ndarray, shards: Shards, keys: np.ndarray
) -> np.ndarray:
    values = np.zeros(len(keys), np.int64)
    if shards:
        found, shard_indices = find_in_sorted(
            buckets, hash_to_bucket(keys, reader.buckets)
        )
        values[found] = reader.answer(shards, shard_indices, keys[found])
    return values
