"""Detect benchmark contamination in documents with size-partitioned MinHash containment search.

A short item has almost no Jaccard similarity with a long document that contains it. Items are
therefore partitioned by shingle count, and for each partition a document is split into tiles of
about that size. An item and a tile that share a MinHash value form a candidate pair. Each partition
uses enough hash functions to keep its smallest item within the requested miss probability,
regardless of document length and shingle positions. Candidates are verified on the actual words.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import (
    distinct,
    find_in_sorted,
    mix64,
    counts_to_offsets,
    concat_ranges,
    rolling_hashes,
    runs,
)
from tillwatch.llm.corpus import (
    row_key,
    checkpoint_and_clean_shuffle,
    broadcast_by_value,
    map_text_column,
    select_texts,
    anti_join_docs,
)
from tillwatch.llm.words import ALPHANUMERIC, TokenizedTexts, iter_chunks
from tillwatch.validation import require_columns

MAX_BROADCAST_TEXT_BYTES = 8 * 1024 * 1024
MISS_PROBABILITY = 1e-9

_SMALLEST_TILE = 8
_CHUNK_BYTES = 512 * 1024
_MATCH_SCHEMA = (
    "doc_id long, row_key long, item_id long, item_shingles long, shared_shingles long"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_probability: float = MISS_PROBABILITY,
    max_broadcast_bytes: int = MAX_BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Return the ``(doc_id, item_id)`` pairs whose ``containment`` is at least ``threshold``.

    Containment is ``shared_shingles / item_shingles``, both distinct counts. Words are split on
    non-alphanumeric ASCII characters, and A-Z is lower-cased. An item shorter than a shingle must
    occur in full, and one with no words matches nothing. Null ids are preserved. Duplicate
    documents are reported once per occurrence, while duplicate items are deduplicated.

    A benchmark with more than ``max_broadcast_bytes`` of text is processed in multiple passes.
    """
    build_index = _index_builder(shingle_words, threshold, miss_probability)
    matches = _search_indexes(
        docs, map(build_index, _parts(benchmark, max_broadcast_bytes))
    ).drop("row_key")
    return matches.withColumn(
        "containment", F.col("shared_shingles") / F.col("item_shingles")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_probability: float = MISS_PROBABILITY,
    max_broadcast_bytes: int = MAX_BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Drop the rows whose own text is flagged by :func:`find_contamination`, regardless of id.

    If the benchmark fits in one broadcast, this is a single-pass filter with no shuffle.
    """
    require_columns(docs, ["doc_id", "text"], "documents")
    build_index = _index_builder(shingle_words, threshold, miss_probability)
    parts = _parts(benchmark, max_broadcast_bytes)
    if len(parts) > 1:
        contaminated_keys = _search_indexes(docs, map(build_index, parts)).select(
            "doc_id", "row_key"
        )
        return anti_join_docs(
            docs, checkpoint_and_clean_shuffle(contaminated_keys.distinct())
        )
    return docs.filter(
        ~map_text_column(
            docs.sparkSession, build_index(parts[0]), "boolean", _CHUNK_BYTES
        )
    )


class BenchmarkIndex:
    """A MinHash index of benchmark items, partitioned by shingle length and tile size."""

    def __init__(
        self,
        items: pa.Table,
        shingle_words: int,
        threshold: float,
        miss_probability: float,
    ) -> None:
        self.ids = items["item_id"].to_pylist()
        self.words = TokenizedTexts(items["text"], ALPHANUMERIC)
        self.shingle_words = shingle_words
        self.threshold = threshold
        shingles_by_partition = defaultdict(dict)
        for item, hashes in enumerate(
            np.split(self.words.hashes(), self.words.bounds[1:-1])
        ):
            if length := min(shingle_words, len(hashes)):
                shingles, _ = distinct(rolling_hashes(hashes, length))
                tile_size = max(1 << (len(shingles) - 1).bit_length(), _SMALLEST_TILE)
                shingles_by_partition[length, tile_size][item] = shingles
        self.partitions = defaultdict(list)
        for (length, tile_size), shingles in shingles_by_partition.items():
            self.partitions[length].append(
                _SizePartition(shingles, tile_size, threshold, miss_probability)
            )

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return whether each text contains a benchmark item."""
        is_contaminated = np.zeros(len(texts), bool)
        is_contaminated[
            [row for row, *_ in self.matches(TokenizedTexts(texts, ALPHANUMERIC))]
        ] = True
        return pa.array(is_contaminated)

    def matches(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int | None, int, int]]:
        """Yield (text index, item id, item shingle count, shared count) for each verified pair."""
        hashes = words.hashes()
        for length, partitions in self.partitions.items():
            shingles, counts = rolling_hashes(hashes, length), np.maximum(
                words.counts - length + 1, 0
            )
            candidates = [
                p.candidates(shingles, words.bounds[:-1], counts) for p in partitions
            ]
            rows, items = np.divmod(np.sort(np.concatenate(candidates)), 2**32)
            for start, count in zip(*runs(rows)):
                doc_shingles = _shingle_set(words.of_text(rows[start]), length)
                for item in items[start : start + count]:
                    item_shingles = _shingle_set(self.words.of_text(item), length)
                    if (num_shared := len(item_shingles & doc_shingles)) / len(
                        item_shingles
                    ) >= self.threshold:
                        yield rows[start], self.ids[item], len(
                            item_shingles
                        ), num_shared


class _SizePartition:
    """An inverted index from MinHash value to items of similar size, one table per hash function."""

    def __init__(
        self,
        shingles: dict[int, np.ndarray],
        tile_size: int,
        threshold: float,
        miss_probability: float,
    ) -> None:
        sizes = [len(values) for values in shingles.values()]
        # An item and a tile collide under a hash function when the lowest-hash shingle in their
        # union is one they share.
        collision_probability = threshold * min(sizes) / (min(sizes) + tile_size)
        num_hashes = math.ceil(
            math.log(miss_probability) / math.log1p(-collision_probability)
        )
        self.tile = tile_size
        self.factors = mix64(np.arange(num_hashes, dtype=np.uint64)) | 1
        items = np.array(list(shingles))
        hashes = np.concatenate(list(shingles.values()))
        self.tables = []
        for factor in self.factors:
            minhashes = np.minimum.reduceat(
                hashes * factor, counts_to_offsets(sizes)[:-1]
            )
            order = np.argsort(minhashes)
            starts, counts = runs(minhashes[order])
            self.tables.append(
                (minhashes[order[starts]], counts_to_offsets(counts), items[order])
            )

    def candidates(
        self, shingles: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return candidate pairs as ``text << 32 | item``, given each text's shingle start and count."""
        tile_counts = -(-counts // self.tile)
        row = np.repeat(np.arange(len(counts)), tile_counts)
        positions = (
            concat_ranges(np.zeros_like(tile_counts), tile_counts) * self.tile
            + np.arange(self.tile)[:, None]
        )
        tiles = shingles[starts[row] + np.minimum(positions, counts[row] - 1)]
        pairs = np.zeros(0, np.int64)
        for factor, (minhashes, offsets, items) in zip(self.factors, self.tables):
            tile, entry = find_in_sorted(minhashes, (tiles * factor).min(axis=0))
            item_counts = offsets[entry + 1] - offsets[entry]
            new_pairs = (
                np.repeat(row[tile], item_counts) << 32
                | items[concat_ranges(offsets[entry], item_counts)]
            )
            pairs, _ = distinct(np.append(pairs, new_pairs))
        return pairs


def _index_builder(
    shingle_words: int, threshold: float, miss_probability: float
) -> Callable[[DataFrame], BenchmarkIndex]:
    if not 0 < threshold <= 1 or not 0 < miss_probability < 1:
        raise ValueError("threshold and miss_probability must be shares above 0")
    return lambda part: BenchmarkIndex(
        part.toArrow(), shingle_words, threshold, miss_probability
    )


def _search_indexes(docs: DataFrame, indexes: Iterable[BenchmarkIndex]) -> DataFrame:
    """Return the union of the matches from all indexes, broadcasting one index at a time."""
    texts = select_texts(docs).withColumn("row_key", row_key())
    match_dfs = []
    for index in indexes:
        broadcast_index = broadcast_by_value(docs.sparkSession, index)
        match_dfs.append(
            checkpoint_and_clean_shuffle(
                texts.mapInArrow(
                    partial(_match_batches, index=broadcast_index), _MATCH_SCHEMA
                )
            )
        )
        broadcast_index.destroy()
    return reduce(DataFrame.unionByName, match_dfs)


def _parts(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash-partition the items so that each part has at most ``max_bytes`` of text or one item."""
    require_columns(benchmark, ["item_id", "text"], "benchmark")
    items = benchmark.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    ).distinct()
    num_parts = 1
    part_bytes = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)
    while True:
        part_key = F.pmod(F.xxhash64("item_id", "text"), num_parts)
        parts = (
            items.groupBy(part_key)
            .agg((part_bytes <= max_bytes) | (F.count("*") == 1))
            .collect()
        )
        if all(fits for _, fits in parts):
            return [items.filter(part_key == part_id) for part_id, _ in parts] or [
                items
            ]
        num_parts *= 2


def _shingle_set(words: list[bytes], length: int) -> set[tuple[bytes, ...]]:
    return set(zip(*(words[offset:] for offset in range(length))))


def _match_batches(
    batches: Iterable[pa.RecordBatch], index: Broadcast
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        if matches := list(
            index.value.matches(TokenizedTexts(chunk["text"], ALPHANUMERIC))
        ):
            rows, *columns = (pa.array(values, pa.int64()) for values in zip(*matches))
            doc_keys = chunk.select(["doc_id", "row_key"]).take(rows)
            names = [
                *doc_keys.schema.names,
                "item_id",
                "item_shingles",
                "shared_shingles",
            ]
            yield pa.record_batch([*doc_keys.columns, *columns], names)
