"""Cross-document substring deduplication using fixed-block anchors (seed and extend).

1. Split every document into non-overlapping blocks of half the minimum match length, so that each
   repeated span contains a whole block of its source document. These anchor blocks form the index.
2. Probe the index with every sliding window of that length. A hit marks both window and block.
3. Extend each hit left and right to every enclosing window of the minimum match length. Merge the
   extensions that also occur in an earlier document into maximal repeated spans.

Extensions are grouped by their 128-bit fingerprint instead of being compared pairwise, so the cost
is linear rather than quadratic in the number of documents that share a passage.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm import buckets
from tillwatch.llm.arrays import (
    coverage_mask,
    distinct,
    find_in_sorted,
    mix64,
    rolling_hashes,
    runs,
)
from tillwatch.llm.buckets import Exchange, hash_to_bucket
from tillwatch.llm.corpus import (
    join_results,
    row_key,
    checkpoint_and_clean_shuffle,
    select_texts,
)
from tillwatch.llm.words import CASE_SENSITIVE, TokenizedTexts, iter_chunks

# Record kinds for packed rows. _SETTLED records need no comparison and pass through their bucket.
_ANCHORS, _PROBES, _EXTENSIONS, _SETTLED = range(4)

# A window that occurs at least this often in a chunk counts as a hit and probes the index once.
_FREQUENCY_THRESHOLD = 4

_POSITION_DTYPES = {"doc_id": np.int64, "row_key": np.int64, "start": np.int32}
_POSITION_SCHEMA = "doc_id long, row_key long, start int"


def find_repeated_spans(
    docs: DataFrame,
    min_words: int = 50,
    text_bytes_per_bucket: int = buckets.TEXT_BYTES_PER_BUCKET,
) -> DataFrame:
    """Return ``doc_id``, ``row_key`` and ``spans`` for documents repeating text of an earlier one.

    ``spans`` lists maximal zero-based word ranges from ``start`` to ``stop``. They cover every
    sequence of ``min_words`` words that also occurs in a document with a smaller id. Words are
    split on ASCII whitespace and compared exactly. Repeats within a document or between rows with
    the same id are ignored, as are rows with a null id.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts = select_texts(docs).filter(F.col("doc_id").isNotNull())
    block = (min_words + 1) // 2
    num_buckets = buckets.bucket_count(texts, text_bytes_per_bucket)

    index_exchange = Exchange(num_buckets, tag=np.int32, doc_id=np.int64)
    index_records = texts.mapInArrow(
        partial(_anchors_and_probes, index_exchange, block), index_exchange.schema
    )
    hits = checkpoint_and_clean_shuffle(
        index_exchange.deliver(index_records)
        .applyInArrow(
            lambda bucket: _find_seed_matches(index_exchange, bucket),
            "doc_id long, tag int",
        )
        .groupBy("doc_id")
        .agg(F.collect_set("tag").alias("tags"))
    )

    extension_exchange = Exchange(
        num_buckets, high=np.uint64, low=np.uint64, **_POSITION_DTYPES
    )
    candidates = texts.join(hits.hint("shuffle_hash"), "doc_id").withColumn(
        "row_key", row_key()
    )
    extensions = candidates.mapInArrow(
        partial(_extend_matches, extension_exchange, block, min_words),
        extension_exchange.schema,
    )
    return checkpoint_and_clean_shuffle(
        extension_exchange.deliver(extensions)
        .applyInArrow(
            lambda bucket: _find_duplicate_positions(extension_exchange, bucket),
            _POSITION_SCHEMA,
        )
        .groupBy("doc_id", "row_key")
        .agg(F.sort_array(F.collect_set("start")).alias("starts"))
        .select(
            "doc_id", "row_key", _merge_spans(F.col("starts"), min_words).alias("spans")
        )
    )


def remove_repeated_spans(
    docs: DataFrame,
    min_words: int = 50,
    count_column: str = "n_removed",
    text_bytes_per_bucket: int = buckets.TEXT_BYTES_PER_BUCKET,
) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans` from ``text``, keeping every row.

    ``count_column`` holds the number of words removed. Whitespace following a span is removed with
    it; all other whitespace and null texts are preserved.
    """
    spans = find_repeated_spans(docs, min_words, text_bytes_per_bucket)
    joined, result_column = join_results(docs, spans, row_key())
    spans = F.col(result_column)["spans"]
    num_removed = F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    # Mark the UDF nondeterministic so Spark does not evaluate it again for a downstream filter.
    remove_spans_udf = F.arrow_udf(_remove_spans, "string").asNondeterministic()
    cleaned_text = remove_spans_udf(F.when(spans.isNotNull(), F.col("text")), spans)
    updates = {
        "text": F.coalesce(cleaned_text, "text"),
        count_column: F.coalesce(num_removed, F.lit(0)),
    }
    return joined.withColumns(updates).drop(result_column)


def _merge_spans(starts: Column, length: int) -> Column:
    """Merge overlapping or adjacent ``length``-word windows, given their ascending ``starts``."""

    def find_boundaries(neighbour_offset: int) -> Column:
        return F.filter(
            starts,
            lambda s, i: F.coalesce(
                F.abs(s - F.get(starts, i + neighbour_offset)) > length, F.lit(True)
            ),
        )

    return F.zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda a, b: F.struct(a.alias("start"), (b + length).alias("stop")),
    )


def _anchors_and_probes(
    index: Exchange, block: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit anchor blocks and probe windows as 32-bit tags, bucketed by hash.

    Tags may collide, and a frequent window may not match any block. Either kind of false positive
    only costs an extension that finds no match.
    """

    def pack_records(
        kind: int, hashes: np.ndarray, doc_ids: np.ndarray
    ) -> pa.RecordBatch:
        partition_hashes = (
            mix64(doc_ids.view(np.uint64)) if kind == _SETTLED else hashes
        )
        return index.pack(
            hash_to_bucket(partition_hashes, index.buckets), hashes, doc_ids, kind=kind
        )

    for chunk in iter_chunks(batches):
        words, doc_ids = (
            TokenizedTexts(chunk["text"], CASE_SENSITIVE),
            chunk["doc_id"].to_numpy(),
        )
        row, first_word = words.windows(block)
        hashes = rolling_hashes(words.hashes(), block)[first_word]
        unique_hashes, counts = distinct(hashes)
        is_rare = np.ones(len(hashes), bool)
        is_rare[
            find_in_sorted(unique_hashes[counts >= _FREQUENCY_THRESHOLD], hashes)[0]
        ] = False
        is_block = (first_word - words.bounds[row]) % block == 0

        yield pack_records(_SETTLED, hashes[~is_rare], doc_ids[row[~is_rare]])
        for kind, emit_mask, placeholder_id in (_ANCHORS, is_block, doc_ids.min()), (
            _PROBES,
            True,
            doc_ids.max(),
        ):
            rare_mask, (frequent_hashes, _) = emit_mask & is_rare, distinct(
                hashes[emit_mask & ~is_rare]
            )
            record_ids = np.append(
                doc_ids[row[rare_mask]], np.full(len(frequent_hashes), placeholder_id)
            )
            yield pack_records(
                kind, np.append(hashes[rare_mask], frequent_hashes), record_ids
            )


def _find_seed_matches(index: Exchange, bucket: pa.Table) -> pa.Table:
    """Return both sides of every match between a window and a block of an earlier document."""
    block_tags, block_ids = index.unpack(bucket, _ANCHORS)
    window_tags, window_ids = index.unpack(bucket, _PROBES)
    settled_tags, settled_ids = index.unpack(bucket, _SETTLED)
    anchors, block_anchor_idx = np.unique(block_tags, return_inverse=True)
    window_idx, window_anchor_idx = find_in_sorted(anchors, window_tags)

    min_block_id = np.full(len(anchors), np.iinfo(np.int64).max)
    max_window_id = np.full(len(anchors), np.iinfo(np.int64).min)
    np.minimum.at(min_block_id, block_anchor_idx, block_ids)
    np.maximum.at(max_window_id, window_anchor_idx, window_ids[window_idx])
    block_hits = block_ids < max_window_id[block_anchor_idx]
    window_hits = window_idx[min_block_id[window_anchor_idx] < window_ids[window_idx]]
    return pa.table(
        {
            "doc_id": np.concatenate(
                [block_ids[block_hits], window_ids[window_hits], settled_ids]
            ),
            "tag": np.concatenate(
                [block_tags[block_hits], window_tags[window_hits], settled_tags]
            ),
        }
    )


def _extend_matches(
    meeting: Exchange, block: int, min_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extend seed matches to ``min_words`` words and pack them for the ``meeting`` exchange.

    An extension that also occurs in an earlier document of the same chunk is a confirmed duplicate
    and is emitted as ``_SETTLED``.
    """
    for chunk in iter_chunks(batches):
        words = TokenizedTexts(chunk["text"], CASE_SENSITIVE)
        word_hashes = [words.hashes(), words.hashes(seed=1)]
        row, first_word = words.windows(block)
        tags = rolling_hashes(word_hashes[0], block)[first_word].astype(np.int32)
        hit_rows = chunk["tags"].value_parent_indices().to_numpy()
        hit_keys = np.sort((hit_rows << 32) + chunk["tags"].flatten().to_numpy())
        hits = first_word[find_in_sorted(hit_keys, (row << 32) + tags)[0]]

        is_candidate = coverage_mask(
            np.maximum(hits - (min_words - block), 0), hits + 1, len(words)
        )
        row, first_word = words.windows(min_words)
        row, first_word = (
            row[is_candidate[first_word]],
            first_word[is_candidate[first_word]],
        )
        high, low = (
            rolling_hashes(hashes, min_words)[first_word] for hashes in word_hashes
        )
        doc_ids, row_keys = (
            chunk["doc_id"].to_numpy()[row],
            chunk["row_key"].to_numpy()[row],
        )
        start = (first_word - words.bounds[row]).astype(np.int32)

        is_duplicate = _has_earlier_duplicate(high, low, doc_ids)
        bucket = hash_to_bucket(
            np.where(is_duplicate, row_keys.view(np.uint64), high), meeting.buckets
        )
        high[is_duplicate] = low[is_duplicate] = 0
        for kind, mask in (_SETTLED, is_duplicate), (_EXTENSIONS, ~is_duplicate):
            columns = (
                column[mask] for column in (bucket, high, low, doc_ids, row_keys, start)
            )
            yield meeting.pack(*columns, kind=kind)


def _find_duplicate_positions(meeting: Exchange, bucket: pa.Table) -> pa.Table:
    high, low, *positions = meeting.unpack(bucket, _EXTENSIONS)
    _, _, *settled_positions = meeting.unpack(bucket, _SETTLED)
    is_duplicate = _has_earlier_duplicate(high, low, positions[0])
    return pa.table(
        [np.append(p[is_duplicate], s) for p, s in zip(positions, settled_positions)],
        list(_POSITION_DTYPES),
    )


def _has_earlier_duplicate(
    high: np.ndarray, low: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Return a mask of the entries whose fingerprint also occurs with a smaller document id."""
    order = np.lexsort((low, high))
    starts, lengths = runs(high[order], low[order])
    min_doc_ids = np.empty_like(doc_ids)
    min_doc_ids[order] = np.repeat(np.minimum.reduceat(doc_ids[order], starts), lengths)
    return min_doc_ids < doc_ids


def _remove_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for chunk in iter_chunks(
        pa.record_batch(list(pair), ["text", "spans"]) for pair in batches
    ):
        words = TokenizedTexts(chunk["text"], CASE_SENSITIVE)
        cleaned_texts = [None] * len(chunk)
        for row in np.flatnonzero(words.counts):
            text = chunk["text"][row].as_buffer().to_pybytes()
            starts = words.starts[words.bounds[row] : words.bounds[row + 1]]
            offsets = np.append(starts - words.text_offsets[row], len(text))
            spans = chunk["spans"][row].as_py()
            boundaries = [
                0,
                *(offsets[word] for span in spans for word in span.values()),
                len(text),
            ]
            cleaned_texts[row] = b"".join(
                text[a:b] for a, b in zip(boundaries[::2], boundaries[1::2])
            )
        yield pa.array(cleaned_texts, pa.binary()).view(pa.string())
