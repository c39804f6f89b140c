"""An n-gram language model stored in a log-frequency Bloom filter (Talbot and Osborne, 2007).

A count ``c`` is quantised to the level ``1 + floor(log2 c)``, and its n-gram is inserted into the
filter once for each level up to that. Scoring probes levels 1, 2, ... until the first miss, so a
level is never underestimated, and each extra level of overestimate is about fifty times less likely.

No training n-grams are pruned. The filter grows with the training data, with one shard per hash
bucket. Each shard is sized for its own entries, so the error rate is independent of corpus size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwatch.functions.numbers import total
from tillwatch.llm import lookup
from tillwatch.llm.arrays import (
    distinct,
    mix64,
    counts_to_offsets,
    concat_ranges,
    rolling_hashes,
    runs,
)
from tillwatch.llm.buckets import (
    TEXT_BYTES_PER_BUCKET,
    Exchange,
    bucket_count,
    hash_to_bucket,
    combine_hash_halves,
    truncate_hashes,
)
from tillwatch.llm.corpus import checkpoint_and_clean_shuffle, select_texts
from tillwatch.llm.words import LOWER_CASE, TokenizedTexts, iter_chunks

MAX_BROADCAST_BYTES = 160 * 1024 * 1024

_BITS_PER_ENTRY = 10
_NUM_HASHES = 5
_LEVEL_BITS = 6
_BOUNDARY_TOKEN = 0
_TOKENS, _LONGER = range(2)

_SHARD_SCHEMA = (
    "bucket int, filter binary, tokens binary, counts binary, n long, v long, size long"
)


@dataclass(frozen=True)
class LanguageModel:
    """A DataFrame of shards, which can be saved and loaded like any other, plus model totals.

    Each shard stores its part of the Bloom filter and its exact unigram counts.
    """

    shards: DataFrame
    order: int
    buckets: int
    train_tokens: int
    vocabulary: int
    size_in_bytes: int


def train(
    docs: DataFrame, order: int = 2, text_bytes_per_bucket: int = TEXT_BYTES_PER_BUCKET
) -> LanguageModel:
    """Train a model by counting all n-grams of up to ``order`` tokens, including duplicate rows.

    Each text is split on ASCII whitespace, with A-Z lower-cased and one end token appended. Tokens
    are identified by a 64-bit hash. Empty input produces a model with an empty vocabulary.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    texts = select_texts(docs).select("text")
    num_buckets = bucket_count(texts, max(2 * text_bytes_per_bucket // order, 1))
    exchange = Exchange(num_buckets, high=np.uint32, low=np.uint32, count=np.int32)
    partial_counts = texts.mapInArrow(
        partial(_partial_counts, exchange, order), exchange.schema
    )
    shards = checkpoint_and_clean_shuffle(
        exchange.deliver(partial_counts).applyInArrow(
            lambda b: _build_shard(exchange, b), _SHARD_SCHEMA
        )
    )
    totals = shards.select(total("n"), total("v"), total("size")).first()
    return LanguageModel(shards, order, num_buckets, *totals)


def score(
    docs: DataFrame,
    model: LanguageModel,
    context_weight: float = 0.5,
    context_prior: float = 20.0,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and log10 probabilities for every row, regardless of its id.

    ``score`` uses only the Bloom filter. Each order is interpolated with the next lower one, down
    to add-one smoothed unigrams; a context seen ``c`` times has the weight
    ``context_weight * c / (c + context_prior)``. ``base_score`` is the add-one unigram model on
    exact counts, a baseline for the effect of context and quantisation. ``n_known`` counts the
    in-vocabulary tokens. An empty text is scored as a single end token.

    A model above ``max_broadcast_bytes`` is queried by shuffle instead, with identical results.
    """
    scorer = _Scorer(
        model.order,
        model.buckets,
        model.train_tokens + model.vocabulary + 1,
        context_weight,
        context_prior,
    )
    run_lookup = (
        lookup.by_broadcast
        if model.size_in_bytes <= max_broadcast_bytes
        else lookup.by_shuffle
    )
    return run_lookup(
        select_texts(docs),
        model.shards.select("bucket", "filter", "tokens", "counts"),
        scorer,
    )


def build_bloom_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a log-frequency Bloom filter of the distinct ``keys`` as an array of 64-bit blocks."""
    levels = np.frexp(counts)[1]
    blocks = np.zeros(int(levels.sum()) * _BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(blocks, *_cell_and_bits(keys, level, len(blocks)))
    return blocks


def probe_levels(
    blocks: np.ndarray, offsets: np.ndarray, shard_indices: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Count each key's consecutive level hits in the filter starting at ``offsets[shard_indices]``."""
    levels = np.zeros(len(keys), np.int64)
    active = np.arange(len(keys))
    starts = offsets[shard_indices]
    sizes = np.diff(offsets)[shard_indices]
    for level in range(1, 2**_LEVEL_BITS):
        block, mask = _cell_and_bits(keys[active], level, sizes[active])
        active = active[blocks[starts[active] + block] & mask == mask]
        if not len(active):
            break
        levels[active] = level
    return levels


def _cell_and_bits(
    keys: np.ndarray, level: int, num_blocks: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's block index and bit mask. Using one block makes a probe one memory read."""
    hashes = mix64(keys, level)
    mask = np.zeros_like(keys)
    for i in range(_NUM_HASHES):
        mask |= np.uint64(1) << (hashes >> 6 * i & 63)
    return hash_to_bucket(hashes, num_blocks), mask


class _Tokens:
    """Token hashes for a batch of texts. The end token is also prepended as the initial context."""

    def __init__(self, texts: pa.Array) -> None:
        words = TokenizedTexts(texts, LOWER_CASE)
        self.counts = words.counts + 1
        self.position = concat_ranges(np.zeros_like(self.counts), self.counts + 1)
        self.hashes = np.full(len(self.position), _BOUNDARY_TOKEN, np.uint64)
        self.hashes[
            concat_ranges(counts_to_offsets(self.counts + 1)[:-1] + 1, words.counts)
        ] = words.hashes()

    def ends(self, length: int) -> np.ndarray:
        return np.flatnonzero(self.position >= length - 1)

    def grams(self, length: int, num_buckets: int) -> np.ndarray:
        hashes = rolling_hashes(self.hashes, length)[self.ends(length) - (length - 1)]
        # Higher-order n-grams are only in the filter, whose error rate far exceeds truncation's.
        return hashes if length == 1 else truncate_hashes(hashes, num_buckets)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            values[self.position > 0], counts_to_offsets(self.counts)[:-1]
        )


def _partial_counts(
    exchange: Exchange, order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        tokens = _Tokens(chunk["text"])
        higher_orders = [
            (_LONGER, tokens.grams(n, exchange.buckets)) for n in range(2, order + 1)
        ]
        for kind, ngrams in (
            _TOKENS,
            tokens.hashes[tokens.position > 0],
        ), *higher_orders:
            keys, counts = distinct(ngrams)
            bucket = hash_to_bucket(keys, exchange.buckets)
            yield exchange.pack(bucket, keys >> 32, keys, counts, kind=kind)


def _build_shard(exchange: Exchange, bucket: pa.Table) -> pa.Table:
    def sum_counts_by_key(kind: int) -> tuple[np.ndarray, np.ndarray]:
        *halves, counts = exchange.unpack(bucket, kind)
        keys = combine_hash_halves(*halves)
        order = np.argsort(keys)
        starts, _ = runs(keys[order])
        return keys[order[starts]], np.add.reduceat(
            counts[order], starts, dtype=np.int64
        )

    (tokens, counts), (ngrams, ngram_counts) = sum_counts_by_key(
        _TOKENS
    ), sum_counts_by_key(_LONGER)
    blocks = build_bloom_filter(
        np.append(tokens, ngrams), np.append(counts, ngram_counts)
    )
    serialized = {
        "filter": blocks.tobytes(),
        "tokens": tokens.tobytes(),
        "counts": counts.tobytes(),
    }
    totals = {
        "n": counts.sum(),
        "v": len(tokens),
        "size": sum(map(len, serialized.values())),
    }
    return pa.Table.from_pylist(
        [{"bucket": bucket["bucket"][0], **serialized, **totals}]
    )


@dataclass(frozen=True)
class _Scorer:
    """A :class:`lookup.Reader` whose values pack the level (low bits) and exact unigram count."""

    order: int
    buckets: int
    smoothed_total: int
    context_weight: float
    context_prior: float
    schema: str = (
        "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )

    def keys(self, texts: pa.Array) -> tuple[np.ndarray, _Tokens]:
        tokens = _Tokens(texts)
        ngrams = [
            tokens.grams(length, self.buckets) for length in range(1, self.order + 1)
        ]
        return np.concatenate(ngrams), tokens

    def answer(
        self, shards: lookup.Shards, shard_indices: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        values = probe_levels(*shards["filter"], shard_indices, keys)
        (tokens, _), (counts, _) = shards["tokens"], shards["counts"]
        if len(tokens):
            indices = np.searchsorted(tokens[:-1], keys)
            values |= (counts[indices] * (tokens[indices] == keys)).view(
                np.int64
            ) << _LEVEL_BITS
        return values

    def finish(self, values: np.ndarray, tokens: _Tokens) -> dict[str, np.ndarray]:
        num_tokens = len(tokens.hashes)
        exact_counts = values[:num_tokens] >> _LEVEL_BITS
        min_counts = np.floor(2.0 ** np.arange(-1, 2**_LEVEL_BITS - 1))
        # Dequantise each level to the geometric mean of its minimum and maximum count.
        estimates = np.sqrt(min_counts * np.abs(2 * min_counts - 1))[
            values & 2**_LEVEL_BITS - 1
        ]

        counts, estimates = np.split(estimates, [num_tokens])
        probability = (counts + 1) / np.maximum(self.smoothed_total, counts + 1)
        for length in range(2, self.order + 1):
            ends = tokens.ends(length)
            ngram_counts, estimates = np.split(estimates, [len(ends)])
            context_counts = counts[ends - 1]
            # An n-gram's count cannot exceed its prefix's or suffix's; this fixes many false positives.
            ngram_counts = np.minimum(
                ngram_counts, np.minimum(context_counts, counts[ends])
            )
            scale = self.context_weight / np.maximum(
                context_counts + self.context_prior, 1
            )
            probability[ends] = (
                scale * ngram_counts + (1 - scale * context_counts) * probability[ends]
            )
            counts[ends] = ngram_counts
        return {
            "n_tokens": tokens.counts,
            "n_known": tokens.sum_per_text(np.sign(exact_counts)),
            "base_score": tokens.sum_per_text(
                np.log10((exact_counts + 1) / self.smoothed_total)
            ),
            "score": tokens.sum_per_text(np.log10(probability)),
        }
