"""Near-duplicate detection with 64-bit SimHash fingerprints and a byte-position inverted index.

Fingerprints within Hamming distance ``d`` have the same byte in at least ``8 - d`` positions. The
index maps each (position, byte) to a posting list of fingerprints. A pair that shares at least
that many posting lists becomes a candidate and is verified by its exact Hamming distance.

A single index has only 2,048 posting lists, so the number of pairs would grow quadratically with
the corpus. It is therefore sharded by three key bytes, using enough key combinations that every
near-duplicate pair lands together in some shard. Within a shard, a pair starts with three matching
bytes, and only the other five positions are indexed.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import (
    distinct,
    counts_to_offsets,
    slices_by_size,
    concat_ranges,
    runs,
)
from tillwatch.llm.components import connected_components, contract_edges
from tillwatch.llm.corpus import (
    semi_join_docs,
    row_key,
    checkpoint_and_clean_shuffle,
    map_text_column,
    select_texts,
    anti_join_docs,
)
from tillwatch.llm.words import LOWER_CASE, TokenizedTexts
from tillwatch.session import broadcast_if_small, local_table

MAX_SHARD_SIZE = 2048

_SHINGLE_SEED = 42
_KEY_BYTES = 3
_SHARDS_PER_TASK = 128
_COUNTERS_PER_BATCH = 1_000_000

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id``, SimHash ``fingerprint`` and ``row_key`` for every row.

    A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are
    split on ASCII whitespace and A-Z is lowercased. A text shorter than ``shingle_words`` is
    treated as a single shingle, and a text with no words has fingerprint 0.
    """
    fingerprint_fn = partial(_fingerprint_texts, shingle_words=shingle_words)
    fingerprint = map_text_column(docs.sparkSession, fingerprint_fn, "long").alias(
        "fingerprint"
    )
    return select_texts(docs).select("doc_id", fingerprint, row_key().alias("row_key"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_shard: int = MAX_SHARD_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    smallest id in the connected component. Texts with no words are matched like any others. Rows
    with a null id are matched too, but never supply the component id. Identical fingerprints are
    indexed once, and shards larger than ``max_shard`` are split without losing any matches.
    """
    clustered = _with_group_representative(
        compute_fingerprints(docs, shingle_words), max_distance, max_shard
    )
    return clustered.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the row with the smallest id in each of the :func:`near_duplicate_groups`.

    Null ids sort last, and a hash breaks ties between texts with the same id. Exact duplicate rows
    are kept once. Rows that share an id but not a group do not affect each other.
    """
    clustered = _with_group_representative(
        compute_fingerprints(docs, shingle_words), max_distance, MAX_SHARD_SIZE
    )
    row_counts = clustered.groupBy(
        "doc_id", "row_key", (F.col("first") == _dedup_sort_key()).alias("stays")
    ).count()
    duplicates = checkpoint_and_clean_shuffle(
        row_counts.filter(~F.col("stays") | (F.col("count") > 1))
    )
    unique_docs = anti_join_docs(docs, duplicates)
    repeated_representatives = duplicates.filter("stays")
    if repeated_representatives.isEmpty():
        return unique_docs
    return unique_docs.union(
        semi_join_docs(docs, repeated_representatives).dropDuplicates(
            ["doc_id", "text"]
        )
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_shard: int
) -> DataFrame:
    """Return edges ``(a, b)`` spanning each near-duplicate component of distinct fingerprints."""
    keys = _key_masks(8 - max_distance)
    entries = fingerprints.withColumn(
        "key", F.explode(F.array(*(F.lit(k).cast("long") for k in keys)))
    )
    shards, num_entries = _assign_bounded_shards(entries, max_distance, max_shard)
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    num_groups = max(num_entries // (_SHARDS_PER_TASK * max_shard) + 1, parallelism)
    return (
        shards.withColumn("group", F.pmod("shard", num_groups))
        .groupBy("key", "group")
        .applyInArrow(
            lambda table: _shard_spanning_edges(table, max_distance), "a long, b long"
        )
    )


def _dedup_sort_key() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("has_no_id"), "doc_id", "row_key")


def _with_group_representative(
    fingerprints: DataFrame, max_distance: int, max_shard: int
) -> DataFrame:
    """Add ``first``, the component's minimum sort key, to :func:`compute_fingerprints` output."""
    if not 0 <= max_distance <= 5 or max_shard < 2**max_distance:
        raise ValueError(
            "max_distance must be from 0 to 5, and max_shard at least 2**max_distance"
        )
    fingerprints = checkpoint_and_clean_shuffle(fingerprints)
    nodes = checkpoint_and_clean_shuffle(
        fingerprints.groupBy("fingerprint").agg(F.min(_dedup_sort_key()).alias("rank"))
    )
    edges = find_spanning_edges(nodes.select("fingerprint"), max_distance, max_shard)
    components = connected_components(edges)
    clustered = nodes.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    clustered = checkpoint_and_clean_shuffle(
        clustered.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    # AQE splits a skewed join key only if both sides of the join are plain tables.
    representatives = checkpoint_and_clean_shuffle(
        clustered.groupBy("root").agg(F.min("rank").alias("first"))
    )
    return fingerprints.join(
        clustered.join(representatives, "root").select("fingerprint", "first"),
        "fingerprint",
    )


def _key_masks(min_shared_bytes: int) -> list[int]:
    """Return byte masks such that any ``min_shared_bytes`` positions strictly contain some mask."""
    key_width = min(_KEY_BYTES, min_shared_bytes - 1)
    num_groups = (min_shared_bytes - 1) // (key_width - 1)
    return [
        _to_signed_int64(sum(0xFF << 8 * position for position in positions))
        for group in range(num_groups)
        for positions in combinations(range(group, 8, num_groups), key_width)
    ]


def _assign_bounded_shards(
    entries: DataFrame, max_distance: int, max_shard: int
) -> tuple[DataFrame, int]:
    """Assign each entry to a ``shard`` of bounded size, and count the entries generated.

    A shard holds the fingerprints that match on the bits of a mask. To split an oversized shard,
    its unmasked bits are divided into ``max_distance + 1`` bands, so every near-duplicate pair
    matches on at least one whole band. Each band is combined with the mask to form a refined mask.
    """
    spark = entries.sparkSession
    shard_id = F.xxhash64("key", "mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    entries = entries.withColumn("mask", F.col("key"))
    bounded_dfs = []
    num_entries = 0
    while True:
        entries = entries.withColumn("shard", shard_id)
        num_entries += entries.count()
        oversized = checkpoint_and_clean_shuffle(
            entries.groupBy("mask", "shard").count().filter(F.col("count") > max_shard)
        )
        refined_masks = [
            {"mask": mask, "finer": mask | band}
            for (mask,) in oversized.select("mask").distinct().collect()
            for band in _split_unmasked_bits(mask, max_distance + 1)
        ]
        if not refined_masks:
            return (
                reduce(DataFrame.unionByName, bounded_dfs, entries).drop("mask"),
                num_entries,
            )
        oversized = broadcast_if_small(oversized.select("shard"))
        bounded_dfs.append(entries.join(oversized, "shard", "left_anti"))
        entries = checkpoint_and_clean_shuffle(
            entries.join(oversized, "shard", "left_semi")
            .join(
                broadcast_if_small(
                    local_table(spark, refined_masks, "mask long, finer long")
                ),
                "mask",
            )
            .select("fingerprint", "key", F.col("finer").alias("mask"))
            .distinct()
        )


def _split_unmasked_bits(mask: int, num_bands: int) -> list[int]:
    unmasked_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    return [
        _to_signed_int64(sum(unmasked_bits[band::num_bands]))
        for band in range(num_bands)
    ]


def _to_signed_int64(bits: int) -> int:
    return bits - 2**64 * (bits >> 63)


def _shard_spanning_edges(entries: pa.Table, max_distance: int) -> pa.Table:
    """Index shards that share a key and reduce their matching pairs to one edge per fingerprint."""
    fingerprints = entries["fingerprint"].to_numpy()
    num_entries = len(entries)
    shard_idx = np.unique(entries["shard"].to_numpy(), return_inverse=True)[1]
    positions = np.array(
        [p for p in range(8) if not entries["key"][0].as_py() >> 8 * p & 1]
    )
    posting_keys = (
        shard_idx[:, None] << 11
        | positions << 8
        | fingerprints[:, None] >> 8 * positions & 255
    ).ravel()
    order = np.argsort(posting_keys, kind="stable")
    postings = order // len(positions)
    posting_idx = np.argsort(order).reshape(num_entries, -1)
    starts, lengths = runs(posting_keys[order])
    num_following = np.repeat(starts + lengths, lengths)[posting_idx] - posting_idx - 1

    nodes = roots = fingerprints[:0]
    for batch in slices_by_size(num_following.sum(axis=1), _COUNTERS_PER_BATCH):
        probe_rows = np.repeat(
            np.arange(batch.start, batch.stop), num_following[batch].sum(axis=1)
        )
        candidate_rows = postings[
            concat_ranges(posting_idx[batch].ravel() + 1, num_following[batch].ravel())
        ]
        pairs, match_counts = distinct(probe_rows * num_entries + candidate_rows)
        shared_bytes = 8 - len(positions) + match_counts
        left, right = np.divmod(pairs[shared_bytes >= 8 - max_distance], num_entries)
        a, b = fingerprints[left], fingerprints[right]
        is_match = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
        nodes, roots = contract_edges(
            np.append(nodes, a[is_match]), np.append(roots, b[is_match])
        )
    return pa.table({"a": nodes, "b": roots})


def _fingerprint_texts(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = TokenizedTexts(texts, LOWER_CASE)
    keep_mask = words.codes != ord(" ")
    keep_mask[words.stops] = True
    normalized = words.codes[keep_mask].tobytes()
    offsets = counts_to_offsets(words.stops - words.starts + 1)

    widths = words.counts.clip(1, shingle_words)
    shingle_counts = words.counts - widths + 1
    row = np.repeat(np.arange(len(texts)), shingle_counts)
    first_word = concat_ranges(words.bounds[:-1], shingle_counts)
    spans = zip(
        offsets[first_word].tolist(), (offsets[first_word + widths[row]] - 1).tolist()
    )
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(normalized[a:b], _SHINGLE_SEED) for a, b in spans], "<u8")

    bit_counts = [
        np.bincount(row * 256 + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))
