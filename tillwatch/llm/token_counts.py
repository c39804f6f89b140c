"""Incremental token counting that avoids re-encoding whole documents after edits.

Each document has a segment tree over its pre-tokens. A leaf covers a few consecutive pre-tokens,
and each node stores the character and token counts of its subtree, so the root holds the document
totals. An edit locates the affected leaves by character count, re-encodes only those leaves, and
updates their ancestors.

The tree is stored in a column. Persist it with the text so that later edits only need to re-encode
the regions they affect.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import counts_to_offsets, concat_ranges
from tillwatch.llm.corpus import broadcast_by_value, unique_column_name, map_text_column
from tillwatch.llm.encoding import CHUNK_BYTES, Encoder, segment_starts
from tillwatch.llm.words import iter_chunks
from tillwatch.validation import require_columns

_SEGMENTS_PER_LEAF = 8

_TREE_SCHEMA = "struct<chars:array<int>,tokens:array<int>>"
_EDIT_RESULT_SCHEMA = (
    f"struct<text: string, tree: {_TREE_SCHEMA}, before: long, reencoded: long>"
)
_ARROW_TREE_TYPE = pa.struct(
    {"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())}
)
_ARROW_EDIT_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "tree": _ARROW_TREE_TYPE,
        "before": pa.int64(),
        "reencoded": pa.int64(),
    }
)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``token_tree`` and ``n_tokens`` to every row. A null or empty text has no tokens."""
    require_columns(docs, ["text"], "documents")
    build_trees = partial(_build_token_trees, encoder=Encoder(tokenizer_path))
    tree = map_text_column(docs.sparkSession, build_trees, _TREE_SCHEMA, CHUNK_BYTES)
    return docs.withColumn("token_tree", tree).withColumn(
        "n_tokens", _root_token_count()
    )


def with_edits(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Add an ``edits`` array column from rows of ``doc_id, edit_no, start, length, replacement``.

    Each document's edits are deduplicated and sorted by those columns. Edits with a null or unknown
    id are ignored.
    """
    fields = ["edit_no", "start", "length", "replacement"]
    require_columns(edits, ["doc_id", *fields], "edits")
    edits_by_doc = edits.filter(F.col("doc_id").isNotNull()).groupBy("doc_id")
    edits_by_doc = edits_by_doc.agg(
        F.sort_array(F.collect_set(F.struct(*fields))).alias("edits")
    )
    return docs.drop("edits").join(edits_by_doc, "doc_id", "left")


def apply_edits(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply and drop the ``edits`` column, updating ``text``, ``token_tree`` and ``n_tokens``.

    ``token_tree`` must come from :func:`count_tokens` or an earlier call with the same tokenizer;
    missing trees are built first. An edit replaces ``length`` characters at ``start`` with
    ``replacement``, where ``start`` is a zero-based offset into the text after all preceding edits.
    Ranges are clipped to the text. A null length or replacement is treated as empty, and an edit
    with a null start is skipped.

    Also adds ``n_tokens_before`` and ``reencoded_chars``, the number of characters re-encoded.
    """
    require_columns(docs, ["text", "edits"], "edited documents")
    encoder = broadcast_by_value(docs.sparkSession, Encoder(tokenizer_path))

    @F.arrow_udf(_EDIT_RESULT_SCHEMA)
    def apply_edits_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        record_batches = (
            pa.record_batch(list(columns), ["text", "tree", "edits"])
            for columns in batches
        )
        for chunk in iter_chunks(record_batches, CHUNK_BYTES):
            yield _apply_chunk_edits(chunk, encoder.value)

    tree = (
        F.col("token_tree")
        if ("token_tree", _TREE_SCHEMA) in docs.dtypes
        else F.lit(None).cast(_TREE_SCHEMA)
    )
    needs_update = tree.isNull() | (F.size("edits") > 0)
    udf_inputs = [
        F.when(needs_update, column) for column in (F.col("text"), tree, F.col("edits"))
    ]
    result_column = unique_column_name(docs, "edited")
    updates = {
        "text": F.coalesce(F.col(result_column)["text"], "text"),
        "token_tree": F.when(needs_update, F.col(result_column)["tree"]).otherwise(
            tree
        ),
        "n_tokens_before": F.coalesce(
            tree["tokens"][1], F.col(result_column)["before"]
        ),
        "reencoded_chars": F.col(result_column)["reencoded"],
    }
    edited = (
        docs.withColumn(result_column, apply_edits_udf(*udf_inputs))
        .withColumns(updates)
        .drop(result_column, "edits")
    )
    return edited.withColumn("n_tokens", _root_token_count())


class SegmentTree:
    """Array-backed segment tree of character and token counts.

    Node 1 is the root, and the children of node ``n`` are ``2n`` and ``2n + 1``.
    """

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.chars, self.tokens = chars, tokens

    def locate(self, position: int) -> tuple[int, int]:
        """Return the leaf containing (or nearest to) a character position, and its start offset."""
        position = max(min(position, self.chars[1] - 1), 0)
        node, offset = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= offset + self.chars[node]:
                node, offset = node + 1, offset + self.chars[node]
        return node, offset

    def replace(
        self, first: int, last: int, chars: list[int], tokens: list[int]
    ) -> None:
        """Replace leaves ``first`` through ``last``, rebuilding if the new leaves do not fit."""
        padding = [0] * (last + 1 - first - len(chars))
        if len(chars) > last + 1 - first:
            leaf_start = len(self.chars) // 2
            chars = np.array(
                self.chars[leaf_start:first] + chars + self.chars[last + 1 :]
            )
            tokens = np.array(
                self.tokens[leaf_start:first] + tokens + self.tokens[last + 1 :]
            )
            self.chars, self.tokens = (
                _build_sum_tree(v[chars > 0]).tolist() for v in (chars, tokens)
            )
            return
        self.chars[first : last + 1], self.tokens[first : last + 1] = (
            chars + padding,
            tokens + padding,
        )
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
                self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]


def _root_token_count() -> Column:
    return F.col("token_tree")["tokens"][1].cast("long")


def _build_sum_tree(leaves: Sequence[int]) -> np.ndarray:
    """Build the node array of a sum tree, zero-padding ``leaves`` to a power-of-two length."""
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    nodes = np.zeros(2 * width, np.int32)
    nodes[width : width + len(leaves)] = leaves
    while width > 1:
        nodes[width // 2 : width] = (
            nodes[width : 2 * width : 2] + nodes[width + 1 : 2 * width : 2]
        )
        width //= 2
    return nodes


def _build_token_trees(texts: pa.Array, encoder: Encoder) -> pa.Array:
    segments, token_ids, bounds = encoder.segments(texts)
    leaf_counts = -(-np.diff(bounds) // _SEGMENTS_PER_LEAF)
    leaf_offsets = (
        concat_ranges(np.zeros_like(leaf_counts), leaf_counts) * _SEGMENTS_PER_LEAF
    )
    leaf_starts = np.repeat(bounds[:-1], leaf_counts) + leaf_offsets
    tree_fields = []
    for sizes in (
        pc.utf8_length(segments.view(pa.large_string())),
        token_ids.value_lengths(),
    ):
        leaves_by_text = np.split(
            np.add.reduceat(sizes.to_numpy(), leaf_starts),
            counts_to_offsets(leaf_counts)[1:-1],
        )
        tree_fields.append(
            pa.array(
                [_build_sum_tree(leaves) for leaves in leaves_by_text],
                pa.list_(pa.int32()),
            )
        )
    return pa.StructArray.from_arrays(tree_fields, type=_ARROW_TREE_TYPE)


def _apply_chunk_edits(chunk: pa.RecordBatch, encoder: Encoder) -> pa.Array:
    new_trees = iter(
        _build_token_trees(chunk["text"].filter(chunk["tree"].is_null()), encoder)
    )
    results = []
    texts = chunk["text"].to_pylist()
    edit_lists = chunk["edits"].to_pylist()
    for text, tree_struct, edits in zip(texts, chunk["tree"], edit_lists):
        tree_struct = tree_struct if tree_struct.is_valid else next(new_trees)
        tree = SegmentTree(
            *(
                tree_struct[name].values.to_numpy().tolist()
                for name in ("chars", "tokens")
            )
        )
        tokens_before, reencoded_chars = tree.tokens[1], 0
        for edit in edits or []:
            if edit and edit["start"] is not None:
                text, region_length = _apply_edit(text or "", tree, edit, encoder)
                reencoded_chars += region_length
        tree_struct = {
            name: np.array(nodes, np.int32) for name, nodes in vars(tree).items()
        }
        results.append(
            {
                "text": text,
                "tree": tree_struct,
                "before": tokens_before,
                "reencoded": reencoded_chars,
            }
        )
    return pa.array(results, _ARROW_EDIT_RESULT_TYPE)


def _apply_edit(
    text: str, tree: SegmentTree, edit: dict, encoder: Encoder
) -> tuple[str, int]:
    """Update ``tree`` in place for one edit and return the new text and re-encoded length."""
    start = min(max(edit["start"], 0), len(text))
    stop = min(max(edit["start"] + (edit["length"] or 0), start), len(text))
    replacement = edit["replacement"] or ""
    # Segment boundaries depend on neighbouring characters. Include enough context that the edit
    # cannot affect the boundary at either end of the region.
    (first, first_offset), (last, last_offset) = tree.locate(start - 2), tree.locate(
        stop
    )
    region = (
        text[first_offset:start]
        + replacement
        + text[stop : last_offset + tree.chars[last]]
    )

    data = region.encode()
    starts = [
        0,
        *(
            np.flatnonzero(segment_starts(np.frombuffer(data, np.uint8))[1:]) + 1
        ).tolist(),
    ]
    segments_per_leaf = -(-len(starts) // (last + 1 - first))
    if not _SEGMENTS_PER_LEAF <= segments_per_leaf <= 4 * _SEGMENTS_PER_LEAF:
        segments_per_leaf = _SEGMENTS_PER_LEAF
    boundaries = [*starts[::segments_per_leaf], len(data)]
    leaves = [data[a:b].decode() for a, b in zip(boundaries, boundaries[1:])]
    tree.replace(first, last, [*map(len, leaves)], [*map(len, encoder.encode(leaves))])
    return text[:start] + replacement + text[stop:], len(region)
