"""Distributed connected components for graphs that need not fit on one machine."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import mix64
from tillwatch.llm.corpus import checkpoint_and_clean_shuffle

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` of the edges ``(a, b)`` with the ``root`` of its component.

    Each iteration partitions the edges into groups of about ``links_per_task`` and contracts each
    group independently. Roots that share a node form the edges of the next iteration. Roots are
    chosen by a reseeded hash, so even a path graph loses a constant fraction of its nodes per
    iteration. Edges are partitioned by both endpoints, so high-degree nodes do not cause skew.
    """
    parent_maps = []
    edges = checkpoint_and_clean_shuffle(
        edges.filter(F.col("a") != F.col("b")).select("a", "b").distinct()
    )
    while num_edges := edges.count():
        local_roots = checkpoint_and_clean_shuffle(
            _contract_groups(
                edges, math.ceil(num_edges / links_per_task), len(parent_maps)
            )
        )
        parents = checkpoint_and_clean_shuffle(
            local_roots.groupBy("node").agg(F.min("root").alias("parent"))
        )
        parent_maps.append(parents)
        conflicts = local_roots.join(parents, "node").filter(
            F.col("root") != F.col("parent")
        )
        edges = checkpoint_and_clean_shuffle(
            conflicts.select("root", "parent").toDF("a", "b").distinct()
        )

    roots = parent_maps.pop() if parent_maps else edges
    for parents in reversed(parent_maps):
        resolved = parents.join(roots.toDF("parent", "root"), "parent", "left")
        roots = checkpoint_and_clean_shuffle(
            resolved.select("node", F.coalesce("root", "parent"))
        )
    return roots.toDF("node", "root")


def contract_edges(
    a: np.ndarray, b: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of the edges and their roots; a root is its component's lowest-hash node."""
    endpoints = np.concatenate([a, b])
    priority = mix64(endpoints.view(np.uint64), seed)
    _, first_indices, ranks = np.unique(
        priority, return_index=True, return_inverse=True
    )
    left, right = np.split(ranks, 2)
    root = np.arange(len(first_indices))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, root[root]):
            root = root[root]
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    return endpoints[first_indices], endpoints[first_indices[root]]


def _contract_groups(edges: DataFrame, num_groups: int, seed: int) -> DataFrame:
    def contract_group(group: pa.Table) -> pa.Table:
        nodes, roots = contract_edges(
            group["a"].to_numpy(), group["b"].to_numpy(), seed
        )
        return pa.table({"node": nodes, "root": roots})

    keyed_edges = edges.withColumn(
        "group", F.pmod(F.xxhash64("a", "b", F.lit(seed)), num_groups)
    )
    return keyed_edges.groupBy("group").applyInArrow(
        contract_group, "node long, root long"
    )
