"""Batch inference that applies a table of trees to every row of a DataFrame."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Sequence
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.operators.features import feature_vector
from tillwatch.schemas import FEATURES
from tillwatch.session import materialize

Kernel = Callable[[np.ndarray], np.ndarray]


def build_kernel_columns(
    trees: DataFrame,
    max_total_nodes: int,
    nodes_per_chunk: int,
    build_kernel: Callable[[pa.Table], Kernel],
) -> list[Column]:
    """Split ``trees`` into chunks and return one column per chunk that applies it to the features.

    ``trees`` must have ``tree_id`` and ``nodes`` columns, with ``nodes`` summing to at most
    ``max_total_nodes``. Each chunk is broadcast, so it is limited to ``nodes_per_chunk`` nodes plus
    one tree. A typical model fits in a single chunk.
    """
    if max_total_nodes <= nodes_per_chunk:
        chunks = [trees]
    else:
        trees = materialize(trees)
        node_offset = F.sum("nodes").over(Window.orderBy("tree_id")) - F.col("nodes")
        assignments_df = trees.select(
            "tree_id", F.floor(node_offset / nodes_per_chunk).alias("part")
        )
        ranges_df = (
            assignments_df.groupBy("part")
            .agg(F.min("tree_id"), F.max("tree_id"))
            .orderBy("part")
        )
        chunks = [
            trees.filter(F.col("tree_id").between(lo, hi))
            for _, lo, hi in ranges_df.collect()
        ]
    return [
        _kernel_column(trees.sparkSession, build_kernel(chunk.toArrow()))
        for chunk in chunks
    ]


def with_kernel_sum(
    features_df: DataFrame, output_col: str, kernel_cols: Sequence[Column]
) -> DataFrame:
    """Add the array column ``output_col`` as the element-wise sum of ``kernel_cols``.

    Results are materialized between kernels so that a task holds only one chunk of trees in memory.
    """
    df = features_df.withColumn(output_col, kernel_cols[0])
    for kernel_col in kernel_cols[1:]:
        df = materialize(df).withColumn(
            output_col, F.zip_with(output_col, kernel_col, lambda a, b: a + b)
        )
    return df


def _kernel_column(spark: SparkSession, kernel: Kernel) -> Column:
    broadcast_kernel = spark.sparkContext.broadcast(cloudpickle.dumps(kernel))
    num_features = len(FEATURES)

    @F.arrow_udf("array<double>")
    def apply_trees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel_fn = pickle.loads(broadcast_kernel.value)
        for batch in batches:
            result = kernel_fn(
                batch.flatten().to_numpy(zero_copy_only=False).reshape(-1, num_features)
            )
            offsets = np.arange(len(result) + 1, dtype=np.int32) * result.shape[1]
            yield pa.ListArray.from_arrays(offsets, result.ravel())

    return apply_trees(feature_vector())
