"""Replay a stored log as a stream, in the order in which it was recorded."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.operators.ordering import compute_range_boundaries, with_range_bucket
from tillwatch.session import new_scratch_folder
from tillwatch.sources import storage
from tillwatch.sources.tables import Tables, Work


def replay_in_order(
    tables: Tables, table_name: str, order_col: Column
) -> Iterator[DataFrame]:
    """Yield streams that replay a table by ascending ``order_col``; run each until it catches up.

    A file stream reads files by modification time. A log whose files are already in order, or that
    fits in one batch, is streamed in place. Any other is replayed from a range-partitioned copy.
    """
    log_df = tables.stored(table_name)
    num_batches = math.ceil(
        storage.size_in_bytes(log_df) / storage.batch_bytes(tables.spark)
    )
    if num_batches <= 1 or _files_are_in_order(log_df, order_col):
        yield tables.stream(table_name, Work.HEAVY)
    else:
        yield from replay_in_slices(tables.read(table_name), order_col, num_batches)


def replay_in_slices(
    log_df: DataFrame, order_col: Column, slices: int
) -> Iterator[DataFrame]:
    """Add ``log_df`` to a feed one ``order_col`` range at a time, yielding its stream after each.

    The copy takes one pass and no shuffle. The caller must let the stream catch up before
    requesting the next slice, so the stream also stops and resumes between slices.
    """
    spark = log_df.sparkSession
    scratch_dir = new_scratch_folder(spark, "replay")
    keyed_df = log_df.withColumn("position", order_col.cast("double"))
    boundaries = compute_range_boundaries(keyed_df, "position", slices)
    bucketed_df = with_range_bucket(keyed_df, "position", boundaries).drop("position")
    bucketed_df.write.partitionBy("slice").parquet(f"{scratch_dir}/waiting")
    for slice_id in range(len(boundaries) + 1):
        if storage.exists(spark, f"{scratch_dir}/waiting/slice={slice_id}"):
            storage.move(
                spark,
                f"{scratch_dir}/waiting/slice={slice_id}",
                f"{scratch_dir}/feed/{slice_id}",
            )
            reader = spark.readStream.schema(log_df.schema)
            yield reader.parquet(f"{scratch_dir}/feed", recursiveFileLookup=True)


def replay_for_recovery_drill(
    tables: Tables, table_name: str, order_col: Column
) -> Iterator[DataFrame]:
    """Run :func:`replay_in_slices` for a recovery drill, with two slices (more for a large log)."""
    log_df = tables.read(table_name, Work.HEAVY)
    num_batches = math.ceil(
        storage.size_in_bytes(log_df) / storage.batch_bytes(tables.spark)
    )
    return replay_in_slices(log_df, order_col, max(num_batches, 2))


def _files_are_in_order(log_df: DataFrame, order_col: Column) -> bool:
    """Check that modification times are unique and no file starts before an older file ends."""
    modified_time = F.col("_metadata.file_modification_time").alias("time")
    file_ranges = log_df.groupBy("_metadata.file_path", modified_time).agg(
        F.min(order_col).alias("first"), F.max(order_col).alias("last")
    )
    window = Window.orderBy("time")
    has_conflict = (F.lag("time").over(window) == F.col("time")) | (
        F.lag("last").over(window) > F.col("first")
    )
    return file_ranges.select(has_conflict.alias("clashes")).filter("clashes").isEmpty()
