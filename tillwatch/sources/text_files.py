"""Batch and streaming text file readers that assign an ID to each line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions.times import to_utc_ntz
from tillwatch.session import broadcast_if_small, materialize
from tillwatch.sources import storage

# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_ROW_BITS = 33

_CSV_FILES = "*.csv*"
_ENVELOPE_FILES = "*.{jsonl,json,txt}*"


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the lines of CSV files at ``path`` with the ``source_lines`` schema."""
    return _read_numbered_lines(spark, path, _CSV_FILES).select(
        "line_id", "file_name", "line"
    )


def read_envelope_files(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files with the ``broker_messages`` schema.

    Message IDs follow file path and line order, and blank lines are skipped. ``partition_id`` comes
    from a ``partition=<n>`` path segment, and ``enqueued_time`` from the file's modification time.
    """
    return _to_messages(_read_numbered_lines(spark, path, _ENVELOPE_FILES))


def stream_envelope_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream files arriving under ``path`` with the same schema as :func:`read_envelope_files`."""
    return _to_messages(_stream_lines(spark, path, _ENVELOPE_FILES))


def stream_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream files arriving under ``path`` with the same schema as :func:`read_csv_lines`."""
    return _stream_lines(spark, path, _CSV_FILES).select("line_id", "file_name", "line")


def _to_messages(lines_df: DataFrame) -> DataFrame:
    partition_id = F.regexp_extract("file_path", r"/partition=(\d+)/", 1).try_cast(
        "int"
    )
    return lines_df.filter(F.col("line").rlike(r"\S")).select(
        F.col("line_id").alias("message_id"),
        F.coalesce(partition_id, F.lit(0)).alias("partition_id"),
        to_utc_ntz(F.col("modified")).alias("enqueued_time"),
        F.col("line").alias("body"),
    )


def _stream_lines(spark: SparkSession, path: str, file_glob: str) -> DataFrame:
    """Stream lines with a random, unordered ``line_id``, since streams cannot number their rows."""
    options = {"recursiveFileLookup": "true", "pathGlobFilter": file_glob}
    return storage.stream_files(spark, path, "value string", "text", **options).select(
        F.col("value").alias("line"),
        "_metadata.file_name",
        "_metadata.file_path",
        F.col("_metadata.file_modification_time").alias("modified"),
        F.xxhash64(F.uuid()).alias("line_id"),
    )


def _read_numbered_lines(spark: SparkSession, path: str, file_glob: str) -> DataFrame:
    """Read lines with a non-consecutive ``line_id`` that increases by file path, then position.

    Only the file splits are ranked, which avoids sorting or shuffling the lines. The lines are
    materialized because Spark may split the files differently when executors are added or removed.
    """
    raw_df = spark.read.text(path, recursiveFileLookup=True, pathGlobFilter=file_glob)
    lines_df = materialize(
        raw_df.select(
            F.col("value").alias("line"),
            "_metadata.file_name",
            "_metadata.file_path",
            "_metadata.file_block_start",
            F.col("_metadata.file_modification_time").alias("modified"),
            F.monotonically_increasing_id()
            .bitwiseAND(2**_ROW_BITS - 1)
            .alias("row_in_task"),
        )
    )
    split_keys = ["file_path", "file_block_start"]
    split_rank = F.row_number().over(Window.orderBy(*split_keys)).cast("bigint")
    splits_df = materialize(
        lines_df.select(*split_keys).distinct().withColumn("split_rank", split_rank)
    )
    line_id = F.shiftleft("split_rank", _ROW_BITS) + F.col("row_in_task")
    return lines_df.join(broadcast_if_small(splits_df), split_keys).withColumn(
        "line_id", line_id
    )
