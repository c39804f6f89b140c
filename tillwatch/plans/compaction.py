"""Compaction job that merges the small files from many loads into fewer large ones."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.session import broadcast_if_small, materialize
from tillwatch.sources import silver
from tillwatch.sources.lake import Lake

ROWS_PER_FILE = 2_000_000


def compact_silver(lake: Lake, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Compact each Silver and quarantine ingest path to at most twice its minimum file count.

    No resulting file exceeds ``rows_per_file``. Folders whose files are within that limit and at
    least half full on average are skipped, so cost scales with the data loaded since the last run.
    Readers see the old files until all new ones are written. The load history is preserved, so no
    load is ingested twice.
    """
    if rows_per_file < 1:
        raise ValueError("a file must hold at least one row")
    snapshot = silver.current_snapshot(lake)
    candidates = _find_folders_to_compact(
        silver.read_records(lake, snapshot.folders), rows_per_file
    )
    sizes = candidates.groupBy("verdict", "ingest_path").agg(
        F.collect_list("folder").alias("folders"),
        *(F.sum(n).alias(n) for n in ("rows", "files")),
    )
    groups = sizes.filter(
        (F.col("files") > 1) | (F.col("rows") > rows_per_file)
    ).collect()
    if not groups:
        return

    # Hash partitioning is only roughly even, so target a file size slightly below the limit.
    file_counts = [
        math.ceil(group.rows / math.ceil(0.9 * rows_per_file)) for group in groups
    ]
    partition_id = F.coalesce(
        *(
            F.when(
                (F.col("verdict") == group.verdict)
                & (F.col("ingest_path") == group.ingest_path),
                end - 1 - F.pmod(F.hash("event_id", "record_id"), count),
            )
            for group, count, end in zip(groups, file_counts, accumulate(file_counts))
        )
    )
    old_folders = {folder for group in groups for folder in group.folders}
    repartitioned = silver.read_records(lake, sorted(old_folders)).repartitionById(
        sum(file_counts), partition_id
    )
    new_folders = silver.write_records(lake, repartitioned, rows_per_file)
    silver.commit(
        lake,
        snapshot,
        folders=[f for f in snapshot.folders if f not in old_folders] + new_folders,
    )


def with_file_numbers(transactions: DataFrame) -> DataFrame:
    """Add ``file_no``, the 1-based index of each stored Silver row's file in its ingest path."""
    with_file = transactions.withColumn("file", F.input_file_name())
    file_no = F.row_number().over(Window.partitionBy("ingest_path").orderBy("file"))
    files = (
        with_file.select("ingest_path", "file")
        .distinct()
        .select("file", file_no.alias("file_no"))
    )
    return with_file.join(broadcast_if_small(materialize(files)), "file").drop("file")


def _find_folders_to_compact(records: DataFrame, rows_per_file: int) -> DataFrame:
    files = records.select("verdict", "ingest_path", F.input_file_name().alias("file"))
    folder = F.regexp_extract("file", r"(write_id=[^/]+/[^/]+/[^/]+)/[^/]+$", 1).alias(
        "folder"
    )
    folders = (
        files.groupBy(*files.columns).count().groupBy("verdict", "ingest_path", folder)
    )
    folder_stats = folders.agg(
        F.count("*").alias("files"),
        F.sum("count").alias("rows"),
        F.max("count").alias("most"),
    )
    has_small_files = 2 * F.col("rows") < F.col("files") * rows_per_file
    return folder_stats.filter(has_small_files | (F.col("most") > rows_per_file))
