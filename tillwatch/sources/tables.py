"""Read-only access to a folder of input tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.sources import storage
from tillwatch.validation import require_columns

TABLE_SCHEMAS = {
    "source_lines": schemas.SOURCE_LINES,
    "bronze_batch": schemas.BRONZE_BATCH,
    "broker_messages": schemas.BROKER_MESSAGES,
    "silver_transactions": schemas.SILVER,
    "published_scores": schemas.PUBLISHED_SCORES,
    "scoring_requests": schemas.SCORING_REQUESTS,
    "model_runs": schemas.MODEL_RUNS,
    "model_trees": schemas.MODEL_TREES,
}

_ROW_GROUP_BYTES = 128 * storage.MEGABYTE
_MIN_SPLIT_BYTES = 4 * storage.MEGABYTE


class Work(Enum):
    """A job's per-row processing cost, expressed as target input bytes per task."""

    LIGHT = _ROW_GROUP_BYTES
    MODERATE = 2 * storage.MEGABYTE
    HEAVY = storage.MEGABYTE // 2


@dataclass(frozen=True)
class Tables:
    """Typed access to the tables in ``folder``."""

    spark: SparkSession
    folder: str

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return storage.exists(self.spark, self._path(name))

    def read(self, name: str, workload: Work = Work.LIGHT) -> DataFrame:
        """Read the table with its declared schema, raising if a column is missing.

        The table is repartitioned if it has too few row groups to parallelize ``workload`` across
        the available cores. Large tables are never repartitioned.
        """
        return repartition_for_workload(self.stored(name), workload)

    def stream(self, name: str, workload: Work = Work.LIGHT) -> DataFrame:
        """Stream the table's files without copying them; file order is not guaranteed."""
        batch_df = self.stored(name)
        # A glob pattern lets the file source accept a single file as well as a directory.
        pattern = f"{self.folder.rstrip('/')}/{{{name}}}.parquet"
        stream_df = storage.stream_files(self.spark, pattern, batch_df.schema)
        return _maybe_repartition(
            stream_df, _target_partition_count(batch_df, workload)
        )

    def stored(self, name: str) -> DataFrame:
        """Read the table and cast it to its declared schema, without repartitioning."""
        schema = TABLE_SCHEMAS[name]
        df = self.spark.read.parquet(self._path(name))
        require_columns(df, schema.names, name)
        mismatched_fields = [
            f for f in schema if df.schema[f.name].dataType != f.dataType
        ]
        casts = {
            field.name: F.col(field.name).cast(field.dataType)
            for field in mismatched_fields
        }
        return df.withColumns(casts).select(*schema.names)

    def _path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"


def repartition_for_workload(df: DataFrame, workload: Work) -> DataFrame:
    """Repartition ``df`` if it has too few row groups to parallelize the workload."""
    return _maybe_repartition(df, _target_partition_count(df, workload))


def _maybe_repartition(df: DataFrame, num_partitions: int | None) -> DataFrame:
    return df.repartition(num_partitions) if num_partitions else df


def _target_partition_count(df: DataFrame, workload: Work) -> int | None:
    """Return the target partition count if it more than doubles scan parallelism, else None."""
    size_bytes = storage.size_in_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    target_partitions = min(cores, size_bytes // workload.value)
    if target_partitions <= 2 * max(size_bytes // _ROW_GROUP_BYTES, 1):
        return None
    if size_bytes <= _MIN_SPLIT_BYTES and len(df.inputFiles()) == 1:
        return target_partitions
    # A split is non-empty only if a row group starts in it; counting them reads no column data.
    non_empty_partitions = df.select(F.spark_partition_id()).distinct().count()
    return target_partitions if target_partitions > 2 * non_empty_partitions else None
