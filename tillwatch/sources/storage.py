"""File and size estimation utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MEGABYTE = 1024 * 1024

# With few output partitions, a task can keep a writer open for each and skip the pre-write sort.
UNSORTED_WRITE_OPTIONS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

_TARGET_FILE_BYTES = 64 * MEGABYTE
_BATCH_BYTES_PER_CORE = 256 * MEGABYTE


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def size_in_bytes(df: DataFrame) -> int:
    """Return the total input size of ``df`` from plan statistics, without listing files again."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def is_repartitioned(df: DataFrame) -> bool:
    """Return whether the partitioning of ``df`` comes from a shuffle rather than file layout."""
    return df._jdf.queryExecution().sparkPlan().outputPartitioning().numPartitions() > 0


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate the number of partitions, and hence output files, from the input size.

    Returns at least one partition per core unless the input is tiny.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = size_in_bytes(df)
    return max(min(size_bytes // MEGABYTE, cores), size_bytes // _TARGET_FILE_BYTES, 1)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.globStatus(hadoop_path)
    )
    # Join the paths in the JVM to avoid two Py4J calls per path.
    joined = (
        spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        if paths
        else None
    )
    return joined.split("\0") if joined else []


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file on the driver."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, raising if it already exists."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    move(spark, temp_path, path)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or directory within the same file system; ``target`` must not exist."""
    fs, source = _get_fs_and_path(spark, path)
    _, destination = _get_fs_and_path(spark, target)
    fs.mkdirs(destination.getParent())
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"cannot move {path} to {target}")


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream files arriving at ``path``, splitting any backlog into size-limited micro-batches."""
    # Raise maxFileAge, or Spark would skip files moved in with a modification time over a week old.
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes(spark), maxFileAge="36500d"
    )
    return reader.load(path, file_format, schema, **options)


def batch_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes a file stream reads per micro-batch."""
    return _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
