"""Data lake access: all jobs store their tables under a single root directory."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.session import local_table, new_scratch_folder, session_options
from tillwatch.sources import storage

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True)
class Lake:
    """Reads and writes tables by name relative to ``root``, such as ``silver/transactions``."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Lake:
        """Create an empty lake in the shared scratch directory."""
        return cls(spark, new_scratch_folder(spark, label))

    def path(self, table: str) -> str:
        """Return the table's storage path."""
        return f"{self.root.rstrip('/')}/{table}"

    def has(self, table: str) -> bool:
        """Return whether the table's path exists."""
        return storage.exists(self.spark, self.path(table))

    def read(
        self,
        table: str,
        schema: StructType | str,
        file_format: str = "parquet",
        **options: str,
    ) -> DataFrame:
        """Read the table with the given schema, or return an empty DataFrame if it is missing."""
        if not self.has(table):
            return local_table(self.spark, [], schema)
        return self.spark.read.load(self.path(table), file_format, schema, **options)

    def read_folders(
        self, table: str, folders: Collection[str], schema: StructType | str
    ) -> DataFrame:
        """Read only the given partition folders of the table."""
        if not folders:
            return local_table(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path(table))
        # Cap listing parallelism; by default Spark launches one task per folder.
        listing_conf = {
            _LISTING_PARALLELISM_KEY: str(self.spark.sparkContext.defaultParallelism)
        }
        with session_options(self.spark, listing_conf):
            return reader.parquet(
                *(self.path(f"{table}/{folder}") for folder in folders)
            )

    def replace(
        self,
        table: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> None:
        """Overwrite the entire table with ``df``."""
        writer = df.write.option("partitionOverwriteMode", "static").partitionBy(
            *partition_by
        )
        writer.save(self.path(table), file_format, "overwrite", **options)

    def store(
        self,
        table: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> DataFrame:
        """Overwrite the table with :meth:`replace` and read it back to avoid recomputation."""
        self.replace(table, df, file_format, partition_by, **options)
        return self.read(table, df.schema, file_format, **options).select(*df.columns)

    def append(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append ``df`` to the table as new files."""
        df.write.partitionBy(*partition_by).parquet(self.path(table), mode="append")

    def replace_partitions(self, table: str, df: DataFrame, partition_col: str) -> None:
        """Dynamically overwrite the partitions in ``df``, committing once all are written."""
        writer = df.write.option("partitionOverwriteMode", "dynamic").partitionBy(
            partition_col
        )
        writer.parquet(self.path(table), mode="overwrite")

    def replace_days(self, table: str, summary_df: DataFrame, date_col: str) -> None:
        """Overwrite the date partitions present in ``summary_df``, writing one file for each."""
        self.replace_partitions(
            table, _repartition_by_day(summary_df, date_col), date_col
        )

    def upsert_days(
        self, table: str, updates_df: DataFrame, date_col: str, key_cols: Sequence[str]
    ) -> None:
        """Upsert rows by ``date_col`` and ``key_cols``, reading only affected date partitions."""
        existing_df = self.read(table, updates_df.schema).filter(
            build_date_filter(updates_df, date_col)
        )
        join_condition = [
            existing_df[name].eqNullSafe(updates_df[name])
            for name in (date_col, *key_cols)
        ]
        unchanged_df = existing_df.join(updates_df, join_condition, "left_anti")
        self.replace_days(table, updates_df.unionByName(unchanged_df), date_col)


def partition_path(table: str, **values: object) -> str:
    """Build the relative path of a partition, such as ``audit/run_date=2021-01-10``."""
    for column, value in values.items():
        require_valid_partition_value(column, value)
    return "/".join([table, *(f"{column}={value}" for column, value in values.items())])


def require_valid_partition_value(column: str, value: object) -> None:
    """Raise ``ValueError`` unless the value is safe to use in a partition path."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", str(value)):
        raise ValueError(
            f"{column} may hold only letters, digits, '_', '.' and '-': {value!r}"
        )


def build_date_filter(df: DataFrame, date_col: str) -> Column:
    """Build a predicate matching the ``date_col`` values present in ``df``, including null.

    The distinct dates are collected to enable partition pruning; low cardinality makes this safe.
    """
    epoch_days = {
        row[0] for row in df.select(F.unix_date(date_col)).distinct().collect()
    }
    matches_date = F.unix_date(date_col).isin(sorted(epoch_days - {None}))
    return F.when(F.col(date_col).isNull(), None in epoch_days).otherwise(matches_date)


def _repartition_by_day(summary_df: DataFrame, date_col: str) -> DataFrame:
    return summary_df.repartition(
        summary_df.sparkSession.sparkContext.defaultParallelism, date_col
    )
