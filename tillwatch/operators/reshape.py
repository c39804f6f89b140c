"""Helpers that reshape a fixed set of expressions into rows or arrays for reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType


def explode_rows(rows: Sequence[Sequence[Column]]) -> Column:
    """Explode lists of expressions into one row each. All lists must use the same column names."""
    return F.inline(_struct_array(rows))


def aggregate_rows(
    table: DataFrame, rows: Sequence[Sequence[Column]], group_by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate several rows of aggregates per group in a single pass over ``table``.

    Without ``group_by``, every row is returned even if the table is empty.
    """
    return (
        table.groupBy(*group_by)
        .agg(_struct_array(rows).alias("rows"))
        .select(*group_by, F.inline("rows"))
    )


def pad_groups(table: DataFrame, **keys: Sequence[object]) -> DataFrame:
    """Append a null-filled row for each listed group so that aggregations include empty groups.

    The key lists are zipped: the n-th group takes the n-th value of each list.
    """
    key_arrays = [
        F.lit(list(values)).cast(ArrayType(table.schema[name].dataType)).alias(name)
        for name, values in keys.items()
    ]
    groups = table.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.arrays_zip(*key_arrays))
    )
    return table.unionByName(groups, allowMissingColumns=True)


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true for the row, in the given order."""
    names = [
        F.when(condition, name).otherwise("") for name, condition in conditions.items()
    ]
    return F.array_remove(F.array(*names), "")


def cross_join_single_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Combine the columns of two single-row DataFrames into one row."""
    unioned = left.unionByName(right, allowMissingColumns=True)
    return unioned.agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in unioned.columns)
    )


def _struct_array(rows: Sequence[Sequence[Column]]) -> Column:
    return F.array(*(F.struct(*row) for row in rows))
