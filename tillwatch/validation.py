"""Schema and row-level checks that fail a job before it publishes invalid data."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROW_FAILURE_PREFIX = "Row check failed: "


class ContractError(ValueError):
    """Raised when a table or saved model does not have the schema or values a job expects."""


def require_columns(df: DataFrame, required: Iterable[str], dataset_name: str) -> None:
    """Raise :class:`ContractError` listing any missing or duplicate columns in ``df``."""
    column_counts = Counter(df.columns)
    missing = [name for name in required if name not in column_counts]
    if missing:
        raise ContractError(
            f"{dataset_name} lacks required columns: {', '.join(missing)}"
        )
    duplicates = [name for name, count in column_counts.items() if count > 1]
    if duplicates:
        raise ContractError(f"{dataset_name} repeats columns: {', '.join(duplicates)}")


def with_row_check(value: Column, condition: Column, message: str) -> Column:
    """Return ``value``, failing the job if evaluated on a row where ``condition`` is not true.

    The check is part of the query plan, so it needs no extra pass over the data.
    """
    return F.when(condition, value).otherwise(
        F.raise_error(F.lit(f"{_ROW_FAILURE_PREFIX}{message}."))
    )


@contextmanager
def row_checks() -> Iterator[None]:
    """Re-raise a :func:`with_row_check` failure inside the block as a :class:`ContractError`."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        match = re.search(
            rf"\[USER_RAISED_EXCEPTION\] {_ROW_FAILURE_PREFIX}([^.]*)\.", str(error)
        )
        if match is None:
            raise
        raise ContractError(match.group(1)) from error
