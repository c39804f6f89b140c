"""Helpers for running DuckDB SQL over a directory of Parquet tables and comparing results."""

from __future__ import annotations

import math

import duckdb
import pyarrow as pa

from tillwatch.sources.tables import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatches = {
            n: (row[n], expected_row[n])
            for n in row
            if not _values_match(row[n], expected_row[n])
        }
        assert not mismatches, f"{mismatches} in {row}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (name, f"{dtype.value_type}[]" if pa.types.is_list(dtype) else str(dtype))
        for name, dtype in zip(table.schema.names, table.schema.types)
    ]


def _sorted_rows(table: pa.Table) -> list[dict]:
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]

    def sort_key(row: dict) -> tuple:
        exact_values = [
            repr(value) for name, value in row.items() if name not in float_columns
        ]
        return exact_values, [
            -math.inf if row[name] is None else row[name] for name in float_columns
        ]

    return sorted(table.to_pylist(), key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
