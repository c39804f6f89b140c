"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillwatch.cli.arguments import build_parser
from tillwatch.cli.workspace import Workspace
from tillwatch.session import build_session
from tillwatch.sources.lake import Lake
from tillwatch.sources.tables import Tables
from tillwatch.validation import ContractError, row_checks


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return its exit code: 1 if a validation check failed, otherwise 0."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    lake_dir = options.pop("lake")
    tables_dir = options.pop("tables")
    spark = spark or build_session()
    try:
        with row_checks():
            command(
                Workspace(
                    Lake(spark, lake_dir), tables_dir and Tables(spark, tables_dir)
                ),
                **options,
            )
    except ContractError as error:
        print(f"tillwatch: {error}", file=sys.stderr)
        return 1
    return 0
