"""Atomic, versioned table commits on any file system.

Each change is staged in its own folder and committed by creating a numbered JSON manifest that
lists the table's folders. Readers use the highest-numbered manifest, so they never see partial
writes, and a failed job leaves only an unreferenced folder.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillwatch.functions.times import utc_now
from tillwatch.sources import storage
from tillwatch.sources.lake import Lake
from tillwatch.validation import ContractError


def new_write_id() -> str:
    """Generate a unique ID for a write's data folder."""
    return f"{utc_now():%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:12]}"


def folder(table: str) -> str:
    """Return the folder that holds the table's version manifests."""
    return f"{table}/versions"


def read_latest(lake: Lake, table: str) -> dict | None:
    """Read the table's latest manifest, or return None if nothing has been committed."""
    paths = storage.glob_paths(lake.spark, lake.path(f"{folder(table)}/*.json"))
    return json.loads(storage.read_text(lake.spark, max(paths))) if paths else None


def read_version(lake: Lake, table: str, version: int) -> dict:
    """Read the manifest for the given version."""
    return json.loads(storage.read_text(lake.spark, _path(lake, table, version)))


def commit(lake: Lake, table: str, description: dict) -> None:
    """Commit a manifest whose ``version`` is the base version plus one, raising on conflict."""
    path = _path(lake, table, description["version"])
    if storage.exists(lake.spark, path):
        raise ContractError(
            f"another job changed {table} meanwhile; run this one again"
        )
    storage.create_text(lake.spark, path, json.dumps(description))


def commit_overwrite(lake: Lake, table: str, **description: object) -> None:
    """Commit a version that fully replaces the previous one."""
    previous = read_latest(lake, table) or {"version": 0}
    commit(lake, table, {"version": previous["version"] + 1, **description})


def replace_table(lake: Lake, table: str, df: DataFrame, **metadata: object) -> None:
    """Replace a single-folder table with ``df``, recording ``metadata`` in the manifest."""
    staged_folder = f"write_id={new_write_id()}"
    lake.append(f"{table}/{staged_folder}", df)
    commit_overwrite(lake, table, folders=[staged_folder], **metadata)


def read_table(lake: Lake, table: str, schema: StructType | str) -> DataFrame:
    """Read the latest version written by :func:`replace_table`; empty if there is none."""
    manifest = read_latest(lake, table) or {"folders": []}
    return lake.read_folders(table, manifest["folders"], schema).drop("write_id")


def _path(lake: Lake, table: str, version: int) -> str:
    return lake.path(f"{folder(table)}/{version:012d}.json")
