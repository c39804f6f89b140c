"""Gold layer: published tables.

Scored transactions are published as *releases*. Each release lists its *parts*, which are folders
holding rows for a single transaction date. A release reuses unchanged days from the previous one
and is committed only after validation. A run that fails validation or crashes therefore leaves
Gold unchanged, and rolling back to an earlier release is a metadata-only operation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.functions.times import day_partition_value, utc_now
from tillwatch.session import session_options
from tillwatch.sources import versions
from tillwatch.sources.lake import Lake
from tillwatch.validation import ContractError

SCORES = "gold/scored_transactions"
POPULATION_SCORES = "gold/population_scores"
SCORING_RESPONSES = "gold/request_answers"
REJECTED_REQUESTS = "quarantine/requests"
OVERVIEW = "gold/executive_overview"
ANOMALY_SCORES = "gold/anomaly_scores"
CLASSIFIER_METRICS = "gold/classifier_metrics"
ANOMALY_METRICS = "gold/anomaly_metrics"
FEATURE_IMPORTANCE = "gold/feature_importance"

# A row's change type relative to the previous release. Stored, but not part of the Gold schema.
INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"

_STORAGE_SCHEMA = schemas.concat_schemas(
    schemas.GOLD, schemas.text("change_type", "write_id", "day")
)
_LOG_SCHEMA = (
    "version bigint, logged_at timestamp_ntz, action string, release_id string,"
    " model_run_id string, run_ids array<string>, row_count bigint, flagged_rows bigint,"
    " inserted_rows bigint, updated_rows bigint"
)

# Each task opens one file per day, so even small writes benefit from running on multiple cores.
_SMALL_PARTITION_OPTIONS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k"
}

# AQE sizes partitions by shuffle bytes, which greatly underestimate the memory that hashes need.
_HASH_SHUFFLE_OPTIONS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


@dataclass(frozen=True)
class Part:
    """Metadata for one day partition produced by a single write."""

    write_id: str
    day: str
    row_count: int
    flagged_rows: int


@dataclass(frozen=True)
class Release:
    """A Gold snapshot, last modified by ``model_run_id``, with rows scored by ``run_ids``."""

    version: int = 0
    logged_at: str | None = None
    action: str | None = None
    release_id: str | None = None
    model_run_id: str | None = None
    row_count: int = 0
    flagged_rows: int = 0
    inserted_rows: int = 0
    updated_rows: int = 0
    run_ids: Sequence[str] = ()
    parts: Sequence[Part] = ()


def current_release(lake: Lake) -> Release:
    """Return the current release, or an empty one with version 0 if none has been published."""
    return _parse_release(versions.read_latest(lake, SCORES) or asdict(Release()))


def read_log(lake: Lake) -> DataFrame:
    """Read the commit log: one row per commit, with its release, model run and resulting counts."""
    log_df = lake.read(versions.folder(SCORES), _LOG_SCHEMA, "json")
    return log_df.withColumn(
        "kept_rows", F.expr("row_count - inserted_rows - updated_rows")
    )


def read_scores(lake: Lake) -> DataFrame:
    """Read the current scored transactions; the result is empty before the first release."""
    return read_parts(lake, current_release(lake).parts).select(*schemas.GOLD_COLUMNS)


def read_release(lake: Lake, release: Release) -> DataFrame:
    """Read a release's Gold columns along with each row's ``change_type`` in that release."""
    is_from_release = F.col("write_id") == release.release_id
    change_type = (
        F.when(is_from_release, F.col("change_type"))
        .otherwise(KEPT)
        .alias("change_type")
    )
    return read_parts(lake, release.parts).select(*schemas.GOLD_COLUMNS, change_type)


def read_parts(lake: Lake, parts: Sequence[Part]) -> DataFrame:
    """Read the given parts, including the ``write_id`` and ``day`` partition columns."""
    return lake.read_folders(
        SCORES, [day_folder(p.write_id, p.day) for p in parts], _STORAGE_SCHEMA
    )


def day_folder(write_id: str, day: str) -> str:
    """Return the relative path of a day partition written by :func:`write_by_day`."""
    return f"write_id={write_id}/day={day}"


def collect_days(df: DataFrame) -> set[str]:
    """Collect the distinct ``event_time`` days; low cardinality makes this safe for the driver."""
    return {
        day
        for (day,) in df.select(day_partition_value(F.col("event_time")))
        .distinct()
        .collect()
    }


def write_by_day(lake: Lake, table: str, df: DataFrame, time_col: Column) -> str:
    """Write ``df`` to new day partitions, rebalanced by data volume, and return the write ID."""
    write_id = versions.new_write_id()
    with session_options(df.sparkSession, _SMALL_PARTITION_OPTIONS):
        dated_df = df.withColumn("day", day_partition_value(time_col)).hint(
            "rebalance", "day"
        )
        # Sort explicitly: Spark skips its own sort if the session is concurrently writing Silver.
        lake.append(
            f"{table}/write_id={write_id}",
            dated_df.sortWithinPartitions("day"),
            ["day"],
        )
    return write_id


def publish(
    lake: Lake,
    base_release: Release,
    df: DataFrame,
    model_run_id: str | None,
    action: str,
    retained_parts: Sequence[Part],
    allow_empty: bool = False,
) -> Release:
    """Publish ``df`` and the ``retained_parts`` of ``base_release`` as a new Gold release.

    ``df`` must have a ``change_type`` column, and the caller must ensure that none of its event
    IDs appear in the retained parts. Raises ``ContractError`` if ``df`` has null or duplicate
    event IDs, or if the release would empty a non-empty table and ``allow_empty`` is false.
    """
    write_id = write_by_day(lake, SCORES, df, F.col("event_time"))
    daily_counts = _validate_and_count_by_day(
        lake.read_folders(SCORES, [f"write_id={write_id}"], _STORAGE_SCHEMA)
    )
    parts = [*retained_parts, *(Part(write_id, *row[:3]) for row in daily_counts)]
    if base_release.row_count and not parts and not allow_empty:
        raise ContractError("the new release has no rows, but Gold has")

    row_count = sum(part.row_count for part in parts)
    inserted, updated = (
        sum(row[kind] for row in daily_counts) for kind in (INSERTED, UPDATED)
    )
    previous_run_ids = base_release.run_ids if row_count > inserted + updated else ()
    release = Release(
        release_id=write_id,
        model_run_id=model_run_id,
        row_count=row_count,
        flagged_rows=sum(part.flagged_rows for part in parts),
        inserted_rows=inserted,
        updated_rows=updated,
        run_ids=sorted({*previous_run_ids, model_run_id} - {None}),
        parts=parts,
    )
    return _commit(lake, base_release, release, action)


def restore(lake: Lake, release_id: str) -> None:
    """Restore an earlier release as the current Gold version."""
    entry = read_log(lake).filter(F.col("release_id") == release_id).first()
    release = entry and _parse_release(
        versions.read_version(lake, SCORES, entry.version)
    )
    write_ids = {part.write_id for part in release.parts} if release else ()
    if not release or not all(
        lake.has(f"{SCORES}/write_id={write_id}") for write_id in write_ids
    ):
        raise ContractError(f"release {release_id} was never published or is gone")
    _commit(lake, current_release(lake), release, "restore")


def roll_back_run(lake: Lake, run_id: str) -> bool:
    """Roll back to the latest release without scores from ``run_id``; return False if none."""
    if run_id not in current_release(lake).run_ids:
        return True
    candidates_df = read_log(lake).filter(~F.array_contains("run_ids", run_id))
    if entry := candidates_df.orderBy(F.desc("version")).first():
        restore(lake, entry.release_id)
    return entry is not None


def _validate_and_count_by_day(staged_df: DataFrame) -> list[Row]:
    """Compute daily counts and check for null or duplicate event IDs in the same pass.

    Only ID hashes are shuffled; the full IDs are compared only if a hash is null or repeated.
    """
    count_exprs = {
        "row_count": F.count("*"),
        "flagged_rows": F.count_if(F.col("predicted_fraud") == 1),
        **{
            kind: F.count_if(F.col("change_type") == kind)
            for kind in (INSERTED, UPDATED)
        },
    }
    # Keep all daily groups plus null or repeated hashes, which roll up into one null-day row.
    summary_df = (
        staged_df.withColumn(
            "id_hash", F.when(F.col("event_id").isNotNull(), F.xxhash64("event_id"))
        )
        .groupingSets([["day"], ["id_hash"]], "day", "id_hash")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .filter(F.col("id_hash").isNull() | (F.col("row_count") > 1))
        .groupBy("day")
        .agg(*(F.sum(name).alias(name) for name in count_exprs))
    )
    with session_options(staged_df.sparkSession, _HASH_SHUFFLE_OPTIONS):
        totals = summary_df.collect()
    if any(row.day is None for row in totals):
        id_counts_df = staged_df.groupBy("event_id").count()
        if not id_counts_df.filter(
            (F.col("count") > 1) | F.col("event_id").isNull()
        ).isEmpty():
            raise ContractError("an event_id is missing or repeated in the new scores")
    return sorted(row for row in totals if row.day is not None)


def _parse_release(manifest: dict) -> Release:
    return Release(**manifest | {"parts": [Part(**part) for part in manifest["parts"]]})


def _commit(
    lake: Lake, base_release: Release, release: Release, action: str
) -> Release:
    entry = {
        "version": base_release.version + 1,
        "logged_at": utc_now().isoformat(),
        "action": action,
    }
    release = replace(release, **entry)
    versions.commit(lake, SCORES, asdict(release))
    return release
