"""Silver layer, including the quarantine and audit tables.

Records arrive in *loads*: a rebuild from Bronze, a merged delivery or a micro-batch. Each load
writes its accepted and quarantined records in a single pass, partitioned by verdict and ingest
path, and one commit makes both visible. Committed data is never overwritten.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.functions.times import timestamp_ntz_literal
from tillwatch.session import session_options
from tillwatch.sources import storage, versions
from tillwatch.sources.lake import Lake, partition_path

RECORDS = "silver/records"
RUN_AUDIT = "audit/dq_metrics"
LOAD_AUDIT = "audit/load_metrics"

BASE_LOAD = "base"
ACCEPTED, QUARANTINED = VERDICTS = ("accepted", "quarantined")

METRICS_SCHEMA = (
    "rows_received bigint, rows_valid bigint, rows_quarantined bigint, duplicate_rows bigint,"
    " duplicate_rate double, dq_pass_rate double"
)

# Silver's columns are a subset of the quarantine columns; the rest are null for accepted records.
_STORAGE_SCHEMA = schemas.concat_schemas(
    schemas.QUARANTINE, schemas.build_schema("enqueued_time", "load_id", "verdict")
)


@dataclass(frozen=True)
class Snapshot:
    """A version of the Silver and quarantine tables, with the loads it includes.

    ``deliveries`` maps each merged delivery to its fingerprint, and ``feeds`` maps each feed to
    its last batch ID.
    """

    version: int = 0
    folders: list[str] = field(default_factory=list)
    deliveries: dict[str, str] = field(default_factory=dict)
    feeds: dict[str, int] = field(default_factory=dict)


def current_snapshot(lake: Lake) -> Snapshot:
    """Return the current snapshot, or an empty one with version 0 if nothing has been loaded."""
    return Snapshot(**versions.read_latest(lake, RECORDS) or {})


def commit(lake: Lake, before: Snapshot, **changes: object) -> None:
    """Commit ``changes`` on top of ``before``, raising if another job has committed since."""
    versions.commit(
        lake, RECORDS, asdict(replace(before, version=before.version + 1, **changes))
    )


def filter_folders(
    folders: Iterable[str], partition_col: str, values: Sequence[str]
) -> list[str]:
    """Return the folders whose ``partition_col`` (verdict or ingest path) is in ``values``."""
    path_segments = {f"{partition_col}={value}" for value in values}
    return [
        folder for folder in folders if path_segments.intersection(folder.split("/"))
    ]


def read_records(lake: Lake, folders: Sequence[str]) -> DataFrame:
    """Read records from the given folders with the storage schema."""
    return lake.read_folders(RECORDS, folders, _STORAGE_SCHEMA).select(
        *_STORAGE_SCHEMA.names
    )


def read_transactions(lake: Lake) -> DataFrame:
    """Read the accepted transactions."""
    return read_with_lineage(lake).select(*schemas.SILVER.names)


def read_with_lineage(lake: Lake) -> DataFrame:
    """Read the accepted transactions with the ``load_id`` and ``record_id`` lineage columns."""
    folders = filter_folders(current_snapshot(lake).folders, "verdict", [ACCEPTED])
    accepted_df = read_records(lake, folders).withColumn(
        "is_fraud", F.col("is_fraud").cast("int")
    )
    return accepted_df.select(*schemas.SILVER.names, "record_id", "load_id")


def read_quarantine(lake: Lake) -> DataFrame:
    """Read the quarantined records, each with the ``load_id`` that rejected it."""
    folders = filter_folders(current_snapshot(lake).folders, "verdict", [QUARANTINED])
    return read_records(lake, folders).drop("verdict")


def read_run_audit(lake: Lake) -> DataFrame:
    """Read data quality metrics for full quality gate runs, one row per run date."""
    return lake.read(
        RUN_AUDIT, f"run_time timestamp_ntz, {METRICS_SCHEMA}, run_date date"
    )


def read_load_audit(lake: Lake) -> DataFrame:
    """Read data quality metrics, one row per merged delivery or micro-batch."""
    return lake.read(
        LOAD_AUDIT, f"run_time timestamp_ntz, {METRICS_SCHEMA}, load_id string"
    )


def as_stored(gated: DataFrame, load_id: str, run_time: datetime) -> DataFrame:
    """Convert a load's quality gate output to the storage schema used by :func:`read_records`."""
    is_quarantined = F.col("quarantine_reason").isNotNull()
    derived_cols = {
        "quarantine_time": F.when(is_quarantined, timestamp_ntz_literal(run_time)),
        "trans_date_trans_time": F.when(is_quarantined, F.col("trans_date_trans_time")),
        "load_id": F.lit(load_id),
        "verdict": F.when(is_quarantined, QUARANTINED).otherwise(ACCEPTED),
    }
    return gated.withColumns(derived_cols).select(*_STORAGE_SCHEMA.names)


def to_accepted_records(transactions_df: DataFrame) -> DataFrame:
    """Convert Silver rows with a ``load_id`` to the storage schema used by :func:`read_records`."""
    accepted_df = transactions_df.withColumn("verdict", F.lit(ACCEPTED))
    cols = (
        F.col(name) if name in accepted_df.columns else F.lit(None)
        for name in _STORAGE_SCHEMA.names
    )
    return accepted_df.select(
        *(c.cast(f.dataType).alias(f.name) for c, f in zip(cols, _STORAGE_SCHEMA))
    )


def write_records(
    lake: Lake, df: DataFrame, rows_per_file: int = 0, by_load: bool = False
) -> list[str]:
    """Stage records in new folders, invisible until committed, and return their relative paths."""
    write_id = versions.new_write_id()
    partition_cols = ["verdict", "ingest_path"]
    target = f"{RECORDS}/write_id={write_id}"
    pattern = lake.path(f"{target}*/verdict=*/ingest_path=*")
    if by_load:
        df = df.withColumn("write_id", F.concat(F.lit(f"{write_id}-"), "load_id"))
        target = RECORDS
        partition_cols = ["write_id", *partition_cols]
    writer = df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        *partition_cols
    )
    with session_options(df.sparkSession, storage.UNSORTED_WRITE_OPTIONS):
        writer.parquet(lake.path(target), mode="append")
    return [
        "/".join(path.split("/")[-3:])
        for path in storage.glob_paths(lake.spark, pattern)
    ]


def write_run_audit(lake: Lake, metrics_df: DataFrame, run_time: datetime) -> None:
    """Write a run's metrics, overwriting only the partition for its run date."""
    lake.replace(partition_path(RUN_AUDIT, run_date=run_time.date()), metrics_df)


def write_load_audit(lake: Lake, metrics_df: DataFrame, load_id: str) -> None:
    """Write a load's metrics, overwriting those from any previous attempt."""
    lake.replace(partition_path(LOAD_AUDIT, load_id=load_id), metrics_df)
