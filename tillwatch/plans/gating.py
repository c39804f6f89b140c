"""Jobs that validate Bronze records and load them into Silver."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.functions.times import timestamp_ntz_literal
from tillwatch.operators import gate, membership, quality
from tillwatch.session import materialize
from tillwatch.sources import silver, storage
from tillwatch.sources.lake import Lake, require_valid_partition_value
from tillwatch.validation import ContractError


def rebuild_silver(
    lake: Lake, batch: DataFrame | None, messages: DataFrame, run_time: datetime
) -> DataFrame:
    """Rebuild the Silver base load from all of Bronze and return the run's quality metrics.

    Records from other loads are retained, except accepted ones whose ids the rebuild also accepts.
    With ``batch=None`` only events are validated and the batch path is unchanged. The audit row is
    written last, so its presence means that the run finished.
    """
    snapshot = silver.current_snapshot(lake)
    if batch is None:
        records = gate.event_records(messages)
        retained = silver.filter_folders(
            snapshot.folders, "ingest_path", [schemas.BATCH]
        )
    else:
        records, retained = gate.all_records(batch, messages, run_time), []
    rebuilt = _validate_and_write(lake, records, retained, silver.BASE_LOAD, run_time)
    metrics = materialize(
        quality.quality_metrics_for_run(silver.read_records(lake, rebuilt), run_time)
    )
    if snapshot.deliveries or snapshot.feeds:
        retained += _copy_retained_records(
            lake, [f for f in snapshot.folders if f not in retained], rebuilt
        )
    silver.commit(lake, snapshot, folders=retained + rebuilt)
    audit_run(lake, metrics, run_time)
    return metrics


def audit_validation(
    lake: Lake, batch: DataFrame, messages: DataFrame, run_time: datetime
) -> DataFrame:
    """Dry-run a rebuild: audit and return its quality metrics without writing any records."""
    validated = quality.get_quarantine_reasons(
        gate.all_records(batch, messages, run_time)
    )
    metrics = materialize(quality.quality_metrics_for_run(validated, run_time))
    audit_run(lake, metrics, run_time)
    return metrics


def audit_run(lake: Lake, metrics: DataFrame, run_time: datetime) -> None:
    """Write the totals row of a run's quality metrics to the audit table."""
    totals = metrics.filter(F.col("ingest_path") == quality.ALL_PATHS).drop(
        "ingest_path"
    )
    silver.write_run_audit(lake, totals, run_time)


def merge_delivery(
    lake: Lake, messages: DataFrame, load_id: str, run_time: datetime
) -> None:
    """Insert events whose ids are not yet in Silver; existing rows are never updated.

    The merge is idempotent. Reusing a ``load_id`` for different content raises ``ContractError``.
    """
    snapshot, (fingerprint,) = (
        silver.current_snapshot(lake),
        messages.select(_fingerprint(messages)).first(),
    )
    new_loads = _filter_new_loads(snapshot, {load_id: fingerprint})
    if not new_loads:
        return
    new_folders = _validate_and_write(
        lake, gate.event_records(messages), snapshot.folders, load_id, run_time
    )
    audit_load(lake, silver.read_records(lake, new_folders), load_id, run_time)
    silver.commit(
        lake,
        snapshot,
        folders=snapshot.folders + new_folders,
        deliveries=snapshot.deliveries | new_loads,
    )


def import_transactions(
    lake: Lake, transactions: DataFrame, load_id: Column | str = "import"
) -> None:
    """Import externally validated transactions, as one load per value of ``load_id``.

    Loads are deduplicated as in :func:`merge_delivery`, and ids already in Silver are skipped.
    """
    snapshot = silver.current_snapshot(lake)
    df = transactions.withColumn("load_id", F.lit(load_id))
    if isinstance(load_id, str) and not snapshot.version:
        _import_first_load(lake, snapshot, df, load_id)
        return
    new_loads = _filter_new_loads(
        snapshot, dict(df.groupBy("load_id").agg(_fingerprint(df)).collect())
    )
    if not new_loads:
        return
    df = df.filter(F.col("load_id").isin(*new_loads)) if snapshot.deliveries else df
    if (existing := read_accepted_records(lake, snapshot.folders)) is not None:
        df = membership.find_new_rows(df, existing)
    if len(new_loads) > 1:
        parallelism = lake.spark.sparkContext.defaultParallelism
        num_partitions = max(
            storage.estimate_partition_count(transactions), parallelism
        )
        df = df.repartitionByRange(num_partitions, "load_id", "event_id")
    new_folders = silver.write_records(
        lake, silver.to_accepted_records(df), by_load=True
    )
    silver.commit(
        lake,
        snapshot,
        folders=snapshot.folders + new_folders,
        deliveries=snapshot.deliveries | new_loads,
    )


def audit_load(
    lake: Lake, validated: DataFrame, load_id: str, run_time: datetime
) -> None:
    """Write the quality metrics for one load of validated events to the load audit table."""
    metrics = quality.quality_metrics(validated).withColumn(
        "run_time", timestamp_ntz_literal(run_time)
    )
    silver.write_load_audit(lake, metrics, load_id)


def read_accepted_records(lake: Lake, folders: list[str]) -> DataFrame | None:
    """Read the accepted records in ``folders``, or return ``None`` if there are none."""
    accepted_folders = silver.filter_folders(folders, "verdict", [silver.ACCEPTED])
    return silver.read_records(lake, accepted_folders) if accepted_folders else None


def _validate_and_write(
    lake: Lake,
    records: DataFrame,
    existing_folders: list[str],
    load_id: str,
    run_time: datetime,
) -> list[str]:
    classified = gate.classify_records(
        gate.validate_records(records), read_accepted_records(lake, existing_folders)
    )
    output = silver.as_stored(classified, load_id, run_time)
    return silver.write_records(
        lake, output.coalesce(storage.estimate_partition_count(records))
    )


def _import_first_load(
    lake: Lake, snapshot: silver.Snapshot, df: DataFrame, load_id: str
) -> None:
    """Write and fingerprint the first load in a single pass, since it cannot be a duplicate."""
    _require_load_id(load_id)
    observation = Observation()
    observed = df.observe(observation, _fingerprint(df).alias("fingerprint"))
    if new_folders := silver.write_records(
        lake, silver.to_accepted_records(observed), by_load=True
    ):
        new_loads = _filter_new_loads(
            snapshot, {load_id: observation.get["fingerprint"]}
        )
        silver.commit(lake, snapshot, folders=new_folders, deliveries=new_loads)


def _copy_retained_records(
    lake: Lake, replaced_folders: list[str], rebuilt_folders: list[str]
) -> list[str]:
    """Copy records from incremental loads, dropping accepted ones that the rebuild supersedes."""
    incremental = silver.read_records(lake, replaced_folders).filter(
        F.col("load_id") != silver.BASE_LOAD
    )
    accepted, rejected = (
        incremental.filter(F.col("verdict") == verdict) for verdict in silver.VERDICTS
    )
    if (existing := read_accepted_records(lake, rebuilt_folders)) is not None:
        accepted = membership.find_new_rows(accepted, existing)
    return silver.write_records(lake, rejected.unionByName(accepted))


def _fingerprint(df: DataFrame) -> Column:
    """Build an aggregate checksum of a delivery, independent of row order and arrival time."""
    row_hash = F.xxhash64(*sorted(set(df.columns) - {"enqueued_time", "message_id"}))
    return F.concat_ws(":", F.count("*"), F.sum(row_hash.cast("decimal(20)")))


def _filter_new_loads(
    snapshot: silver.Snapshot, fingerprints: dict[str, str]
) -> dict[str, str]:
    for load_id, fingerprint in fingerprints.items():
        _require_load_id(load_id)
        if snapshot.deliveries.get(load_id, fingerprint) != fingerprint:
            raise ContractError(f"another delivery was loaded as {load_id} already")
    return {
        load: value
        for load, value in fingerprints.items()
        if load not in snapshot.deliveries
    }


def _require_load_id(load_id: str) -> None:
    require_valid_partition_value("load_id", load_id)
    if load_id == silver.BASE_LOAD:
        raise ValueError(f"the load id {silver.BASE_LOAD!r} is kept for rebuilds")
