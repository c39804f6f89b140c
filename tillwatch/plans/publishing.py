"""Jobs that score transactions and publish the results to Gold."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.times import day_partition_value
from tillwatch.operators import membership, reports, requests, scoring
from tillwatch.operators.models import SavedModel
from tillwatch.schemas import GOLD_COLUMNS
from tillwatch.session import cached, materialize, run_concurrently
from tillwatch.sources import gold, versions
from tillwatch.sources.lake import Lake
from tillwatch.validation import ContractError, row_checks

POPULATION_COLUMNS = (
    "event_id",
    "ingest_path",
    "event_time",
    "fraud_probability",
    "predicted_fraud",
    "risk_band",
    "model_version",
    "model_run_id",
)


@row_checks()
def replace_scores(
    lake: Lake, transactions: DataFrame, model: SavedModel, allow_empty: bool = False
) -> DataFrame:
    """Overwrite Gold with the model's scores for ``transactions`` and return the new table.

    An empty result overwrites existing scores only if ``allow_empty`` is set.
    """
    scores = _as_inserted(scoring.gold_rows(transactions, model))
    before = gold.current_release(lake)
    release = gold.publish(
        lake, before, scores, model.run_id, "replace", [], allow_empty
    )
    return gold.read_release(lake, release).select(*GOLD_COLUMNS)


@row_checks()
def rehearse_scoring(transactions: DataFrame, model: SavedModel) -> DataFrame:
    """Dry-run the checks of :func:`replace_scores` and return risk band and class counts."""
    scores = scoring.enforce_gold_contract(scoring.gold_rows(transactions, model))
    return materialize(scoring.decision_counts(scores))


@row_checks()
def import_scores(lake: Lake, stored: DataFrame) -> gold.Release:
    """Overwrite Gold with scores produced by an external system."""
    return gold.publish(
        lake, gold.current_release(lake), _as_inserted(stored), None, "import", []
    )


@row_checks()
def upsert_scores(lake: Lake, transactions: DataFrame, model: SavedModel) -> DataFrame:
    """Upsert the model's scores for ``transactions`` into Gold by event id.

    Only day partitions with inserts or updates are rewritten; the others are scanned for ids only.
    Returns the new Gold table with each row's ``change_type``.
    """
    before = gold.current_release(lake)
    existing = gold.read_release(lake, before)
    matched = membership.prefilter_for_join(existing, transactions).join(
        transactions, "event_id", "left_semi"
    )
    affected_days = gold.collect_days(
        matched.select("event_time").union(transactions.select("event_time"))
    )
    affected_scores = gold.read_parts(
        lake, [part for part in before.parts if part.day in affected_days]
    )

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        value_columns = [column for column in GOLD_COLUMNS if column != "event_id"]
        return scoring.enforce_gold_contract(df).select(
            "event_id", F.struct(*value_columns).alias(alias)
        )

    change_type = (
        F.when(F.col("old").isNull(), gold.INSERTED)
        .when(F.col("new").isNull(), gold.KEPT)
        .otherwise(gold.UPDATED)
    )
    merged = (
        pack_values(affected_scores.select(*GOLD_COLUMNS), "old")
        .join(
            pack_values(scoring.gold_rows(transactions, model), "new"),
            "event_id",
            "full_outer",
        )
        .select(
            "event_id",
            F.coalesce("new", "old").alias("winner"),
            change_type.alias("change_type"),
        )
        .select("event_id", "winner.*", "change_type")
        .select(*GOLD_COLUMNS, "change_type")
    )
    unchanged_parts = [part for part in before.parts if part.day not in affected_days]
    release = gold.publish(
        lake, before, merged, model.run_id, "upsert", unchanged_parts
    )
    return gold.read_release(lake, release)


@row_checks()
def append_scores(
    lake: Lake, before: gold.Release, unscored: DataFrame, model: SavedModel
) -> None:
    """Publish a release that appends scores for ``unscored`` to ``before``, with no rewrites."""
    if not unscored.isEmpty():
        scores = _as_inserted(scoring.gold_rows(unscored, model))
        gold.publish(lake, before, scores, model.run_id, "append", before.parts)


def score_new_transactions(
    lake: Lake, transactions: DataFrame, model: SavedModel
) -> DataFrame:
    """Append scores for transactions missing from Gold and incrementally refresh the overview.

    Returns the overview table, with ``refreshed`` set for the days that received new scores.
    """
    before = gold.current_release(lake)
    if not before.version:
        raise ContractError("Gold has no release to add scores to")
    unscored = membership.find_missing_rows(
        transactions, gold.read_release(lake, before)
    )
    append_scores(lake, before, materialize(unscored), model)
    affected_days = [
        part.day for part in set(gold.current_release(lake).parts) - set(before.parts)
    ]
    is_refreshed = day_partition_value(F.col("transaction_date")).isin(affected_days)
    return refresh_overview(lake).withColumn("refreshed", is_refreshed)


def refresh_overview(lake: Lake) -> DataFrame:
    """Rebuild the overview's day partitions whose scores have changed and return the full table."""
    release = gold.current_release(lake)
    source_write_ids = defaultdict(list)
    for part in release.parts:
        source_write_ids[part.day].append(part.write_id)
    stored_days = (versions.read_latest(lake, gold.OVERVIEW) or {"days": {}})["days"]
    days = {
        day: entry
        for day, entry in stored_days.items()
        if entry["made_of"] == source_write_ids.get(day)
    }
    stale_parts = [part for part in release.parts if part.day not in days]
    overview = reports.overview(gold.read_parts(lake, stale_parts))
    if stale_parts:
        write_id = gold.write_by_day(
            lake, gold.OVERVIEW, overview, F.col("transaction_date")
        )
        days |= {
            part.day: {"write_id": write_id, "made_of": source_write_ids[part.day]}
            for part in stale_parts
        }
    if days != stored_days:
        versions.commit_overwrite(lake, gold.OVERVIEW, days=days)
    folders = [gold.day_folder(entry["write_id"], day) for day, entry in days.items()]
    return lake.read_folders(gold.OVERVIEW, folders, overview.schema).select(
        *overview.columns
    )


@row_checks()
def backfill_scores(
    lake: Lake, transactions: DataFrame, model: SavedModel
) -> DataFrame:
    """Write and return a narrow score table for all transactions, partitioned by model run id.

    A rerun overwrites that run's partition only after all new scores pass validation.
    """
    scores = scoring.score(transactions, model).select(*POPULATION_COLUMNS)
    lake.replace_partitions(gold.POPULATION_SCORES, scores, "model_run_id")
    stored = lake.read(gold.POPULATION_SCORES, scores.schema)
    return stored.filter(F.col("model_run_id") == model.run_id)


@row_checks()
def answer_requests(lake: Lake, log: DataFrame, model: SavedModel) -> DataFrame:
    """Write responses for valid requests and errors for rejected ones; return the responses."""
    with cached(
        requests.with_response(requests.validate_request_log(log), model)
    ) as results:
        responses = results.filter(requests.is_accepted()).select(
            "request_id", "answer.*"
        )
        rejected = results.filter(~requests.is_accepted()).select(
            "request_id", "errors"
        )
        stored_responses, _ = run_concurrently(
            lake.spark,
            lambda: lake.store(gold.SCORING_RESPONSES, responses),
            lambda: lake.replace(gold.REJECTED_REQUESTS, rejected),
        )
    return stored_responses


def _as_inserted(scores: DataFrame) -> DataFrame:
    return scoring.enforce_gold_contract(scores).withColumn(
        "change_type", F.lit(gold.INSERTED)
    )
