"""Job that verifies that request scoring reproduces the scores stored in Gold."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import risk
from tillwatch.operators import membership, reconciliation, sampling
from tillwatch.operators.models import SavedModel
from tillwatch.session import materialize, run_concurrently
from tillwatch.sources import gold
from tillwatch.sources.lake import Lake, partition_path
from tillwatch.validation import ContractError, row_checks

EVIDENCE = "evidence/parity"


@dataclass(frozen=True)
class ParityOptions:
    """Sampling and comparison settings for a parity check.

    Without ``sample_size``, every matched row is replayed. ``stop_early`` fails fast if no rows
    match, or if the stored scores use a different model version or threshold.
    """

    expected_run_id: str
    sample_size: int | None = None
    seed: int = sampling.DEFAULT_SEED
    tolerance: float = risk.SCORE_TOLERANCE
    stop_early: bool = False


@dataclass(frozen=True)
class ParityEvidence:
    """Check results for each replayed transaction, plus a one-row summary."""

    details: DataFrame
    summary: DataFrame


@row_checks()
def check_parity(
    lake: Lake,
    transactions: DataFrame,
    scores: DataFrame,
    model: SavedModel,
    options: ParityOptions,
) -> ParityEvidence:
    """Replay transactions as requests, compare with Gold, and write the results to the lake."""
    build_pairs = (
        reconciliation.paired_ids
        if options.sample_size
        else reconciliation.parity_pairs
    )
    pairs = materialize(build_pairs(transactions, scores))
    matched = pairs.filter(reconciliation.is_matched())
    if options.stop_early:
        _require_comparable(matched, model, options.tolerance)
    if options.sample_size is not None:
        bands = matched.select("event_id", "gold.risk_band")
        sample = materialize(
            sampling.sample_across_bands(bands, options.sample_size, options.seed)
        )
        join_inputs = (
            membership.prefilter_for_join(df, sample) for df in (transactions, scores)
        )
        matched = reconciliation.parity_pairs(*join_inputs).join(
            sample, "event_id", "left_semi"
        )

    replayed = reconciliation.replay(
        matched, model, options.expected_run_id, options.tolerance
    )
    details = materialize(replayed)
    flattened = details.withColumns(
        {c: F.array_join(c, ";") for c in ("errors", "failed_checks")}
    )
    summary = reconciliation.parity_summary(pairs, details).select(
        F.lit(model.run_id).alias("answering_run_id"),
        F.lit(options.expected_run_id).alias("expected_run_id"),
        F.lit(float(options.tolerance)).alias("tolerance"),
        F.lit(options.sample_size).cast("bigint").alias("sample_size"),
        "*",
    )
    mismatches = flattened.filter(~F.col("all_checks_pass"))
    table_path = partial(evidence_table, model.run_id)
    summary, *_ = run_concurrently(
        lake.spark,
        lambda: lake.store(
            table_path("summary"), summary, "json", ignoreNullFields="false"
        ),
        lambda: lake.replace(table_path("details"), flattened, "csv", header="true"),
        lambda: lake.replace(
            table_path("mismatches"), mismatches, "csv", header="true"
        ),
    )
    return ParityEvidence(details, summary)


def recorded_run_id(lake: Lake) -> str:
    """Return the current Gold release's model run id, which request scoring is expected to use."""
    run_id = gold.current_release(lake).model_run_id
    if run_id is None:
        raise ContractError(
            "Gold does not record which model run made it; name the expected one"
        )
    return run_id


def evidence_table(answering_run_id: str, name: str) -> str:
    """Return the ``details``, ``mismatches`` or ``summary`` path for a run's latest replay."""
    return f"{partition_path(EVIDENCE, run_id=answering_run_id)}/{name}"


def _require_comparable(
    matched: DataFrame, model: SavedModel, tolerance: float
) -> None:
    same_threshold = risk.is_close(
        F.col("gold.model_threshold"), risk.DECISION_THRESHOLD, tolerance
    )
    row_count, version_mismatches, threshold_mismatches = matched.agg(
        F.count("*"),
        F.count_if(~F.col("gold.model_version").eqNullSafe(model.model_version)),
        F.count_if(~same_threshold),
    ).first()
    if row_count == 0:
        raise ContractError("no event id is both in Silver and in Gold")
    if version_mismatches:
        raise ContractError(
            f"{version_mismatches} stored scores are not of {model.model_version}"
        )
    if threshold_mismatches:
        raise ContractError(
            f"{threshold_mismatches} stored scores have another decision threshold"
        )
