"""Job that decides whether a candidate model replaces the approved baseline."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.times import utc_now, timestamp_ntz_literal
from tillwatch.operators import comparison
from tillwatch.operators.models import ModelRegistry, SavedModel
from tillwatch.plans import evaluation, publishing
from tillwatch.session import local_table
from tillwatch.sources import gold
from tillwatch.sources.lake import Lake
from tillwatch.validation import ContractError, row_checks

DECISIONS = "models/promotion_decisions"

PROMOTED = "promoted"
ROLLED_BACK = "rolled_back"

_DECISION_SCHEMA = (
    "role string, run_id string, model_version string, roc_auc double, pr_auc double,"
    " precision double, recall double, decision string, objections array<string>,"
    " published_run_id string, gold_rows bigint"
)


@dataclass(frozen=True)
class RegressionTolerance:
    """Maximum absolute drop from the baseline allowed for each candidate metric."""

    roc_auc: float = 0.005
    pr_auc: float = 0.01
    precision: float = 0.05
    recall: float = 0.05


def promote_or_roll_back(
    lake: Lake,
    transactions: DataFrame,
    registry: ModelRegistry,
    baseline_run_id: str,
    candidate_run_id: str,
    tolerance: RegressionTolerance = RegressionTolerance(),
) -> DataFrame:
    """Evaluate both runs on all of ``transactions`` and republish Gold with the selected model.

    The candidate is promoted if it loads, produces valid scores and stays within ``tolerance``.
    Otherwise the baseline's scores are upserted into the latest release without candidate scores,
    or overwrite Gold if there is no such release.
    Returns the decision record, one row per run, which is also appended to the lake.
    """
    baseline = registry.open(baseline_run_id)
    try:
        candidate = registry.open(candidate_run_id)
        metrics = _evaluate_runs(transactions, [baseline, candidate])
        failures = _find_regressions(
            metrics[baseline_run_id], metrics[candidate_run_id], tolerance
        )
    except ContractError as exc:
        candidate, failures = None, [str(exc)]
        metrics = _evaluate_runs(transactions, [baseline])
    selected_model = baseline if failures else candidate

    if failures and not gold.roll_back_run(lake, candidate_run_id):
        publishing.replace_scores(lake, transactions, baseline)
    else:
        publishing.upsert_scores(lake, transactions, selected_model)
    release = gold.current_release(lake)
    published = gold.read_release(lake, release)
    evaluation.publish_classifier_metrics(
        lake, published.filter(F.col("change_type") != gold.KEPT)
    )

    outcome = {
        "decision": ROLLED_BACK if failures else PROMOTED,
        "objections": failures,
        "published_run_id": selected_model.run_id,
        "gold_rows": release.row_count,
    }
    rows = [
        {"role": role, "run_id": run_id, **metrics.get(run_id, {}), **outcome}
        for role, run_id in (
            ("baseline", baseline_run_id),
            ("candidate", candidate_run_id),
        )
    ]
    decision = local_table(lake.spark, rows, _DECISION_SCHEMA)
    lake.append(
        DECISIONS, decision.withColumn("decided_at", timestamp_ntz_literal(utc_now()))
    )
    return decision


@row_checks()
def _evaluate_runs(
    transactions: DataFrame, models: list[SavedModel]
) -> dict[str, dict]:
    metrics = comparison.evaluate_models(transactions, models)
    return {row.run_id: row.asDict() for row in metrics.collect()}


def _find_regressions(
    baseline: dict, candidate: dict, tolerance: RegressionTolerance
) -> list[str]:
    if baseline["roc_auc"] is None:
        return ["the evaluation set does not hold both classes"]
    return [
        f"{metric} falls by more than {max_drop}"
        for metric, max_drop in asdict(tolerance).items()
        if candidate[metric] < baseline[metric] - max_drop
    ]
