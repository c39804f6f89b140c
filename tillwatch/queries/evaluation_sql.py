"""DuckDB reference SQL for the evaluation queries."""

from tillwatch.queries.datasets_sql import with_features
from tillwatch.queries.inputs import CANDIDATE_RUN_ID, PINNED_RUN_ID
from tillwatch.queries.scoring_sql import (
    STREAMING_TRANSACTIONS,
    RUN_STATUSES,
    select_leaf_values,
    with_scores,
)
from tillwatch.queries.serving_sql import risk_band_expr


def _with_auc_terms(query: str, partition_by: str = "true") -> str:
    """Return SQL adding the ROC-AUC and PR-AUC terms that each row contributes if it is fraud."""
    return f"""
    SELECT *,
        sum(1 - is_fraud) OVER (PARTITION BY {partition_by} ORDER BY fraud_probability)
            - sum(1 - is_fraud) OVER (PARTITION BY {partition_by}, fraud_probability) / 2 AS outranked,
        avg(is_fraud) OVER (PARTITION BY {partition_by} ORDER BY fraud_probability DESC) AS purity
    FROM ({query})
    """


def _confusion_aggregates(threshold: str) -> str:
    is_flagged = f"fraud_probability >= {threshold}"
    return f"""
    coalesce(avg(is_fraud) FILTER ({is_flagged}), 0) AS precision,
    coalesce(avg(({is_flagged})::INTEGER) FILTER (is_fraud = 1), 0) AS recall,
    count(*) FILTER ({is_flagged} AND is_fraud = 1) AS true_positive,
    count(*) FILTER ({is_flagged} AND is_fraud = 0) AS false_positive,
    count(*) FILTER (NOT {is_flagged} AND is_fraud = 1) AS false_negative,
    count(*) FILTER (NOT {is_flagged} AND is_fraud = 0) AS true_negative
    """


_STORED_SCORES = "FROM published_scores"
_THRESHOLDS = ("0.3e0", "0.5e0", "0.7e0")
_COUNTS = "count(*) AS row_count, count(*) FILTER (is_fraud = 1) AS fraud_rows"
_AUC_AGGREGATES = """
    avg(outranked) FILTER (is_fraud = 1) / nullif(sum(1 - is_fraud), 0) AS roc_auc,
    CASE WHEN min(is_fraud) = 0 THEN avg(purity) FILTER (is_fraud = 1) END AS pr_auc
"""

THRESHOLD_METRICS = " UNION ALL ".join(
    f"SELECT {threshold} AS threshold, {_confusion_aggregates(threshold)} {_STORED_SCORES}"
    for threshold in _THRESHOLDS
)

SCORE_CURVE = """
SELECT DISTINCT fraud_probability AS threshold,
    count(*) FILTER (is_fraud = 1) OVER from_top AS true_positive,
    count(*) FILTER (is_fraud = 0) OVER from_top AS false_positive,
    true_positive / (true_positive + false_positive) AS precision,
    true_positive / greatest(count(*) FILTER (is_fraud = 1) OVER (), 1) AS recall,
    false_positive / greatest(count(*) FILTER (is_fraud = 0) OVER (), 1) AS false_positive_rate
FROM published_scores WINDOW from_top AS (ORDER BY fraud_probability DESC)
"""

RANKING_METRICS = (
    f"SELECT {_COUNTS}, {_AUC_AGGREGATES} FROM ({_with_auc_terms(_STORED_SCORES)})"
)

RANKING_BY_CATEGORY = f"""
SELECT category, {_COUNTS}, {_AUC_AGGREGATES} FROM ({_with_auc_terms(_STORED_SCORES, "category")}) GROUP BY category
"""

_CLASS_ROWS = " UNION ALL ".join(f"""
    SELECT '{label}' AS label,
        coalesce(avg(correct) FILTER (predicted = {label}), 0) AS precision,
        coalesce(avg(correct) FILTER (is_fraud = {label}), 0) AS recall,
        coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1_score,
        count(*) FILTER (is_fraud = {label}) AS support, coalesce(avg(correct), 0) AS accuracy
    FROM (
        SELECT is_fraud, (fraud_probability >= 0.5)::INTEGER AS predicted,
            (predicted = is_fraud)::INTEGER AS correct
        FROM published_scores
    )
    """ for label in (0, 1))

CLASS_REPORT = f"""
WITH classes AS ({_CLASS_ROWS})
SELECT * FROM classes
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1_score), sum(support)::BIGINT, max(accuracy)
FROM classes
UNION ALL
SELECT 'weighted avg', sum(precision * support) / greatest(sum(support), 1),
    sum(recall * support) / greatest(sum(support), 1),
    sum(f1_score * support) / greatest(sum(support), 1), sum(support)::BIGINT, max(accuracy)
FROM classes
"""

CAPACITY_THRESHOLDS = f"""
SELECT capacity_per_mille, capacity, min(threshold) AS threshold,
    coalesce(max(true_positive + false_positive), 0) AS flagged,
    coalesce(max(curve.true_positive), 0) AS true_positive,
    coalesce(arg_min(curve.precision, curve.threshold), 0) AS precision,
    coalesce(max(curve.recall), 0) AS recall
FROM (
    SELECT capacity_per_mille, (SELECT count(*) {_STORED_SCORES}) * capacity_per_mille // 1000 AS capacity
    FROM unnest([5, 10, 20, 50]) allowances (capacity_per_mille)
)
LEFT JOIN ({SCORE_CURVE}) curve ON curve.true_positive + curve.false_positive <= capacity
GROUP BY capacity_per_mille, capacity
"""

DAILY_MODEL_QUALITY = f"""
SELECT event_time::DATE AS transaction_date, model_version, {_confusion_aggregates("model_threshold")}
{_STORED_SCORES} GROUP BY transaction_date, model_version
"""

_METRIC_ROWS = " UNION ALL ".join(
    f"""SELECT '{metric_type}' AS metric_type, {threshold} AS threshold, {_AUC_AGGREGATES}, {_confusion_aggregates(threshold)}
    FROM ranked"""
    for metric_type, threshold in [
        ("overall", "0.5e0"),
        *(("threshold_analysis", t) for t in _THRESHOLDS),
    ]
)

CLASSIFIER_METRICS = f"""
WITH ranked AS MATERIALIZED ({_with_auc_terms(with_scores(STREAMING_TRANSACTIONS))}) {_METRIC_ROWS}
"""

THRESHOLD_CURVE = f"""
SELECT threshold, precision, recall FROM ({CLASSIFIER_METRICS})
WHERE metric_type = 'threshold_analysis'
"""

_STAGED_SCORES = f"""
SELECT boost_round, is_fraud, 1 / (1 + exp(-(
    base_margin + sum(leaf_value) OVER (PARTITION BY event_id ORDER BY boost_round)
))) AS fraud_probability
FROM ({select_leaf_values(with_features(STREAMING_TRANSACTIONS), f"'{PINNED_RUN_ID}'")})
JOIN silver_transactions USING (event_id) JOIN model_runs USING (run_id)
"""

LEARNING_CURVE = f"""
SELECT boost_round, {_AUC_AGGREGATES}, count(*) FILTER (fraud_probability >= 0.5) AS flagged
FROM (
    SELECT boost_round FROM model_trees WHERE run_id = '{PINNED_RUN_ID}'
    QUALIFY boost_round % 25 = 0 OR boost_round = max(boost_round) OVER ()
)
LEFT JOIN ({_with_auc_terms(_STAGED_SCORES, "boost_round")}) USING (boost_round)
GROUP BY boost_round
"""

_LOADABLE_RUNS = f"SELECT run_id FROM ({RUN_STATUSES}) WHERE status = 'ok'"

RUN_COMPARISON = f"""
SELECT run_id, runs.model_version, {_AUC_AGGREGATES}, {_confusion_aggregates("0.5e0")}
FROM model_runs runs
LEFT JOIN ({_with_auc_terms(with_scores(STREAMING_TRANSACTIONS, _LOADABLE_RUNS), "model_run_id")})
    ON model_run_id = run_id
WHERE run_id IN ({_LOADABLE_RUNS})
GROUP BY run_id, runs.model_version
"""

BAND_MIGRATION = f"""
SELECT {risk_band_expr("a.fraud_probability")} AS baseline_band,
    {risk_band_expr("b.fraud_probability")} AS candidate_band,
    count(*) AS transactions, count(*) FILTER (a.is_fraud = 1) AS fraud_count,
    count(*) FILTER ((a.fraud_probability >= 0.5) <> (b.fraud_probability >= 0.5)) AS class_changes,
    avg(abs(a.fraud_probability - b.fraud_probability)) AS mean_probability_difference
FROM ({with_scores(STREAMING_TRANSACTIONS)}) a
JOIN ({with_scores(STREAMING_TRANSACTIONS, f"'{CANDIDATE_RUN_ID}'")}) b USING (event_id)
GROUP BY baseline_band, candidate_band
"""
