"""DuckDB reference SQL for the reconciliation queries."""

from tillwatch.queries.inputs import CANDIDATE_RUN_ID, PINNED_RUN_ID
from tillwatch.queries.scoring_sql import (
    FRESH_GOLD,
    STREAMING_TRANSACTIONS,
    with_scores,
    with_request_errors,
)
from tillwatch.queries.serving_sql import STORED_GOLD, risk_band_expr

_VERSIONS = "coalesce(list_sort(list(DISTINCT model_version)), [])"
_THRESHOLDS = "coalesce(list_sort(list(DISTINCT model_threshold)), [])"

GOLD_AUDIT = f"""
SELECT count(*) AS row_count,
    count(*) FILTER ((fraud_probability BETWEEN 0 AND 1) IS NOT TRUE) AS invalid_probabilities,
    count(DISTINCT event_id) FILTER (id_copies > 1) AS duplicate_event_ids,
    count(DISTINCT trans_num) FILTER (number_copies > 1) AS duplicate_trans_nums,
    count(*) - count(trans_num) AS missing_trans_nums,
    {_VERSIONS} AS model_versions, {_THRESHOLDS} AS model_thresholds,
    invalid_probabilities + duplicate_event_ids + duplicate_trans_nums = 0 AS passed
FROM (
    SELECT *, count(*) OVER (PARTITION BY event_id) AS id_copies,
        count(*) OVER (PARTITION BY trans_num) AS number_copies
    FROM published_scores
)
"""

UNMATCHED_IDS = f"""
SELECT event_id, 'only_silver' AS side, event_time, ingestion_time
FROM ({STREAMING_TRANSACTIONS}) ANTI JOIN published_scores USING (event_id)
UNION ALL
SELECT event_id, 'only_gold', event_time, ingestion_time
FROM published_scores ANTI JOIN ({STREAMING_TRANSACTIONS}) USING (event_id)
"""

SCORE_RECONCILIATION = f"""
WITH stored AS MATERIALIZED ({STORED_GOLD}), fresh AS MATERIALIZED ({FRESH_GOLD}),
repeated AS (
    SELECT trans_num FROM stored GROUP BY trans_num HAVING count(trans_num) > 1
    UNION
    SELECT trans_num FROM fresh GROUP BY trans_num HAVING count(trans_num) > 1
),
a AS (FROM stored ANTI JOIN repeated USING (trans_num) WHERE trans_num IS NOT NULL),
b AS (FROM fresh ANTI JOIN repeated USING (trans_num) WHERE trans_num IS NOT NULL)
SELECT (SELECT count(*) FROM stored) AS old_rows, (SELECT count(*) FROM fresh) AS new_rows,
    (SELECT count(*) FROM repeated) AS duplicate_ids,
    (SELECT count(*) FROM stored) - count(a.event_id) AS old_left_out,
    (SELECT count(*) FROM fresh) - count(b.event_id) AS new_left_out,
    count(a.event_id || b.event_id) AS matched,
    count(*) FILTER (b.event_id IS NULL) AS only_old,
    count(*) FILTER (a.event_id IS NULL) AS only_new,
    max(abs(a.fraud_probability - b.fraud_probability)) AS max_probability_difference,
    avg(abs(a.fraud_probability - b.fraud_probability)) AS mean_probability_difference,
    count(*) FILTER (a.predicted_fraud <> b.predicted_fraud) AS prediction_disagreements,
    count(*) FILTER (a.risk_band <> b.risk_band) AS risk_band_disagreements
FROM a FULL JOIN b USING (trans_num)
"""

_FRESH_AS_REQUESTS = with_request_errors(
    f"SELECT *, true AS is_object, false AS has_extra FROM ({FRESH_GOLD})"
)

PARITY_DETAILS = f"""
SELECT stored.event_id, answer.event_id IS NULL AS rejected,
    stored.fraud_probability AS gold_probability, answer.fraud_probability AS replay_probability,
    abs(gold_probability - replay_probability) AS probability_abs_delta,
    stored.predicted_fraud AS gold_predicted_fraud,
    answer.predicted_fraud AS replay_predicted_fraud,
    stored.risk_band AS gold_risk_band, answer.risk_band AS replay_risk_band,
    (probability_abs_delta <= 1e-6) IS TRUE AS probability_match,
    (gold_predicted_fraud = replay_predicted_fraud) IS TRUE AS class_match,
    (gold_risk_band = replay_risk_band) IS TRUE AS risk_band_match,
    (stored.model_version = answer.model_version) IS TRUE AS model_version_match,
    NOT rejected AS run_id_match,
    (abs(stored.model_threshold - answer.model_threshold) <= 1e-6) IS TRUE AS threshold_match,
    probability_match AND class_match AND risk_band_match AND model_version_match
        AND run_id_match AND threshold_match AS all_checks_pass
FROM ({STORED_GOLD}) stored
SEMI JOIN ({STREAMING_TRANSACTIONS}) later ON later.event_id = stored.event_id
LEFT JOIN ({_FRESH_AS_REQUESTS}) answer ON answer.event_id = stored.event_id AND len(errors) = 0
"""

PARITY_VERDICT = f"""
SELECT (SELECT count(*) FROM ({STREAMING_TRANSACTIONS})) AS silver_rows,
    (SELECT count(*) FROM published_scores) AS gold_rows,
    count(*) AS matched_event_ids,
    (SELECT count(*) FROM ({STREAMING_TRANSACTIONS})) - count(*) AS unmatched_silver_ids,
    count(*) FILTER (d.probability_match) AS probability_match,
    count(*) FILTER (d.class_match) AS class_match,
    count(*) FILTER (d.risk_band_match) AS risk_band_match,
    count(*) FILTER (d.model_version_match) AS model_version_match,
    count(*) FILTER (d.run_id_match) AS run_id_match,
    count(*) FILTER (d.threshold_match) AS threshold_match,
    count(*) FILTER (rejected) AS request_errors,
    count(*) FILTER (NOT all_checks_pass) AS mismatch_rows,
    matched_event_ids > 0 AND mismatch_rows = 0 AS overall_pass,
    (SELECT {_VERSIONS} FROM published_scores) AS gold_model_versions,
    (SELECT {_THRESHOLDS} FROM published_scores) AS gold_thresholds
FROM ({PARITY_DETAILS}) d
"""

SERVING_PATH_AGREEMENT = f"""
SELECT event_id, errors, fraud_probability AS batch_probability,
    CASE WHEN len(errors) = 0 THEN fraud_probability END AS request_probability,
    len(errors) = 0 AS all_checks_pass
FROM ({_FRESH_AS_REQUESTS})
"""

_SCORES_FOR_BOTH_RUNS = with_scores(
    STREAMING_TRANSACTIONS, f"'{PINNED_RUN_ID}', '{CANDIDATE_RUN_ID}'"
)

RELEASE_REPLAYS = f"""
SELECT answering_run_id, released.event_id, '{PINNED_RUN_ID}' AS expected_run_id, errors,
    released.fraud_probability AS gold_probability, answer.fraud_probability AS replay_probability,
    released.predicted_fraud AS gold_predicted_fraud,
    (replay_probability >= 0.5)::INTEGER AS replay_predicted_fraud,
    released.risk_band AS gold_risk_band, {risk_band_expr("replay_probability")} AS replay_risk_band,
    released.model_version AS gold_model_version, answer.model_version AS replay_model_version,
    released.model_threshold AS gold_threshold, answer.model_threshold AS replay_threshold,
    CASE WHEN len(errors) = 0 THEN list_sort(list_distinct([
        CASE WHEN abs(gold_probability - replay_probability) > 1e-6 THEN 'probability_match' END,
        CASE WHEN gold_predicted_fraud <> replay_predicted_fraud THEN 'class_match' END,
        CASE WHEN gold_risk_band <> replay_risk_band THEN 'risk_band_match' END,
        CASE WHEN gold_model_version <> replay_model_version THEN 'model_version_match' END,
        CASE WHEN answering_run_id <> expected_run_id THEN 'run_id_match' END,
        CASE WHEN abs(gold_threshold - replay_threshold) > 1e-6 THEN 'threshold_match' END
    ])) END AS failed_checks,
    CASE WHEN len(errors) > 0 THEN 'refused' WHEN len(failed_checks) > 0 THEN 'mismatch'
        ELSE 'pass' END AS outcome
FROM (
    SELECT *, unnest(['{PINNED_RUN_ID}', '{CANDIDATE_RUN_ID}']) AS answering_run_id
    FROM ({_FRESH_AS_REQUESTS})
) released
LEFT JOIN ({_SCORES_FOR_BOTH_RUNS}) answer
    ON answer.event_id = released.event_id AND model_run_id = answering_run_id AND len(errors) = 0
"""
