"""DuckDB reference SQL for the scoring queries. Each tree is traversed node by node."""

from tillwatch.queries.datasets_sql import FEATURE_NAMES, with_features
from tillwatch.queries.ingestion_sql import (
    ACCEPTED_TRANSACTIONS,
    try_parse_json,
    try_parse_number,
    try_parse_timestamp,
)
from tillwatch.queries.inputs import CANDIDATE_RUN_ID, PINNED_RUN_ID
from tillwatch.queries.serving_sql import (
    STORED_GOLD,
    select_gold_columns,
    risk_band_expr,
    aggregate_overview,
)
from tillwatch.schemas import PASSTHROUGH_FEATURES, FEATURE_INPUTS, FEATURES

STREAMING_TRANSACTIONS = (
    "SELECT * FROM silver_transactions WHERE ingest_path = 'streaming'"
)


def select_leaf_values(features_sql: str, run_ids: str) -> str:
    """Return SQL for the leaf value each input row reaches in each tree of the given runs."""
    return f"""
    WITH RECURSIVE nodes AS MATERIALIZED (
        SELECT run_id, tree_id, boost_round, generate_subscripts(left_children, 1) - 1 AS node,
            unnest(left_children) AS low, unnest(right_children) AS high,
            unnest(split_indices) AS place, unnest(split_conditions) AS cut,
            unnest(default_left) AS missing_goes_low, unnest(leaf_values) AS leaf_value
        FROM model_trees WHERE run_id IN ({run_ids})
    ),
    walk AS (
        SELECT event_id, [{", ".join(FEATURES)}] AS x,
            unnest((SELECT list(DISTINCT tree_id) FROM nodes)) AS tree_id, 0 AS node
        FROM ({features_sql})
        UNION ALL
        SELECT event_id, x, tree_id,
            CASE WHEN coalesce(nullif(x[place + 1], 'NaN'::DOUBLE) < cut, missing_goes_low)
                THEN low ELSE high END
        FROM walk JOIN nodes USING (tree_id, node) WHERE low <> -1
    )
    SELECT event_id, run_id, boost_round, leaf_value
    FROM walk JOIN nodes USING (tree_id, node) WHERE low = -1
    """


def with_scores(source_sql: str, run_ids: str = f"'{PINNED_RUN_ID}'") -> str:
    """Return SQL that scores each row once per run, adding features and model metadata."""
    return f"""
    WITH featured AS MATERIALIZED ({with_features(source_sql)})
    SELECT featured.*, 1 / (1 + exp(-(base_margin + leaf_sum))) AS fraud_probability,
        0.5e0 AS model_threshold, model_version, run_id AS model_run_id
    FROM featured
    JOIN (
        SELECT event_id, run_id, sum(leaf_value) AS leaf_sum
        FROM ({select_leaf_values("FROM featured", run_ids)}) GROUP BY ALL
    ) USING (event_id)
    JOIN model_runs USING (run_id)
    """


def with_request_errors(requests_sql: str) -> str:
    """Return SQL adding ``errors`` to typed requests that have ``is_object`` and ``has_extra``."""
    return f"""
    SELECT * EXCLUDE (faults), CASE WHEN is_object IS NOT TRUE THEN ['body']
        WHEN len(faults) > 0 THEN list_sort(faults)
        WHEN dob >= event_time THEN ['dob_order']
        WHEN dob + INTERVAL 43830 DAY < event_time THEN ['age_limit'] ELSE [] END AS errors
    FROM (
        SELECT *, list_distinct([
            CASE WHEN event_time IS NULL THEN 'event_time' END,
            CASE WHEN dob IS NULL THEN 'dob' END,
            CASE WHEN (amt BETWEEN 0 AND 1e6) IS NOT TRUE THEN 'amt' END,
            CASE WHEN (city_pop BETWEEN 0 AND 1e8) IS NOT TRUE THEN 'city_pop' END,
            CASE WHEN (lat BETWEEN -90 AND 90) IS NOT TRUE THEN 'lat' END,
            CASE WHEN (long BETWEEN -180 AND 180) IS NOT TRUE THEN 'long' END,
            CASE WHEN (merch_lat BETWEEN -90 AND 90) IS NOT TRUE THEN 'merch_lat' END,
            CASE WHEN (merch_long BETWEEN -180 AND 180) IS NOT TRUE THEN 'merch_long' END,
            CASE WHEN has_extra THEN 'extra_field' END]) AS faults
        FROM ({requests_sql})
    )
    """


RUN_STATUSES = f"""
SELECT run_id, model_version, coalesce(trees, 0) AS tree_count, CASE
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'missing_manifest'
    WHEN trees IS NULL THEN 'missing_model'
    WHEN (doc ->> '$.run_id') IS DISTINCT FROM run_id THEN 'run_id_mismatch'
    WHEN (doc ->> '$.features[*]') IS DISTINCT FROM {FEATURE_NAMES} THEN 'feature_contract_mismatch'
    WHEN model_features IS NOT NULL AND model_features IS DISTINCT FROM {FEATURE_NAMES}
        THEN 'model_features_mismatch'
    ELSE 'ok' END AS status
FROM (SELECT *, {try_parse_json("manifest")} AS doc FROM model_runs)
LEFT JOIN (SELECT run_id, count(*) AS trees FROM model_trees GROUP BY run_id) USING (run_id)
"""

FRESH_GOLD = select_gold_columns(with_scores(STREAMING_TRANSACTIONS))

DECISION_COUNTS = f"""
SELECT measure, label, count(*) AS row_count
FROM (
    SELECT unnest(['risk_band', 'predicted_fraud']) AS measure,
        unnest([risk_band, predicted_fraud::VARCHAR]) AS label
    FROM ({FRESH_GOLD})
) GROUP BY ALL
"""

_DECISION = f"""fraud_probability, (fraud_probability >= 0.5)::INTEGER AS predicted_fraud,
    {risk_band_expr("fraud_probability")} AS risk_band, model_version, model_run_id"""

POPULATION_SCORES = f"""
SELECT event_id, ingest_path, event_time, {_DECISION} FROM ({with_scores("FROM silver_transactions")})
"""

RISKIEST_TRANSACTIONS = f"""
SELECT (row_number() OVER (ORDER BY fraud_probability DESC, event_id))::INTEGER AS rank, event_id,
    fraud_probability, is_fraud AS actual_fraud, amt, transaction_hour, customer_age, distance_km
FROM ({FRESH_GOLD}) QUALIFY rank <= 10
"""

_VALIDATED_REQUESTS = with_request_errors(f"""
    SELECT request_id AS event_id, json_type(doc) = 'OBJECT' AS is_object,
        NOT list_has_all({list(FEATURE_INPUTS)}, json_keys(doc)) AS has_extra,
        {try_parse_timestamp("doc ->> '$.event_time'")} AS event_time, {try_parse_timestamp("doc ->> '$.dob'")} AS dob,
        {", ".join(f'''{try_parse_number(f"doc ->> '$.{name}'")} AS {name}''' for name in PASSTHROUGH_FEATURES)}
    FROM (SELECT DISTINCT request_id, {try_parse_json("body")} AS doc FROM scoring_requests)
    """)

REQUEST_VALIDATION_RESULTS = f"""
SELECT event_id AS request_id, len(errors) = 0 AS accepted, errors FROM ({_VALIDATED_REQUESTS})
"""

SCORING_RESPONSES = f"""
SELECT event_id AS request_id, {_DECISION}, model_threshold AS threshold
FROM ({with_scores(f"FROM ({_VALIDATED_REQUESTS}) WHERE len(errors) = 0")})
"""

UPSERTED_GOLD = f"""
WITH fresh AS MATERIALIZED ({select_gold_columns(with_scores(STREAMING_TRANSACTIONS, f"'{CANDIDATE_RUN_ID}'"))})
SELECT event_id, event_time, amt, fraud_probability, predicted_fraud, risk_band, model_threshold,
    model_version, change_type
FROM (
    SELECT *, CASE WHEN event_id IN (SELECT event_id FROM published_scores)
        THEN 'updated' ELSE 'inserted' END AS change_type
    FROM fresh
    UNION ALL
    SELECT *, 'kept' FROM ({STORED_GOLD}) ANTI JOIN fresh USING (event_id)
)
"""

_UNSCORED = (
    f"FROM ({STREAMING_TRANSACTIONS}) ANTI JOIN published_scores USING (event_id)"
)

REFRESHED_OVERVIEW = f"""
SELECT *, EXISTS (
    FROM ({_UNSCORED}) WHERE event_time::DATE IS NOT DISTINCT FROM transaction_date) AS refreshed
FROM ({aggregate_overview(f"{STORED_GOLD} UNION ALL {select_gold_columns(with_scores(_UNSCORED))}")})
"""

OVERVIEW_FROM_BRONZE = aggregate_overview(
    select_gold_columns(with_scores(ACCEPTED_TRANSACTIONS))
)
