"""DuckDB reference SQL for the streaming queries' output after all input is processed."""

from tillwatch.queries.datasets_sql import FEATURE_VALUES, TRAINING_MEANS
from tillwatch.queries.ingestion_sql import (
    DELIVERED_AS_RECORDS,
    EVENT_RECORDS,
    EVENTS_WITH_ARRIVAL,
    DQ_METRICS,
    select_accepted,
    with_quarantine_reason,
    try_parse_timestamp,
)
from tillwatch.queries.scoring_sql import with_scores
from tillwatch.queries.serving_sql import (
    STORED_GOLD,
    select_gold_columns,
    risk_band_expr,
)

_VALIDATED_EVENTS = with_quarantine_reason(EVENT_RECORDS, "record_id")

ACCEPTED_EVENTS = select_accepted(_VALIDATED_EVENTS)

EVENT_DESTINATIONS = f"""
SELECT record_id AS message_id, event_id,
    CASE WHEN quarantine_reason IS NULL THEN 'silver' ELSE 'quarantine' END AS destination,
    quarantine_reason
FROM ({_VALIDATED_EVENTS})
"""

DELIVERED_EVENT_OUTCOMES = f"""
SELECT event_id, coalesce(quarantine_reason, 'accepted') AS outcome, count(*) AS copies,
    event_time, coalesce(cc_num, '') AS cc_num, coalesce(merchant, '') AS merchant, amt
FROM ({with_quarantine_reason(DELIVERED_AS_RECORDS, "record_id")})
WHERE ingest_path = 'streaming' GROUP BY ALL
"""

_NEW_EVENTS = f"""
FROM ({ACCEPTED_EVENTS})
ANTI JOIN silver_transactions USING (event_id) ANTI JOIN published_scores USING (event_id)
"""

GOLD_WITH_NEW_EVENTS = f"""
SELECT event_id, event_time, ingestion_time, trans_num, state, amt, is_fraud, fraud_probability,
    predicted_fraud, risk_band, model_threshold, model_version, appended
FROM (
    SELECT *, false AS appended FROM ({STORED_GOLD})
    UNION ALL
    SELECT *, true FROM ({select_gold_columns(with_scores(_NEW_EVENTS))})
)
"""

DAILY_FEED_QUALITY = f"""
SELECT enqueued_time::DATE AS arrival_date, {DQ_METRICS}
FROM ({_VALIDATED_EVENTS}) GROUP BY arrival_date
"""

FRAUD_ALERTS = f"""
SELECT event_id, record_id AS message_id, event_time, merchant, amt, fraud_probability,
    {risk_band_expr("fraud_probability")} AS risk_band, model_run_id
FROM ({with_scores(f"FROM ({_VALIDATED_EVENTS}) WHERE quarantine_reason IS NULL")})
WHERE fraud_probability >= 0.5
"""

HOURLY_LAG = f"""
SELECT date_trunc('hour', bought) AS hour_start, count(*) AS event_count,
    count(*) FILTER (lag < 0) AS early_events, count(*) FILTER (lag > 3600) AS late_events,
    avg(lag) AS mean_lag_seconds, max(lag) AS max_lag_seconds
FROM (
    SELECT {try_parse_timestamp("event_time")} AS bought,
        (epoch_us({try_parse_timestamp("ingestion_time")}) - epoch_us(bought)) / 1e6 AS lag
    FROM ({EVENTS_WITH_ARRIVAL})
)
WHERE lag IS NOT NULL GROUP BY hour_start
"""

DAILY_DRIFT = f"""
SELECT event_time::DATE AS transaction_date, feature, count(finite) AS value_count,
    avg(finite) AS day_mean, train_mean,
    (day_mean - train_mean) / nullif(train_mean, 0) * 100 AS mean_change_pct
FROM ({FEATURE_VALUES}) LEFT JOIN ({TRAINING_MEANS}) USING (feature)
WHERE ingest_path = 'streaming' AND event_time IS NOT NULL
GROUP BY transaction_date, feature, train_mean
"""
