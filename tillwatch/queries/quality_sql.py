"""DuckDB reference SQL for the data quality queries."""

from tillwatch.queries.ingestion_sql import (
    RULE_FAILURE_CONDITIONS,
    EVENT_RECORDS,
    EVENTS_WITH_ARRIVAL,
    FIELDS,
    DQ_METRICS,
    EVENT_ID_EXPR,
    VALIDATED_RECORDS,
    RUN_TIME,
    with_quarantine_reason,
)

QUARANTINED_RECORDS = f"""
SELECT ingest_path, record_id, event_id, event_time, trans_num, amt, lat, long, merch_lat,
    merch_long, is_fraud, quarantine_reason, {RUN_TIME} AS quarantine_time
FROM ({VALIDATED_RECORDS}) WHERE quarantine_reason IS NOT NULL
"""

RUN_METRICS = f"""
SELECT scope AS ingest_path, {RUN_TIME} AS run_time, {DQ_METRICS}
FROM (VALUES ('batch', 'batch'), ('streaming', 'streaming'), ('all', 'batch'), ('all', 'streaming'))
    scopes (scope, ingest_path)
LEFT JOIN ({VALIDATED_RECORDS}) USING (ingest_path)
GROUP BY scope
"""

EVENT_RUN_METRICS = f"""
SELECT {RUN_TIME} AS run_time, {DQ_METRICS}
FROM ({with_quarantine_reason(EVENT_RECORDS, "partition_id, record_id")})
"""

_RULE_COUNTS = ", ".join(
    f"""{{'rule_name': '{rule}', 'failing_rows': count(record_id) FILTER ({condition}),
        'quarantined_rows': count(record_id) FILTER (broken = '{rule}')}}"""
    for rule, condition in RULE_FAILURE_CONDITIONS.items()
)

RULE_FAILURES = f"""
SELECT ingest_path, unnest([{_RULE_COUNTS}], recursive := true)
FROM (VALUES ('batch'), ('streaming')) paths (ingest_path)
LEFT JOIN ({VALIDATED_RECORDS}) USING (ingest_path)
GROUP BY ingest_path
"""

MERCHANT_METRICS = (
    f"SELECT merchant, {DQ_METRICS} FROM ({VALIDATED_RECORDS}) GROUP BY merchant"
)

REPLAYED_EVENTS = f"""
SELECT event_id, count(*) AS copies, count(DISTINCT partition_id) AS partition_count,
    min(enqueued_time) AS first_enqueued, max(enqueued_time) AS last_enqueued,
    count(DISTINCT [{FIELDS}]) AS distinct_payloads
FROM ({EVENTS_WITH_ARRIVAL}) WHERE event_id <> ''
GROUP BY event_id HAVING copies > 1
"""

MISMATCHED_EVENT_IDS = f"""
SELECT message_id, event_id, {EVENT_ID_EXPR} AS expected_event_id,
    CASE WHEN event_id <> '' THEN 'mismatch' ELSE 'missing' END AS finding
FROM ({EVENTS_WITH_ARRIVAL}) WHERE event_id IS DISTINCT FROM expected_event_id
"""
