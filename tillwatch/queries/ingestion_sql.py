"""DuckDB reference SQL for the ingestion queries."""

from tillwatch.schemas import ENVELOPE_FIELDS, SILVER, TRANSACTION_FIELDS

RUN_TIME = "TIMESTAMP '2021-01-10 00:00:00'"
FIELDS = ", ".join(f'"{name}"' for name in TRANSACTION_FIELDS)

EVENT_ID_EXPR = """sha256(coalesce(trans_date_trans_time, '') || '|' || coalesce(cc_num, '')
    || '|' || coalesce(amt, '') || '|' || coalesce(merchant, ''))"""


def try_parse_number(expr: str) -> str:
    """Return SQL that parses ``expr`` as a number, yielding null if it is invalid."""
    return rf"""CASE WHEN regexp_full_match(lower(trim({expr}, ' ')),
        '[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)')
        THEN try_cast(ltrim(trim({expr}, ' '), '+') AS DOUBLE) END"""


def try_parse_timestamp(expr: str) -> str:
    """Return SQL that parses ``expr`` as a wall-clock timestamp, yielding null if it is invalid."""
    return rf"""CASE WHEN regexp_full_match(trim({expr}, ' '),
        '\d{{4}}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?(Z|[+-]\d\d:\d\d)?)?')
        THEN try_cast(regexp_replace(trim({expr}, ' '), '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
        END"""


def try_parse_json(expr: str) -> str:
    """Return SQL that yields ``expr`` if it is valid JSON, otherwise null."""
    return f"CASE WHEN json_valid({expr}) THEN {expr} END"


_CSV_FIELD_PATTERN = """("([^"]|"")*"|[^",][^,]*|),"""
_HAS_RECORD_LAYOUT = f"regexp_full_match(line || ',', '({_CSV_FIELD_PATTERN}){{22}}')"

MALFORMED_LINES = f"""
SELECT line_id, file_name, line FROM source_lines
WHERE trim(line, ' ') <> '' AND NOT {_HAS_RECORD_LAYOUT}
    AND NOT regexp_matches(line || ',', '^{_CSV_FIELD_PATTERN}"?trans_date_trans_time"?,')
"""

DELIVERED_RECORDS = f"""
SELECT line_id, file_name,
    {", ".join(f'''nullif(f[{i}], '') AS "{name}"''' for i, name in enumerate(TRANSACTION_FIELDS, 2))}
FROM (
    SELECT line_id, file_name, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1),
        lambda c: CASE WHEN c LIKE '"%' THEN replace(c[2:-2], '""', '"') ELSE c END) AS f
    FROM source_lines
    WHERE {_HAS_RECORD_LAYOUT}
)
WHERE f[2] <> 'trans_date_trans_time'
"""

_ROUTED_RECORDS = f"""
SELECT *, {try_parse_timestamp("trans_date_trans_time")} AS bought,
    CASE WHEN bought IS NULL THEN 'undated'
        WHEN bought < TIMESTAMP '2020-12-01' THEN 'batch' ELSE 'streaming' END AS path
FROM ({DELIVERED_RECORDS})
"""

RECORD_PATHS = f"""
SELECT line_id, trans_num, bought AS event_time, path AS ingest_path FROM ({_ROUTED_RECORDS})
"""

HISTORICAL_EVENT_IDS = f"SELECT row_no, {EVENT_ID_EXPR} AS event_id FROM bronze_batch"

EVENTS_WITH_ARRIVAL = f"""
SELECT message_id, partition_id, enqueued_time,
    {", ".join(f"doc ->> '$.{name}' AS {name}" for name in ENVELOPE_FIELDS)},
    {", ".join(f'''doc ->> '$.payload.{name}' AS "{name}"''' for name in TRANSACTION_FIELDS)}
FROM (SELECT *, {try_parse_json("body")} AS doc FROM broker_messages)
WHERE json_type(doc, '$.payload') = 'OBJECT'
"""

FLAT_EVENTS = f"SELECT * EXCLUDE (enqueued_time) FROM ({EVENTS_WITH_ARRIVAL})"

_NUMERIC_COLUMNS = f"""
    {try_parse_number("r.amt")} AS amt, {try_parse_number("r.lat")} AS lat, {try_parse_number("r.long")} AS long,
    {try_parse_number("r.merch_lat")} AS merch_lat, {try_parse_number("r.merch_long")} AS merch_long,
    {try_parse_number("r.city_pop")} AS city_pop,
    list_transform([{try_parse_number("r.unix_time")}], lambda n:
        CASE WHEN n = floor(n) AND abs(n) < pow(2, 53) THEN try_cast(n AS BIGINT) END)[1]
        AS unix_time,
    {try_parse_number("r.is_fraud")} AS is_fraud
"""

HISTORICAL_NUMBERS = f"SELECT row_no, {_NUMERIC_COLUMNS} FROM bronze_batch r"

HISTORICAL_TIMESTAMPS = f"""
SELECT row_no, {try_parse_timestamp("trans_date_trans_time")} AS event_time, {try_parse_timestamp("r.dob")} AS dob
FROM bronze_batch r
"""

EVENT_RECORDS = f"""
SELECT 'streaming' AS ingest_path, partition_id, message_id AS record_id, enqueued_time,
    event_id, event_time, ingestion_time, source, {FIELDS}
FROM ({EVENTS_WITH_ARRIVAL})
"""

_ALL_RECORDS = f"""
{EVENT_RECORDS}
UNION ALL
SELECT 'batch', 0, row_no, NULL, {EVENT_ID_EXPR}, trans_date_trans_time, {RUN_TIME}::VARCHAR,
    'simulated_transactions', {FIELDS}
FROM bronze_batch
"""

RULE_FAILURE_CONDITIONS = {
    "missing_event_id": "coalesce(event_id, '') = ''",
    "missing_amount": "amt IS NULL",
    "negative_amount": "(amt < 0) IS TRUE",
    "invalid_latitude": "(lat BETWEEN -90 AND 90) IS NOT TRUE",
    "invalid_longitude": "(long BETWEEN -180 AND 180) IS NOT TRUE",
    "invalid_merchant_latitude": "(merch_lat BETWEEN -90 AND 90) IS NOT TRUE",
    "invalid_merchant_longitude": "(merch_long BETWEEN -180 AND 180) IS NOT TRUE",
    "invalid_fraud_flag": "(is_fraud IN (0, 1)) IS NOT TRUE",
}


def with_quarantine_reason(
    query: str, order_by: str, existing_ids: str = "SELECT '' WHERE false"
) -> str:
    """Return SQL that casts columns and adds ``quarantine_reason``; ``order_by`` ranks duplicates."""
    return f"""
    SELECT *, CASE WHEN broken IS NOT NULL THEN broken
        WHEN row_number() OVER (PARTITION BY event_id, broken ORDER BY {order_by}) > 1
            OR event_id IN ({existing_ids}) THEN 'duplicate_event_id' END AS quarantine_reason
    FROM (
        SELECT *, CASE {" ".join(f"WHEN {condition} THEN '{rule}'" for rule, condition in RULE_FAILURE_CONDITIONS.items())}
            END AS broken
        FROM (
            SELECT * REPLACE ({_NUMERIC_COLUMNS}, {try_parse_timestamp("r.event_time")} AS event_time,
                {try_parse_timestamp("r.ingestion_time")} AS ingestion_time, ({try_parse_timestamp("r.dob")})::DATE AS dob)
            FROM ({query}) r
        )
    )
    """


def select_accepted(validated_query: str) -> str:
    """Return SQL that selects the Silver columns of the records that passed validation."""
    return f"""
    SELECT {", ".join(f'"{name}"' for name in SILVER.names[:-1])}, is_fraud::INTEGER AS is_fraud
    FROM ({validated_query}) WHERE quarantine_reason IS NULL
    """


DQ_METRICS = """
    count(record_id) AS rows_received,
    count(record_id) - count(quarantine_reason) AS rows_valid,
    count(quarantine_reason) AS rows_quarantined,
    count(*) FILTER (quarantine_reason = 'duplicate_event_id') AS duplicate_rows,
    duplicate_rows / greatest(rows_received, 1) AS duplicate_rate,
    rows_valid / greatest(rows_received, 1) AS dq_pass_rate
"""

VALIDATED_RECORDS = with_quarantine_reason(
    _ALL_RECORDS, "ingest_path, partition_id, record_id"
)

ACCEPTED_TRANSACTIONS = select_accepted(VALIDATED_RECORDS)

DELIVERED_AS_RECORDS = f"""
SELECT CASE path WHEN 'streaming' THEN path ELSE 'batch' END AS ingest_path, line_id AS record_id,
    {EVENT_ID_EXPR} AS event_id, trans_date_trans_time AS event_time, '' AS ingestion_time, {FIELDS}
FROM ({_ROUTED_RECORDS})
"""

DELIVERY_METRICS = f"""
SELECT ingest_path, {DQ_METRICS}
FROM (VALUES ('batch'), ('streaming')) paths (ingest_path)
LEFT JOIN ({with_quarantine_reason(DELIVERED_AS_RECORDS, "ingest_path, record_id")}) USING (ingest_path)
GROUP BY ingest_path
"""

_VALIDATED_DELIVERY = with_quarantine_reason(
    EVENT_RECORDS, "partition_id, record_id", "SELECT event_id FROM silver_transactions"
)

MERGED_TRANSACTIONS = f"""
SELECT event_id, ingest_path, event_time, ingestion_time, source, trans_num, amt, is_fraud, inserted
FROM (
    SELECT *, false AS inserted FROM silver_transactions
    UNION ALL BY NAME
    SELECT *, true AS inserted FROM ({select_accepted(_VALIDATED_DELIVERY)})
)
"""
