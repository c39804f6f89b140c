"""DuckDB reference SQL for the serving queries."""

from tillwatch.queries.datasets_sql import with_features
from tillwatch.schemas import GOLD_COLUMNS


def risk_band_expr(probability: str) -> str:
    """Return a SQL expression that maps a probability to its risk band."""
    return f"""CASE WHEN {probability} <= 0.3e0 THEN 'Low'
        WHEN {probability} <= 0.7e0 THEN 'Medium' WHEN {probability} > 0.7e0 THEN 'High' END"""


def select_gold_columns(scored_sql: str) -> str:
    """Return SQL deriving the Gold columns from rows with features, probability and threshold."""
    return f"""
    SELECT {", ".join(f'"{name}"' for name in GOLD_COLUMNS)}
    FROM (
        SELECT *, (fraud_probability >= model_threshold)::INTEGER AS predicted_fraud,
            {risk_band_expr("fraud_probability")} AS risk_band
        FROM ({scored_sql})
    )
    """


def aggregate_overview(gold_sql: str) -> str:
    """Return SQL that aggregates Gold rows into the overview by day and state."""
    return f"""
    SELECT event_time::DATE AS transaction_date, state,
        count(*) AS transaction_count, sum(amt) AS transaction_value,
        count(*) FILTER (predicted_fraud = 1) AS flagged_transaction_count,
        coalesce(sum(amt) FILTER (predicted_fraud = 1), 0) AS flagged_transaction_value,
        avg(fraud_probability) AS average_fraud_probability,
        count(*) FILTER (is_fraud = 1) AS actual_fraud_count
    FROM ({gold_sql}) GROUP BY transaction_date, state
    """


STORED_GOLD = select_gold_columns(with_features("FROM published_scores"))

OVERVIEW = aggregate_overview(STORED_GOLD)

WATCHLIST = f"""
SELECT event_id, trans_num, event_time, merchant, category, amt, city, state, transaction_hour,
    customer_age, distance_km, fraud_probability
FROM ({STORED_GOLD})
WHERE state IN ('QA', 'QB', 'QC') AND category IN ('bazaar_net', 'apparel_net', 'gadgets_net')
    AND risk_band IN ('Medium', 'High') AND predicted_fraud = 1
"""

DISPLAY_VALUES = """
SELECT event_id, category,
    array_to_string(list_transform(string_split(replace(category, '_', ' '), ' '),
        lambda word: upper(word[1]) || lower(word[2:])), ' ') AS category_display,
    merchant, regexp_replace(merchant, '^fraud_', '') AS merchant_display,
    amt, format('${:,}.{:02d}', cents // 100, (cents % 100)::INTEGER) AS amount_display,
    fraud_probability,
    (round(fraud_probability::VARCHAR::DECIMAL(38, 30), 4) * 100)::DECIMAL(5, 2) || '%'
        AS probability_display
FROM (
    SELECT *, (round(try_cast(amt::VARCHAR AS DECIMAL(38, 20)), 2) * 100)::HUGEINT AS cents
    FROM published_scores
)
"""

HEADLINE_METRICS = """
SELECT count(*) AS transaction_count,
    count(*) FILTER (fraud_probability >= model_threshold) AS flagged_transactions,
    coalesce(sum(amt) FILTER (fraud_probability >= model_threshold), 0)
        AS flagged_transaction_value,
    avg(fraud_probability) AS average_fraud_probability
FROM published_scores
"""

DAILY_VOLUME = """
SELECT event_time::DATE AS transaction_date, count(*) AS transaction_count,
    sum(amt) AS transaction_value
FROM published_scores GROUP BY transaction_date
"""

FLAGGED_BY_STATE = """
SELECT state, count(*) AS transaction_count,
    count(*) FILTER (fraud_probability >= model_threshold) AS flagged_transaction_count,
    coalesce(sum(amt) FILTER (fraud_probability >= model_threshold), 0)
        AS flagged_transaction_value,
    (rank() OVER (ORDER BY flagged_transaction_count DESC))::INTEGER AS rank
FROM published_scores GROUP BY state
"""

MERCHANT_QUEUES = """
SELECT event_id, merchant,
    (row_number() OVER (PARTITION BY merchant ORDER BY fraud_probability DESC, event_id))::INTEGER
        AS queue_rank,
    count(*) OVER (PARTITION BY merchant) AS merchant_flagged_count,
    event_time, amt, fraud_probability
FROM published_scores WHERE fraud_probability >= model_threshold
QUALIFY queue_rank <= 10
"""
