"""DuckDB reference SQL for the feature and drift queries."""

from tillwatch.schemas import FEATURES

FEATURE_NAMES = str(list(FEATURES))


def with_features(query: str) -> str:
    """Return SQL that adds the derived feature columns to ``query``."""
    return f"""
    SELECT * EXCLUDE (haversine),
        hour(event_time)::INTEGER AS transaction_hour,
        (isodow(event_time) - 1)::INTEGER AS day_of_week,
        month(event_time)::INTEGER AS month,
        floor((epoch_us(event_time) - epoch_us(dob::TIMESTAMP)) / 86400e6) / 365.25 AS customer_age,
        2 * 6371 * asin(sqrt(CASE WHEN haversine > 1 THEN 1 WHEN haversine < 0 THEN 0
            ELSE haversine END)) AS distance_km
    FROM (
        SELECT *, pow(sin((radians(merch_lat) - radians(lat)) / 2), 2)
            + cos(radians(lat)) * cos(radians(merch_lat))
            * pow(sin((radians(merch_long) - radians(long)) / 2), 2) AS haversine
        FROM ({query})
    )
    """


_TRANSACTIONS_WITH_FEATURES = with_features("FROM silver_transactions")

FEATURE_VALUES = f"""
SELECT *, CASE WHEN isfinite(raw) THEN raw END AS finite
FROM (
    SELECT event_id, ingest_path, event_time, unnest({FEATURE_NAMES}) AS feature,
        unnest([{", ".join(FEATURES)}]) AS raw, unnest(range({len(FEATURES)})) AS place
    FROM ({_TRANSACTIONS_WITH_FEATURES})
)
"""

TRAINING_MEANS = f"""
SELECT feature, avg(finite) AS train_mean
FROM ({FEATURE_VALUES}) WHERE ingest_path = 'batch' GROUP BY feature
"""

TRANSACTION_FEATURES = (
    f"SELECT event_id, {', '.join(FEATURES)} FROM ({_TRANSACTIONS_WITH_FEATURES})"
)

FEATURE_QUALITY = f"""
SELECT feature, count(event_id) AS rows_checked,
    count(event_id) FILTER (raw IS NULL OR isnan(raw)) AS missing_values,
    count(*) FILTER (isinf(raw)) AS infinite_values,
    count(*) FILTER (CASE
        WHEN feature IN ('amt', 'distance_km') THEN finite < 0
        WHEN feature IN ('lat', 'merch_lat') THEN finite NOT BETWEEN -90 AND 90
        WHEN feature IN ('long', 'merch_long') THEN finite NOT BETWEEN -180 AND 180
        WHEN feature = 'transaction_hour' THEN finite NOT BETWEEN 0 AND 23
        WHEN feature = 'day_of_week' THEN finite NOT BETWEEN 0 AND 6
        WHEN feature = 'month' THEN finite NOT BETWEEN 1 AND 12
        WHEN feature = 'customer_age' THEN finite < 0 OR finite >= 120 END) AS out_of_range,
    missing_values + infinite_values + out_of_range = 0 AND rows_checked > 0 AS passed
FROM unnest({FEATURE_NAMES}) names (feature) LEFT JOIN ({FEATURE_VALUES}) USING (feature)
GROUP BY feature
"""

UNSCORABLE_TRANSACTIONS = f"""
SELECT event_id, ingest_path, list(feature ORDER BY place) AS bad_features
FROM ({FEATURE_VALUES}) WHERE finite IS NULL GROUP BY ALL
"""

DATASET_PROFILE = f"""
SELECT ingest_path, count(*) AS row_count,
    min(event_time) AS period_start, max(event_time) AS period_end,
    count(*) FILTER (is_fraud = 1) AS fraud_rows, row_count - fraud_rows AS non_fraud_rows,
    avg(is_fraud) AS fraud_rate,
    {", ".join(f"count(*) FILTER ({name} IS NULL OR isnan({name})) AS {name}_nulls" for name in FEATURES)}
FROM ({_TRANSACTIONS_WITH_FEATURES}) GROUP BY ingest_path
"""

TRAINING_SUMMARY = f"""
SELECT '20210110T000000Z' AS run_id,
    count(*) FILTER (trains) AS training_rows, count(*) FILTER (NOT trains) AS evaluation_rows,
    min(event_time) FILTER (trains) AS training_start,
    max(event_time) FILTER (trains) AS training_end,
    min(event_time) FILTER (NOT trains) AS evaluation_start,
    max(event_time) FILTER (NOT trains) AS evaluation_end,
    count(*) FILTER (trains AND is_fraud = 1) AS training_fraud_rows,
    count(*) FILTER (trains AND is_fraud = 0) AS training_non_fraud_rows,
    avg(is_fraud) FILTER (trains) AS training_fraud_rate,
    avg(is_fraud) FILTER (NOT trains) AS evaluation_fraud_rate,
    training_non_fraud_rows / nullif(training_fraud_rows, 0) AS scale_pos_weight,
    count(DISTINCT (trains, is_fraud)) = 4 AS trainable,
    {FEATURE_NAMES} AS features, [0.3, 0.5, 0.7]::DOUBLE[] AS thresholds_reported
FROM (SELECT *, ingest_path = 'batch' AS trains FROM silver_transactions)
"""

LABEL_DRIFT = """
SELECT avg(is_fraud) FILTER (ingest_path = 'batch') AS train_fraud_rate,
    avg(is_fraud) FILTER (ingest_path = 'streaming') AS eval_fraud_rate,
    eval_fraud_rate - train_fraud_rate AS absolute_change
FROM silver_transactions
"""

FEATURE_DRIFT = f"""
SELECT feature, avg(before) AS train_mean, avg(after) AS eval_mean,
    (eval_mean - train_mean) / nullif(train_mean, 0) * 100 AS mean_change_pct,
    median(before) AS train_median, median(after) AS eval_median,
    stddev_samp(before) AS train_std, stddev_samp(after) AS eval_std
FROM unnest({FEATURE_NAMES}) names (feature)
LEFT JOIN (
    SELECT feature, CASE ingest_path WHEN 'batch' THEN finite END AS before,
        CASE ingest_path WHEN 'streaming' THEN finite END AS after
    FROM ({FEATURE_VALUES})
) USING (feature)
GROUP BY feature
"""

MONTHLY_DRIFT = f"""
SELECT date_trunc('month', event_time)::DATE AS month_start, feature, count(finite) AS value_count,
    avg(finite) AS feature_mean, median(finite) AS feature_median,
    stddev_samp(finite) AS feature_std,
    (feature_mean - max(train_mean)) / nullif(max(train_mean), 0) * 100 AS mean_change_pct
FROM ({FEATURE_VALUES}) LEFT JOIN ({TRAINING_MEANS}) USING (feature)
WHERE event_time IS NOT NULL GROUP BY month_start, feature
"""
