"""DuckDB reference SQL for gain importance. Shapley values are tested against their definition."""

from tillwatch.queries.datasets_sql import FEATURE_NAMES
from tillwatch.queries.inputs import PINNED_RUN_ID

GAIN_IMPORTANCE = f"""
SELECT feature, count(gain) AS split_count, coalesce(avg(gain), 0) AS mean_gain,
    coalesce(mean_gain / nullif(sum(mean_gain) OVER (), 0), 0) AS importance
FROM unnest({FEATURE_NAMES}) names (feature)
LEFT JOIN (
    SELECT unnest(left_children) AS low, unnest(split_indices) AS place, unnest(gains) AS gain
    FROM model_trees WHERE run_id = '{PINNED_RUN_ID}'
) ON low <> -1 AND feature = {FEATURE_NAMES}[place + 1]
GROUP BY feature
"""
