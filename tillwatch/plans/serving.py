"""SQL views for reporting.

Definitions are stored in the lake rather than a session or metastore, and reference tables through
``{table}`` placeholders. Opening a view binds these to the current table versions, so a reader
needs only the lake location and view name, and sees each new release without redefining the views.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwatch.schemas import GOLD_COLUMNS
from tillwatch.sources import gold, silver, versions
from tillwatch.sources.lake import Lake
from tillwatch.validation import ContractError

VIEW_DEFINITIONS_PATH = "serving/views"

# Anomaly detector metrics and their SQL types in the serving view.
ANOMALY_METRIC_TYPES = {
    "roc_auc": "double",
    "pr_auc": "double",
    "evaluation_rows": "bigint",
    "anomalies_detected": "bigint",
    "normal_transactions": "bigint",
    "anomaly_rate": "double",
    "normal_group_fraud_rate": "double",
    "anomaly_group_fraud_rate": "double",
}

_CLASSIFIER_METRICS_SCHEMA = (
    "metric_type string, threshold double, roc_auc double, pr_auc double, precision double,"
    " recall double, true_positive bigint, false_positive bigint, false_negative bigint,"
    " true_negative bigint"
)
_FEATURE_IMPORTANCE_SCHEMA = "feature string, mean_absolute_shap double, rank int"
_METRIC_ROWS_SCHEMA = "metric string, value double"

_TABLE_READERS = {
    "scores": gold.read_scores,
    "run_audit": silver.read_run_audit,
    **{
        name: partial(versions.read_table, table=table, schema=schema)
        for name, table, schema in (
            ("classifier_figures", gold.CLASSIFIER_METRICS, _CLASSIFIER_METRICS_SCHEMA),
            ("anomaly_figures", gold.ANOMALY_METRICS, _METRIC_ROWS_SCHEMA),
            ("importance", gold.FEATURE_IMPORTANCE, _FEATURE_IMPORTANCE_SCHEMA),
        )
    },
}

# Pivot the metrics into one row. Missing, NaN or unparseable values become null.
_ANOMALY_RECORD = ", ".join(
    f"max(try_cast(nanvl(try_cast(value AS double), NULL) AS {sql_type}))"
    f" FILTER (WHERE metric = '{name}') AS {name}"
    for name, sql_type in ANOMALY_METRIC_TYPES.items()
)

STANDARD_VIEWS = {
    "transaction_investigation": f"SELECT {', '.join(GOLD_COLUMNS)} FROM {{scores}}",
    "executive_overview": """
        SELECT CAST(event_time AS date) AS transaction_date, state,
            count(*) AS transaction_count,
            sum(amt) AS transaction_value,
            count_if(predicted_fraud = 1) AS flagged_transaction_count,
            coalesce(sum(amt) FILTER (WHERE predicted_fraud = 1), 0) AS flagged_transaction_value,
            avg(fraud_probability) AS average_fraud_probability,
            count_if(is_fraud = 1) AS actual_fraud_count
        FROM {scores} GROUP BY ALL""",
    "classifier_metrics": "SELECT * FROM {classifier_figures}",
    "threshold_curve": """
        SELECT threshold, precision, recall FROM {classifier_figures}
        WHERE metric_type = 'threshold_analysis' ORDER BY threshold""",
    "shap_feature_importance": "SELECT feature, mean_absolute_shap, rank FROM {importance}",
    "anomaly_metrics": f"SELECT {_ANOMALY_RECORD} FROM {{anomaly_figures}}",
    "pipeline_health": "SELECT * EXCEPT (run_date) FROM {run_audit}",
}


def define_views(lake: Lake, views: Mapping[str, str] = STANDARD_VIEWS) -> None:
    """Check that every view query resolves, then upsert the definitions by name."""
    for query in views.values():
        _run_view_query(lake, query)
    versions.commit_overwrite(
        lake, VIEW_DEFINITIONS_PATH, views={**read_view_definitions(lake), **views}
    )


def read_view_definitions(lake: Lake) -> Mapping[str, str]:
    """Return the lake's view definitions, falling back to the standard views if none are stored."""
    return (
        versions.read_latest(lake, VIEW_DEFINITIONS_PATH) or {"views": STANDARD_VIEWS}
    )["views"]


def open_view(lake: Lake, name: str) -> DataFrame:
    """Register the named view as a temp view over the current table versions and return it."""
    query = read_view_definitions(lake).get(name)
    if query is None:
        raise ContractError(f"the lake defines no view {name}")
    return _register_temp_view(lake.spark, name, _run_view_query(lake, query))


def open_views(lake: Lake) -> None:
    """Register every view defined in the lake as a temp view."""
    for name in read_view_definitions(lake):
        open_view(lake, name)


def standard_view(spark: SparkSession, name: str, **tables: DataFrame) -> DataFrame:
    """Register and return a standard view, binding its placeholders to the given DataFrames."""
    return _register_temp_view(spark, name, spark.sql(STANDARD_VIEWS[name], **tables))


def _run_view_query(lake: Lake, query: str) -> DataFrame:
    tables = {
        name: read(lake)
        for name, read in _TABLE_READERS.items()
        if f"{{{name}}}" in query
    }
    return lake.spark.sql(query, **tables)


def _register_temp_view(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    df.createOrReplaceTempView(name)
    return spark.table(name)
