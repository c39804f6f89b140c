"""Serving-layer queries over the stored scores for dashboards and analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.numbers import total
from tillwatch.operators import periods, reports
from tillwatch.operators.reports import Filters
from tillwatch.plans import end_to_end, serving
from tillwatch.queries import inputs
from tillwatch.session import local_table
from tillwatch.sources.lake import Lake
from tillwatch.sources.tables import Work

# Column summed for each view's control total, a quick check of which release is being served.
CONTROL_COLUMNS = {
    "transaction_investigation": "fraud_probability",
    "executive_overview": "flagged_transaction_count",
    "classifier_metrics": "true_positive",
    "anomaly_metrics": "evaluation_rows",
    "pipeline_health": "rows_valid",
    "shap_feature_importance": None,
}
_CONTROL_SCHEMA = (
    "release_no int, view_name string, row_count bigint, column_names array<string>,"
    " control_total double"
)

# Default filters for the investigation table: flagged online purchases in three states.
ONLINE_WATCHLIST = Filters(
    state=("QA", "QB", "QC"),
    category=("bazaar_net", "apparel_net", "gadgets_net"),
    risk_band=("Medium", "High"),
    predicted_fraud=(1,),
)


def transaction_investigation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all scored transactions with their details, features, class and risk band."""
    scores = inputs.read_stored_gold(spark, data_dir)
    return serving.standard_view(spark, "transaction_investigation", scores=scores)


def executive_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, value, flagged transactions and known fraud by day and state."""
    scores = inputs.read_stored_gold(spark, data_dir)
    return serving.standard_view(spark, "executive_overview", scores=scores)


def filtered_investigation(
    spark: SparkSession, data_dir: str, filters: Filters = ONLINE_WATCHLIST
) -> DataFrame:
    """Return the investigation table of all transactions matching the filters."""
    return reports.investigation_table(
        inputs.read_stored_gold(spark, data_dir), filters
    )


def display_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and display-formatted category, merchant, amount and probability."""
    return reports.format_for_display(inputs.read_stored_scores(spark, data_dir))


def kpi_cards(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Return KPIs for the transactions matching the filters (all transactions by default)."""
    return reports.headline_metrics(inputs.read_stored_gold(spark, data_dir), filters)


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count and total value by transaction date."""
    return reports.daily_volume(inputs.read_stored_scores(spark, data_dir))


def flagged_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by flagged transaction count."""
    return reports.flagged_by_state(inputs.read_stored_gold(spark, data_dir))


def merchant_review_queue(
    spark: SparkSession, data_dir: str, length: int = 10
) -> DataFrame:
    """Return each merchant's highest-risk flagged transactions and its total flagged count."""
    return reports.merchant_queues(inputs.read_stored_gold(spark, data_dir), length)


def publish_serving_layer(
    spark: SparkSession,
    data_dir: str,
    first_run_id: str = inputs.PINNED_RUN_ID,
    second_run_id: str = inputs.CANDIDATE_RUN_ID,
) -> DataFrame:
    """Release two models and return the views' control totals, read in a new session after each."""
    lake = Lake.scratch(spark, "serving")
    silver = inputs.silver(spark, data_dir, Work.HEAVY)
    first_model, second_model = (
        inputs.model(spark, data_dir, run_id)
        for run_id in (first_run_id, second_run_id)
    )
    batch = inputs.bronze_batch(spark, data_dir)
    messages = inputs.messages(spark, data_dir)
    end_to_end.publish_serving_layer(
        lake, batch, messages, silver, first_model, inputs.RUN_TIME
    )
    control_totals = _compute_control_totals(
        Lake(spark.newSession(), lake.root), release_no=1
    )
    end_to_end.release_model(lake, periods.evaluation_rows(silver), second_model)
    control_totals += _compute_control_totals(
        Lake(spark.newSession(), lake.root), release_no=2
    )
    return local_table(spark, control_totals, _CONTROL_SCHEMA)


def _compute_control_totals(lake: Lake, release_no: int) -> list[dict]:
    def summarize_view(name: str, control_col: str | None) -> dict:
        view = serving.open_view(lake, name)
        control_total = (total(control_col) if control_col else F.lit(None)).cast(
            "double"
        )
        metrics = view.agg(
            F.count("*").alias("row_count"), control_total.alias("control_total")
        )
        metadata = {
            "release_no": release_no,
            "view_name": name,
            "column_names": view.columns,
        }
        return metadata | metrics.first().asDict()

    return [
        summarize_view(name, control_col)
        for name, control_col in CONTROL_COLUMNS.items()
    ]
