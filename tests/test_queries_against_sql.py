"""Tests that every query expressible in SQL returns the same rows as its reference SQL."""

import pytest

from tests.side_by_side import started
from tests.sql_results import assert_same_rows, run_sql
from tillwatch.queries import (
    datasets,
    datasets_sql,
    evaluation,
    evaluation_sql,
    explanations,
    explanations_sql,
    ingestion,
    ingestion_sql,
    quality,
    quality_sql,
    reconciliation,
    reconciliation_sql,
    scoring,
    scoring_sql,
    serving,
    serving_sql,
    streams,
    streams_sql,
)

REFERENCE_SQL = {
    ingestion.land_batch_csv: ingestion_sql.DELIVERED_RECORDS,
    ingestion.malformed_source_lines: ingestion_sql.MALFORMED_LINES,
    ingestion.split_source_by_time: ingestion_sql.RECORD_PATHS,
    ingestion.event_ids: ingestion_sql.HISTORICAL_EVENT_IDS,
    ingestion.flatten_events: ingestion_sql.FLAT_EVENTS,
    ingestion.coerce_numbers: ingestion_sql.HISTORICAL_NUMBERS,
    ingestion.parse_times: ingestion_sql.HISTORICAL_TIMESTAMPS,
    ingestion.bronze_to_silver: ingestion_sql.ACCEPTED_TRANSACTIONS,
    ingestion.files_to_silver: ingestion_sql.DELIVERY_METRICS,
    ingestion.merge_into_silver: ingestion_sql.MERGED_TRANSACTIONS,
    quality.quarantine_records: quality_sql.QUARANTINED_RECORDS,
    quality.dq_run_metrics: quality_sql.RUN_METRICS,
    quality.stream_only_health: quality_sql.EVENT_RUN_METRICS,
    quality.rule_failure_counts: quality_sql.RULE_FAILURES,
    quality.dq_by_merchant: quality_sql.MERCHANT_METRICS,
    quality.replay_audit: quality_sql.REPLAYED_EVENTS,
    quality.event_id_audit: quality_sql.MISMATCHED_EVENT_IDS,
    datasets.transaction_features: datasets_sql.TRANSACTION_FEATURES,
    datasets.feature_quality_checks: datasets_sql.FEATURE_QUALITY,
    datasets.unscorable_transactions: datasets_sql.UNSCORABLE_TRANSACTIONS,
    datasets.prepare_ml_dataset: datasets_sql.DATASET_PROFILE,
    datasets.training_manifest: datasets_sql.TRAINING_SUMMARY,
    datasets.label_rate_drift: datasets_sql.LABEL_DRIFT,
    datasets.profile_feature_drift: datasets_sql.FEATURE_DRIFT,
    datasets.monthly_feature_drift: datasets_sql.MONTHLY_DRIFT,
    explanations.split_gain_importance: explanations_sql.GAIN_IMPORTANCE,
    scoring.validate_model_runs: scoring_sql.RUN_STATUSES,
    scoring.score_to_gold: scoring_sql.FRESH_GOLD,
    scoring.score_dry_run: scoring_sql.DECISION_COUNTS,
    scoring.score_full_population: scoring_sql.POPULATION_SCORES,
    scoring.top_risk_transactions: scoring_sql.RISKIEST_TRANSACTIONS,
    scoring.validate_requests: scoring_sql.REQUEST_VALIDATION_RESULTS,
    scoring.score_requests: scoring_sql.SCORING_RESPONSES,
    scoring.upsert_gold_scores: scoring_sql.UPSERTED_GOLD,
    scoring.refresh_overview_incrementally: scoring_sql.REFRESHED_OVERVIEW,
    scoring.bronze_to_overview: scoring_sql.OVERVIEW_FROM_BRONZE,
    evaluation.threshold_metrics: evaluation_sql.THRESHOLD_METRICS,
    evaluation.score_curve: evaluation_sql.SCORE_CURVE,
    evaluation.ranking_metrics: evaluation_sql.RANKING_METRICS,
    evaluation.ranking_metrics_by_category: evaluation_sql.RANKING_BY_CATEGORY,
    evaluation.classification_report: evaluation_sql.CLASS_REPORT,
    evaluation.threshold_for_capacity: evaluation_sql.CAPACITY_THRESHOLDS,
    evaluation.daily_model_monitoring: evaluation_sql.DAILY_MODEL_QUALITY,
    evaluation.publish_model_metrics: evaluation_sql.CLASSIFIER_METRICS,
    evaluation.served_threshold_curve: evaluation_sql.THRESHOLD_CURVE,
    evaluation.boosting_round_curve: evaluation_sql.LEARNING_CURVE,
    evaluation.evaluate_model_runs: evaluation_sql.RUN_COMPARISON,
    evaluation.risk_band_migration: evaluation_sql.BAND_MIGRATION,
    reconciliation.gold_contract_checks: reconciliation_sql.GOLD_AUDIT,
    reconciliation.unmatched_event_ids: reconciliation_sql.UNMATCHED_IDS,
    reconciliation.reconcile_scores: reconciliation_sql.SCORE_RECONCILIATION,
    reconciliation.replay_parity: reconciliation_sql.PARITY_DETAILS,
    reconciliation.parity_summary: reconciliation_sql.PARITY_VERDICT,
    reconciliation.release_parity: reconciliation_sql.RELEASE_REPLAYS,
    reconciliation.serving_path_parity: reconciliation_sql.SERVING_PATH_AGREEMENT,
    serving.transaction_investigation: serving_sql.STORED_GOLD,
    serving.executive_overview: serving_sql.OVERVIEW,
    serving.filtered_investigation: serving_sql.WATCHLIST,
    serving.display_forms: serving_sql.DISPLAY_VALUES,
    serving.kpi_cards: serving_sql.HEADLINE_METRICS,
    serving.daily_volume: serving_sql.DAILY_VOLUME,
    serving.flagged_by_state: serving_sql.FLAGGED_BY_STATE,
    serving.merchant_review_queue: serving_sql.MERCHANT_QUEUES,
    streams.stream_to_silver: streams_sql.ACCEPTED_EVENTS,
    streams.stream_restart_recovery: streams_sql.EVENT_DESTINATIONS,
    streams.stream_publish_capture_gate: streams_sql.DELIVERED_EVENT_OUTCOMES,
    streams.stream_to_gold: streams_sql.GOLD_WITH_NEW_EVENTS,
    streams.stream_dq_metrics: streams_sql.DAILY_FEED_QUALITY,
    streams.stream_fraud_alerts: streams_sql.FRAUD_ALERTS,
    streams.stream_ingestion_lag: streams_sql.HOURLY_LAG,
    streams.stream_executive_overview: serving_sql.OVERVIEW,
    streams.stream_feature_drift: streams_sql.DAILY_DRIFT,
}


@pytest.fixture(
    scope="module", params=["data_dir", "awkward_data_dir", "empty_data_dir"]
)
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, request, folder):
    tests = [test for test in request.session.items if test.module is request.module]
    queries = dict.fromkeys(test.callspec.params["query"] for test in tests)
    with started(
        spark, queries, lambda session, query: query(session, folder).toArrow()
    ) as futures:
        yield futures


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(folder, results, query):
    expected = run_sql(REFERENCE_SQL[query], folder)
    assert_same_rows(results[query].result(), expected)
