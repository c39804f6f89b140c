"""CLI subcommands. Function names, docstrings and parameters define their names, help and options."""

from __future__ import annotations

import csv
import sys
from datetime import datetime
from itertools import chain

from pyspark.sql import DataFrame

from tillwatch import schemas
from tillwatch.cli.workspace import Workspace
from tillwatch.operators import anomalies as anomaly_reports
from tillwatch.operators import (
    features,
    metrics,
    periods,
    profiles,
    reconciliation,
    reports,
    scoring,
)
from tillwatch.operators.anomalies import ForestParameters
from tillwatch.operators.boosting import BoostingParameters
from tillwatch.plans import (
    compaction,
    end_to_end,
    evaluation,
    gating,
    landing,
    promotion,
    publishing,
    serving,
    training,
)
from tillwatch.plans.parity import ParityOptions, check_parity, recorded_run_id
from tillwatch.sources import gold, silver, storage, text_files
from tillwatch.streaming import capture, event_path, horizon, monitors
from tillwatch.streaming import gate as feed_gate
from tillwatch.validation import ContractError


def land(work: Workspace, files: str | None) -> None:
    """Load raw CSV records into Bronze and quarantine malformed lines."""
    print(
        f"{landing.land_records(work.lake, work.lines(files)).count()} records landed"
    )


def split(work: Workspace, files: str | None, cutoff: datetime) -> None:
    """Split raw records at the cutoff into historical, streaming and undated sets."""
    split_df = landing.split_records(work.lake, work.lines(files), cutoff)
    _show(split_df.groupBy("ingest_path").count())


def publish_events(
    work: Workspace, files: str | None, cutoff: datetime, run_time: datetime
) -> None:
    """Write an event envelope for each raw record at or after the cutoff."""
    landing.publish_events(work.lake, work.lines(files), cutoff, run_time)
    print(f"envelopes written to {work.lake.path(landing.OUTBOX)}")


def capture_files(work: Workspace, envelopes: str) -> None:
    """Overwrite the Bronze events from a directory of JSON Lines files."""
    landing.capture_envelope_files(work.lake, envelopes)


def capture_feed(
    work: Workspace, feed: str, json_lines: bool, every: str | None
) -> None:
    """Append a feed's JSON messages to Bronze, resuming from the last checkpoint."""
    capture.capture_feed(work.lake, _read_message_stream(work, feed, json_lines), every)


def ingest(
    work: Workspace, files: str | None, cutoff: datetime, run_time: datetime
) -> None:
    """Ingest CSV files via the batch and streaming paths, validate them and load Silver."""
    _show(end_to_end.ingest_files(work.lake, work.lines(files), cutoff, run_time))


def gate(work: Workspace, stream_only: bool, run_time: datetime) -> None:
    """Rebuild Silver and quarantine from Bronze."""
    batch = None if stream_only else work.batch()
    _show(gating.rebuild_silver(work.lake, batch, work.messages(), run_time))


def merge(work: Workspace, files: str | None, load_id: str, run_time: datetime) -> None:
    """Merge new events from an incremental load into Silver."""
    work.adopt_silver()
    gating.merge_delivery(work.lake, work.messages(files), load_id, run_time)
    audit_df = silver.read_load_audit(work.lake)
    _show(audit_df.filter(audit_df.load_id == load_id))


def compact(work: Workspace, rows_per_file: int) -> None:
    """Compact small files in Silver and quarantine into fewer, larger files."""
    compaction.compact_silver(work.lake, rows_per_file)


def gate_feed(
    work: Workspace,
    feed: str,
    json_lines: bool,
    score_run_id: str | None,
    alert_run_id: str | None,
    every: str | None,
) -> None:
    """Validate a feed from the last checkpoint, load Silver and update daily quality metrics."""
    callbacks = [feed_gate.update_daily_quality]
    if alert_run_id:
        callbacks.append(feed_gate.raise_alerts(work.model(alert_run_id)))
    if score_run_id:
        callbacks.append(feed_gate.append_to_gold(work.model(score_run_id)))
        work.adopt_gold()
    work.adopt_silver()
    feed_gate.validate_feed(
        work.lake, _read_message_stream(work, feed, json_lines), callbacks, every
    )
    _show(
        feed_gate.read_daily_quality(work.lake).orderBy("arrival_date", ascending=False)
    )


def stream_events(work: Workspace, files: str | None, cutoff: datetime) -> None:
    """Publish, capture and validate new records in three checkpointed streams."""
    event_path.process_available(work.lake, work.line_stream(files), cutoff)
    _show(silver.read_load_audit(work.lake).orderBy("run_time", ascending=False))


def deduplicate_feed(
    work: Workspace, feed: str, json_lines: bool, remember_for: str, every: str | None
) -> None:
    """Deduplicate a feed's events within a watermark to keep state bounded."""
    messages = _read_message_stream(work, feed, json_lines)
    horizon.deduplicate_within_horizon(work.lake, messages, remember_for, every)


def watch_lag(work: Workspace, feed: str, json_lines: bool, every: str | None) -> None:
    """Monitor the lag between purchase time and send time for a feed's events."""
    hourly_lag_df = monitors.maintain_lag_metrics(
        work.lake, _read_message_stream(work, feed, json_lines), every=every
    )
    _show(hourly_lag_df.orderBy("hour_start", ascending=False))


def watch_drift(work: Workspace, feed: str, every: str | None) -> None:
    """Monitor daily feature means in a feed of Silver rows against the training baseline."""
    stream_df = periods.evaluation_rows(
        storage.stream_files(work.lake.spark, feed, schemas.SILVER)
    )
    baseline = profiles.training_means(work.silver())
    drift_df = monitors.maintain_drift_metrics(work.lake, stream_df, baseline, every)
    _show(drift_df.orderBy("transaction_date", "feature", ascending=[False, True]))


def watch_overview(work: Workspace, feed: str, every: str | None) -> None:
    """Incrementally update the overview by date and state from a feed of published scores."""
    stream_df = storage.stream_files(work.lake.spark, feed, schemas.PUBLISHED_SCORES)
    overview_df = monitors.maintain_overview(
        work.lake, scoring.to_gold_schema(stream_df), every
    )
    _show(overview_df.orderBy("transaction_date", "state", ascending=[False, True]))


def profile(work: Workspace) -> None:
    """Profile the training and evaluation sets and report feature quality."""
    _show(profiles.dataset_profile(work.silver()))
    _show(features.feature_quality(features.feature_table(work.silver())))


def drift(work: Workspace) -> None:
    """Report feature and label drift between the training and evaluation periods."""
    _show(profiles.feature_drift(work.silver()))
    _show(profiles.label_drift(work.silver()))


def train(work: Workspace, trees: int, seed: int, run_time: datetime) -> None:
    """Train the classifier on historical data and save it as a new run."""
    parameters = BoostingParameters(trees=trees, seed=seed)
    run = training.train_classifier(work.lake, work.silver(), run_time, parameters)
    _show(
        metrics.classifier_metrics(
            run.predictions.withColumnRenamed("y_true", "is_fraud")
        )
    )
    print(f"saved as run {run.model.run_id}")


def backtest(work: Workspace, months: int, trees: int, seed: int) -> None:
    """Backtest the classifier on each of the most recent months, training only on earlier data."""
    _show(
        training.backtest(
            work.silver(), months, BoostingParameters(trees=trees, seed=seed)
        )
    )


def anomalies(work: Workspace, seed: int, saved_forest: bool) -> None:
    """Fit the isolation forest on historical data, then save and report evaluation set scores."""
    if not saved_forest:
        evaluation.refit_forest(work.lake, work.silver(), ForestParameters(seed=seed))
    scored_df = evaluation.publish_anomalies(work.lake, work.silver())
    _show(evaluation.publish_anomaly_metrics(work.lake, scored_df))
    _show(anomaly_reports.score_summary(scored_df))
    _show(anomaly_reports.get_top_anomalies(scored_df))


def explain(work: Workspace, run_id: str) -> None:
    """Explain a saved model's predictions on a sample of the evaluation set."""
    explanation = training.explain_model(work.lake, work.silver(), work.model(run_id))
    for report_df in vars(explanation).values():
        _show(report_df.orderBy("rank"))


def score(
    work: Workspace, run_id: str, dry_run: bool, strict: bool, allow_empty: bool
) -> None:
    """Score the evaluation set with a saved model and overwrite Gold."""
    model = work.model(run_id)
    eval_df = work.later_transactions()
    if strict:
        features.require_scorable(eval_df)
    if dry_run:
        _show(publishing.rehearse_scoring(eval_df, model).orderBy("measure", "label"))
    else:
        published_df = publishing.replace_scores(work.lake, eval_df, model, allow_empty)
        _show_decisions(published_df)
        _show(scoring.get_top_risk_rows(reports.investigation_table(published_df), 10))


def upsert(work: Workspace, run_id: str) -> None:
    """Score the evaluation set with a saved model and upsert the scores into Gold."""
    model = work.model(run_id)
    eval_df = work.later_transactions()
    work.adopt_gold()
    merged_df = publishing.upsert_scores(work.lake, eval_df, model)
    _show(merged_df.groupBy("change_type").count())


def refresh(work: Workspace, run_id: str) -> None:
    """Score only the evaluation rows missing from Gold and refresh their dates in the overview."""
    model = work.model(run_id)
    work.adopt_gold()
    overview_df = publishing.score_new_transactions(
        work.lake, work.later_transactions(), model
    )
    _show(overview_df.filter("refreshed").orderBy("transaction_date", "state"))


def backfill(work: Workspace, run_id: str) -> None:
    """Backfill scores for all transactions, including historical ones, with a saved model."""
    _show_decisions(
        publishing.backfill_scores(work.lake, work.silver(), work.model(run_id))
    )


def answer(work: Workspace, run_id: str) -> None:
    """Score valid requests and quarantine invalid ones."""
    model = work.model(run_id)
    requests_df = work.table("scoring_requests")
    _show_decisions(publishing.answer_requests(work.lake, requests_df, model))


def publish_metrics(work: Workspace, run_id: str, classifier_only: bool) -> None:
    """Overwrite the Gold metric tables."""
    model = work.model(run_id)
    if classifier_only:
        scored_df = scoring.score(work.later_transactions(), model)
        _show(evaluation.publish_classifier_metrics(work.lake, scored_df))
    else:
        _show(evaluation.publish_all_metrics(work.lake, work.silver(), model))


def reconcile(work: Workspace, run_id: str) -> None:
    """Audit Gold and reconcile it against a saved model's scores without modifying any data."""
    rescored_df = scoring.gold_rows(work.later_transactions(), work.model(run_id))
    _show(reconciliation.audit_gold(work.gold()))
    _show(reconciliation.reconcile(work.gold(), rescored_df))


def parity(
    work: Workspace,
    run_id: str,
    expected_run_id: str | None,
    sample_size: int | None,
    seed: int,
    tolerance: float,
    allow_refused: bool,
) -> None:
    """Replay transactions as scoring requests and fail unless every response matches Gold."""
    expected_run_id = expected_run_id or recorded_run_id(work.lake)
    options = ParityOptions(
        expected_run_id, sample_size, seed, tolerance, stop_early=True
    )
    model = work.model(run_id)
    eval_df = work.later_transactions()
    summary_df = check_parity(work.lake, eval_df, work.gold(), model, options).summary
    _show(summary_df)
    result = summary_df.first()
    if not (result.answered_pass if allow_refused else result.overall_pass):
        raise ContractError(
            f"{result.mismatching_rows} of {result.tested_rows} answers do not match Gold,"
            f" and {result.refused_rows} requests were refused"
        )


def promote(work: Workspace, run_id: str, baseline_run_id: str) -> None:
    """Republish Gold with the candidate run if it passes baseline checks, else with the baseline."""
    eval_df = work.later_transactions()
    model_registry = work.registry()
    work.adopt_gold()
    _show(
        promotion.promote_or_roll_back(
            work.lake, eval_df, model_registry, baseline_run_id, run_id
        )
    )


def releases(work: Workspace, restore: str | None) -> None:
    """Show the Gold release history, optionally restoring an earlier release first."""
    if restore:
        gold.restore(work.lake, restore)
    _show(gold.read_log(work.lake).orderBy("version", ascending=False))


def rescore(work: Workspace, run_id: str, run_time: datetime) -> None:
    """Rebuild Silver, Gold and the overview from Bronze with a saved model."""
    model = work.model(run_id)
    overview_df = end_to_end.rescore_from_bronze(
        work.lake, work.batch(), work.messages(), model, run_time
    )
    _show(overview_df.orderBy("transaction_date", "state", ascending=[False, True]))


def retrain(work: Workspace, trees: int, seed: int, run_time: datetime) -> None:
    """Rebuild Silver from Bronze, train a new model on it and publish its scores."""
    parameters = BoostingParameters(trees=trees, seed=seed)
    end_to_end.retrain_from_bronze(
        work.lake, work.batch(), work.messages(), run_time, parameters
    )
    _show(serving.open_view(work.lake, "classifier_metrics"))


def define_views(work: Workspace) -> None:
    """Create or replace the serving view definitions in the lake."""
    serving.define_views(work.lake)
    print("\n".join(serving.read_view_definitions(work.lake)))


def sql(
    work: Workspace, statement: str, output: str | None, preview: int | None
) -> None:
    """Query the lake's serving views and print the full result as CSV or write it to Parquet."""
    serving.open_views(work.lake)
    result_df = work.lake.spark.sql(statement)
    if output:
        result_df.write.parquet(output)
    elif preview:
        result_df.show(preview, truncate=False)
    else:
        text_df = result_df.toDF(*map(str, range(len(result_df.columns))))
        text_df = text_df.select(
            *(text_df[name].cast("string") for name in text_df.columns)
        )
        csv.writer(sys.stdout).writerows(
            chain([result_df.columns], text_df.toLocalIterator())
        )


COMMANDS = (
    land,
    split,
    publish_events,
    capture_files,
    capture_feed,
    ingest,
    gate,
    merge,
    compact,
    gate_feed,
    stream_events,
    deduplicate_feed,
    watch_lag,
    watch_drift,
    watch_overview,
    profile,
    drift,
    train,
    backtest,
    anomalies,
    explain,
    score,
    upsert,
    refresh,
    backfill,
    answer,
    publish_metrics,
    reconcile,
    parity,
    promote,
    releases,
    rescore,
    retrain,
    define_views,
    sql,
)


def _read_message_stream(work: Workspace, feed: str, json_lines: bool) -> DataFrame:
    if json_lines:
        return text_files.stream_envelope_files(work.lake.spark, feed)
    return storage.stream_files(work.lake.spark, feed, schemas.BROKER_MESSAGES)


def _show_decisions(scored_df: DataFrame) -> None:
    _show(scoring.decision_counts(scored_df).orderBy("measure", "label"))


def _show(report_df: DataFrame) -> None:
    """Print all rows. Reports are summaries, so their size does not scale with the input."""
    report_df.show(2**31 - 2, truncate=False)
