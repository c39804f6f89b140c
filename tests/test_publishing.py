"""Tests for publishing scores to Gold, including that failed jobs publish nothing."""

import math
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import builders
from tests.builders import (
    request_body,
    silver_row,
    stored_score,
    decision_stump,
    values,
)
from tests.spark_stages import with_read_counter
from tillwatch.operators import reports, scoring
from tillwatch.plans import promotion, publishing, serving
from tillwatch.queries import inputs
from tillwatch.queries.serving import publish_serving_layer
from tillwatch.schemas import GOLD_COLUMNS
from tillwatch.sources import gold
from tillwatch.sources.lake import Lake
from tillwatch.validation import ContractError

LOW = 1 / (1 + math.exp(2))
HIGH = 1 / (1 + math.exp(-2))


@pytest.fixture(scope="module")
def transactions(spark):
    return builders.silver(spark, [silver_row(1), silver_row(2, amt=500.0, is_fraud=1)])


@pytest.fixture(scope="module")
def registry(spark):
    leaves = {
        "good": (-2, 2),
        "bolder": (-3, 3),
        "backwards": (2, -2),
        "broken": (0, math.nan),
    }
    runs = [
        builders.run_row(name, model_version=name) for name in (*leaves, "treeless")
    ]
    trees = [
        builders.tree_rows(run, [decision_stump("amt", 100, *leaves[run])])[0]
        for run in leaves
    ]
    return builders.build_registry(spark, runs, trees)


def list_parquet_files(lake, table):
    return set(Path(lake.path(table)).rglob("*.parquet"))


@pytest.mark.parametrize(
    ("run_id", "reason"), [("treeless", "missing_model"), ("new", "0 times")]
)
def test_registry_rejects_invalid_runs(registry, run_id, reason):
    with pytest.raises(ContractError, match=reason):
        registry.open(run_id)


def test_gold_contract_requires_exact_columns(transactions, amount_model):
    gold_df = scoring.gold_rows(transactions, amount_model)
    assert len(set(GOLD_COLUMNS)) == 32 and "cc_num" not in GOLD_COLUMNS
    for invalid_df, expected_error in (
        (gold_df.drop("zip"), "lacks required columns: zip"),
        (gold_df.select("*", "zip"), "repeats columns: zip"),
        (gold_df.withColumn("cc_num", F.lit("0")), "must not publish: cc_num"),
    ):
        with pytest.raises(ContractError, match=expected_error):
            scoring.enforce_gold_contract(invalid_df)


def test_failed_validation_leaves_gold_unchanged(lake, transactions, registry):
    before = publishing.replace_scores(
        lake, transactions, registry.open("good")
    ).collect()
    publishing.backfill_scores(lake, transactions, registry.open("good"))
    broken_model = registry.open("broken")
    for job in (
        lambda: publishing.replace_scores(lake, transactions, broken_model),
        lambda: publishing.upsert_scores(lake, transactions, broken_model),
        lambda: publishing.backfill_scores(lake, transactions, broken_model),
        lambda: publishing.rehearse_scoring(transactions, broken_model),
    ):
        with pytest.raises(ContractError, match="not within 0 to 1"):
            job()
    assert sorted(gold.read_scores(lake).collect()) == sorted(before)
    assert values(gold.read_log(lake), "action", "row_count", "flagged_rows") == [
        ("replace", 2, 1)
    ]
    assert lake.spark.read.parquet(lake.path(gold.POPULATION_SCORES)).count() == 2


def test_earlier_release_can_be_restored(lake, transactions, registry):
    publishing.replace_scores(lake, transactions, registry.open("good"))
    first_release_id = gold.current_release(lake).release_id
    publishing.replace_scores(lake, transactions.limit(1), registry.open("bolder"))
    assert values(gold.read_scores(lake), "model_version") == ["bolder"]
    gold.restore(lake, first_release_id)
    assert values(gold.read_scores(lake), "model_version") == ["good", "good"]
    with pytest.raises(ContractError, match="never published"):
        gold.restore(lake, "unknown")


def test_upsert_is_idempotent(spark, lake, transactions, amount_model):
    existing_df = builders.gold(
        spark, [stored_score(2, 0.01, city="Old"), stored_score(3, 0.6)]
    )
    publishing.import_scores(lake, existing_df)
    upserted_df = publishing.upsert_scores(lake, transactions, amount_model)
    assert values(
        upserted_df, "event_id", "change_type", "city", "fraud_probability"
    ) == [
        ("e00001", "inserted", "Faketon", pytest.approx(LOW)),
        ("e00002", "updated", "Faketon", pytest.approx(HIGH)),
        ("e00003", "kept", "Faketon", 0.6),
    ]
    publishing.upsert_scores(lake, transactions, amount_model)
    assert values(gold.read_scores(lake), *GOLD_COLUMNS) == values(
        upserted_df, *GOLD_COLUMNS
    )
    log_columns = (
        "version",
        "model_run_id",
        "inserted_rows",
        "updated_rows",
        "kept_rows",
    )
    assert values(gold.read_log(lake), *log_columns)[1:] == [
        (2, "r1", 1, 1, 1),
        (3, "r1", 0, 2, 1),
    ]


def test_refresh_rewrites_only_changed_partitions_and_is_idempotent(
    spark, lake, amount_model
):
    days = [datetime(2020, 12, 1), datetime(2020, 12, 2), None]
    scores = [
        stored_score(n, 0.9, event_time=day, state="QB") for n, day in enumerate(days)
    ]
    initial_release = publishing.import_scores(lake, builders.gold(spark, scores))
    files_before = set(publishing.refresh_overview(lake).inputFiles())

    rows = [silver_row(3 * n, event_time=day) for n, day in enumerate(days)]
    incoming_df = builders.silver(spark, rows)
    overview_df = publishing.score_new_transactions(lake, incoming_df, amount_model)
    assert values(overview_df, "transaction_date", "state", "refreshed") == [
        (None, "QA", True),
        (None, "QB", True),
        (date(2020, 12, 1), "QB", False),
        (date(2020, 12, 2), "QA", True),
        (date(2020, 12, 2), "QB", True),
    ]
    rebuilt_df = reports.overview(gold.read_scores(lake))
    assert values(overview_df, *rebuilt_df.columns) == values(
        rebuilt_df, *rebuilt_df.columns
    )
    unchanged_files = files_before & set(overview_df.inputFiles())
    assert [Path(file).parent.name for file in unchanged_files] == ["day=2020-12-01"]

    gold_files = list_parquet_files(lake, "gold")
    rerun_df = publishing.score_new_transactions(lake, incoming_df, amount_model)
    assert (
        rerun_df.filter("refreshed").isEmpty()
        and list_parquet_files(lake, "gold") == gold_files
    )

    gold.restore(lake, initial_release.release_id)
    assert values(gold.read_scores(lake), "state") == ["QB"] * 3
    assert values(publishing.refresh_overview(lake), "state") == ["QB"] * 3


def test_upsert_rewrites_only_affected_partitions(spark, lake, amount_model):
    scores = [
        stored_score(n, event_time=datetime(2020, 12, n % 10)) for n in (1, 2, 12, 3)
    ]
    publishing.import_scores(lake, builders.gold(spark, scores))
    files_before = set(gold.read_scores(lake).inputFiles())
    updates_df = builders.silver(
        spark, [silver_row(2, event_time=datetime(2020, 12, 3))]
    )
    merged_df = publishing.upsert_scores(lake, updates_df, amount_model)
    assert [
        (row.event_time.day, row.change_type)
        for row in merged_df.sort("event_id").collect()
    ] == [
        (1, "kept"),
        (3, "updated"),
        (3, "kept"),
        (2, "kept"),
    ]
    unchanged_files = files_before & set(merged_df.inputFiles())
    assert [Path(file).parent.name for file in unchanged_files] == ["day=2020-12-01"]


def test_empty_input_or_duplicate_rows_leave_gold_unchanged(
    lake, transactions, amount_model
):
    before = sorted(
        publishing.replace_scores(lake, transactions, amount_model).collect()
    )
    for job, invalid_df, expected_error in (
        (publishing.replace_scores, transactions.limit(0), "no rows"),
        (publishing.replace_scores, transactions.union(transactions), "repeated"),
        (publishing.upsert_scores, transactions.union(transactions), "repeated"),
    ):
        with pytest.raises(ContractError, match=expected_error):
            job(lake, invalid_df, amount_model)
    assert (
        sorted(serving.open_view(lake, "transaction_investigation").collect()) == before
    )
    publishing.replace_scores(
        lake, transactions.limit(0), amount_model, allow_empty=True
    )
    assert gold.read_scores(lake).isEmpty()


def test_release_is_validated_and_counted_in_one_pass(spark, lake, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    read_folders = Lake.read_folders
    monkeypatch.setattr(
        Lake,
        "read_folders",
        lambda *args: with_read_counter(read_folders(*args), rows_read),
    )
    release = publishing.import_scores(
        lake, builders.gold(spark, map(stored_score, range(5)))
    )
    assert release.row_count == rows_read.value == 5


@pytest.mark.parametrize("ids", [["a", None], [None, None], ["a", "a"], ["", ""]])
def test_rejects_missing_or_duplicate_ids_across_partitions(spark, lake, ids):
    days = [datetime(2020, 12, 1), None]
    scores = [
        stored_score(event_id=event_id, event_time=day)
        for event_id, day in zip(ids, days)
    ]
    with pytest.raises(ContractError, match="missing or repeated"):
        publishing.import_scores(lake, builders.gold(spark, scores))
    assert gold.current_release(lake).version == 0


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_release_records_row_counts_per_partition(
    spark, lake, monkeypatch, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(F, "xxhash64", F.length)
    scores = [
        stored_score(1, 0.9),
        stored_score(2),
        stored_score(3, 0.9, event_time=None),
    ]
    release = publishing.import_scores(lake, builders.gold(spark, scores))
    daily_counts = [
        (part.day, part.row_count, part.flagged_rows) for part in release.parts
    ]
    assert (
        daily_counts == [("2020-12-03", 2, 1), ("undated", 1, 1)]
        and release.inserted_rows == 3
    )


def test_rows_are_sorted_by_day_within_partitions_before_write(
    spark, lake, monkeypatch
):
    def fake_append(_lake, _table, df, _partition_by):
        written_rows.extend(df.select(F.spark_partition_id(), "day").collect())

    written_rows = []
    monkeypatch.setattr(Lake, "append", fake_append)
    scores = [
        stored_score(n, event_time=datetime(2020, 12, 1 + n % 20)) for n in range(40)
    ]
    gold.write_by_day(
        lake, gold.SCORES, builders.gold(spark, scores), F.col("event_time")
    )
    assert len(written_rows) == 40 and written_rows == sorted(written_rows)


def test_backfill_is_idempotent_and_preserves_other_runs(lake, transactions, registry):
    for run_id in ("good", "bolder", "good"):
        scores_df = publishing.backfill_scores(
            lake, transactions, registry.open(run_id)
        )
        assert values(scores_df, "model_run_id") == [run_id] * 2
    assert lake.spark.read.parquet(lake.path(gold.POPULATION_SCORES)).count() == 4


def test_rejected_requests_are_stored_without_payloads(spark, lake, amount_model):
    bodies = {
        "plain": request_body(amt=100),
        "offset": request_body(amt="1e2", event_time="2020-12-03T10:15:00+08:00"),
        "wrong": request_body(amt=-5, cc_num="0999"),
        "unborn": request_body(dob="2020-12-03T10:15:00"),
        "ancient": request_body(dob="1800-01-01"),
        "not a number": request_body(amt=math.nan),
    }
    requests_df = spark.createDataFrame(
        list(bodies.items()) * 2, "request_id string, body string"
    )
    offset, plain = sorted(
        publishing.answer_requests(lake, requests_df, amount_model).collect()
    )
    assert offset[1:] == plain[1:] == (pytest.approx(HIGH), 1, "High", "v1", "r1", 0.5)
    assert dict(spark.read.parquet(lake.path(gold.REJECTED_REQUESTS)).collect()) == {
        "wrong": ["amt", "extra_field"],
        "unborn": ["dob_order"],
        "ancient": ["age_limit"],
        "not a number": ["body"],
    }


@pytest.mark.parametrize(
    ("candidate", "published", "objection"),
    [
        ("bolder", "bolder", ""),
        ("backwards", "good", "roc_auc falls"),
        ("treeless", "good", "missing_model"),
        ("broken", "good", "not within 0 to 1"),
    ],
)
def test_candidate_is_promoted_only_if_checks_pass(
    spark, lake, transactions, registry, candidate, published, objection
):
    existing_df = builders.gold(
        spark, [stored_score(1, model_version="other"), stored_score(9)]
    )
    publishing.import_scores(lake, existing_df)
    decisions_df = promotion.promote_or_roll_back(
        lake, transactions, registry, "good", candidate
    )
    assert values(decisions_df, "role", "run_id") == [
        ("baseline", "good"),
        ("candidate", candidate),
    ]
    decision = decisions_df.first()
    assert decision.decision == ("rolled_back" if objection else "promoted")
    assert (
        objection in " ".join(decision.objections)
        and decision.published_run_id == published
    )
    versions = values(gold.read_scores(lake), "event_id", "model_version")
    assert versions == [("e00001", published), ("e00002", published), ("e00009", "v1")]
    assert spark.read.parquet(lake.path(promotion.DECISIONS)).count() == 2


def test_candidate_is_not_promoted_without_evaluation_data(spark, lake, registry):
    empty_df = builders.silver(spark, [])
    decisions_df = promotion.promote_or_roll_back(
        lake, empty_df, registry, "good", "bolder"
    )
    assert values(decisions_df, "decision", "gold_rows") == [("rolled_back", 0)] * 2


@pytest.mark.parametrize("was_approved", [True, False])
def test_rollback_removes_all_candidate_rows(
    spark, lake, transactions, registry, was_approved
):
    if was_approved:
        publishing.import_scores(lake, builders.gold(spark, [stored_score(8)]))
    other_transactions_df = builders.silver(spark, [silver_row(8), silver_row(9)])
    publishing.upsert_scores(lake, other_transactions_df, registry.open("backwards"))
    promotion.promote_or_roll_back(lake, transactions, registry, "good", "backwards")
    assert (
        values(gold.read_scores(lake), "model_version")
        == ["good"] * 2 + ["v1"] * was_approved
    )


def test_named_views_expose_latest_release_to_other_sessions(
    spark, lake, transactions, registry
):
    def read_view(name):
        return serving.open_view(Lake(spark.newSession(), lake.root), name)

    serving.define_views(lake)
    serving.define_views(lake, {"versions": "SELECT 'replaced below' AS model_version"})
    serving.define_views(
        lake, {"versions": "SELECT DISTINCT model_version FROM {scores}"}
    )
    assert read_view("executive_overview").isEmpty()
    for run_id in ("backwards", "good"):
        publishing.replace_scores(lake, transactions, registry.open(run_id))
        assert values(read_view("versions"), "model_version") == [run_id]
    assert tuple(read_view("transaction_investigation").columns) == GOLD_COLUMNS
    assert read_view("executive_overview").first().flagged_transaction_value == 500
    with pytest.raises(ContractError, match="no view"):
        read_view("unknown")


def test_serving_layer_reflects_each_release(spark, small_data_dir):
    view_stats = {
        row[:2]: row for row in publish_serving_layer(spark, small_data_dir).collect()
    }
    assert len(view_stats) == 12
    transactions_df = inputs.later_transactions(spark, small_data_dir)
    for release_no, run_id in enumerate(
        (inputs.PINNED_RUN_ID, inputs.CANDIDATE_RUN_ID), 1
    ):
        scores = scoring.score(
            transactions_df, inputs.model(spark, small_data_dir, run_id)
        ).collect()
        probabilities = [row.fraud_probability for row in scores]
        fraud_scores = [row.fraud_probability for row in scores if row.is_fraud]
        true_positives = [
            score >= threshold
            for score in fraud_scores
            for threshold in (0.5, 0.3, 0.5, 0.7)
        ]
        totals = {
            "transaction_investigation": pytest.approx(sum(probabilities)),
            "executive_overview": sum(row.predicted_fraud for row in scores),
            "classifier_metrics": sum(true_positives),
            "shap_feature_importance": None,
        }
        assert {
            name: view_stats[release_no, name].control_total for name in totals
        } == totals
    unchanged_views = {
        "anomaly_metrics": 1,
        "pipeline_health": 1,
        "shap_feature_importance": 11,
    }
    for name, row_count in unchanged_views.items():
        assert (
            view_stats[1, name][1:] == view_stats[2, name][1:]
            and view_stats[1, name].row_count == row_count
        )


def test_omitted_filter_matches_all_rows_and_empty_filter_matches_none(spark):
    scores_df = builders.gold(
        spark, [stored_score(1, 0.9), stored_score(2, 0.1, state=None)]
    )

    def count_matching(**filters):
        return reports.headline_metrics(scores_df, reports.Filters(**filters)).first()[
            0
        ]

    assert (count_matching(), count_matching(state=[])) == (2, 0)
    assert count_matching(state=["QA"]) == count_matching(predicted_fraud=[0]) == 1
