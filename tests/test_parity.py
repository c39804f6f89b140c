"""Tests for parity checks between stored and replayed predictions."""

import math

import pytest
from pyspark.sql import functions as F

from tests import builders
from tests.builders import silver_row, stored_score, values
from tillwatch import schemas
from tillwatch.operators import reconciliation, scoring
from tillwatch.plans import parity
from tillwatch.plans.parity import ParityOptions, check_parity
from tillwatch.queries.reconciliation import spot_check_release
from tillwatch.validation import ContractError, row_checks


@pytest.fixture(scope="module")
def transactions(spark):
    return builders.silver(spark, [silver_row(n, amt=10.0 * n) for n in range(20)])


@pytest.fixture(scope="module")
def scores(transactions, amount_model):
    return scoring.gold_rows(transactions, amount_model)


def test_parity_passes_on_freshly_scored_gold_sample(
    lake, transactions, scores, amount_model
):
    options = ParityOptions("r1", sample_size=6, stop_early=True)
    result = check_parity(lake, transactions, scores, amount_model, options)
    summary = result.summary.first()
    assert (summary.overall_pass, summary.matched_event_ids, summary.class_match) == (
        True,
        20,
        6,
    )
    assert values(result.details, "gold_risk_band") == ["High"] * 3 + ["Low"] * 3


def test_mismatches_are_written_without_customer_fields(
    spark, lake, transactions, scores, amount_model
):
    def perturb(event_id, column, delta):
        return F.col(column) + F.when(F.col("event_id") == event_id, delta).otherwise(0)

    gold_df = scores.withColumn(
        "fraud_probability", perturb("e00001", "fraud_probability", 5e-7)
    )
    gold_df = gold_df.withColumn(
        "fraud_probability", perturb("e00002", "fraud_probability", 2e-6)
    )
    gold_df = gold_df.withColumn(
        "predicted_fraud", perturb("e00003", "predicted_fraud", 1)
    )
    check_parity(lake, transactions, gold_df, amount_model, ParityOptions("r1"))

    mismatches_df = spark.read.csv(
        lake.path(parity.evidence_table("r1", "mismatches")), header=True
    )
    assert values(mismatches_df, "event_id", "probability_match", "class_match") == [
        ("e00002", "false", "true"),
        ("e00003", "true", "false"),
    ]
    assert values(mismatches_df, "failed_checks") == [
        "class_match",
        "probability_match",
    ]
    assert not set(mismatches_df.columns) & set(schemas.TRANSACTION_FIELDS)
    summary = spark.read.json(lake.path(parity.evidence_table("r1", "summary"))).first()
    assert (
        summary.mismatching_rows == 2
        and not summary.overall_pass
        and not summary.answered_pass
    )
    assert (summary.expected_run_id, summary.tolerance, summary.tested_rows) == (
        "r1",
        1e-6,
        20,
    )


def test_prediction_from_unexpected_run_fails_run_id_check(
    lake, transactions, scores, amount_model
):
    result = check_parity(lake, transactions, scores, amount_model, ParityOptions("r2"))
    assert values(result.summary, "run_id_match", "probability_match") == [(0, 20)]


@pytest.mark.parametrize(
    ("stored", "problem"),
    [
        (stored_score(99), "no event id"),
        (stored_score(1, model_version="v0"), "not of v1"),
        (stored_score(1, model_threshold=0.4), "another decision threshold"),
    ],
)
def test_parity_fails_fast_on_unmet_preconditions(
    spark, lake, transactions, amount_model, stored, problem
):
    options = ParityOptions("r1", stop_early=True)
    with pytest.raises(ContractError, match=problem):
        check_parity(
            lake, transactions, builders.gold(spark, [stored]), amount_model, options
        )
    assert not lake.has(parity.EVIDENCE)


def test_reconciliation_rejects_duplicate_ids_and_missing_columns(transactions, scores):
    for silver_df, gold_df, expected_error in (
        (transactions.union(transactions.limit(1)), scores, "repeated in Silver"),
        (transactions, scores.union(scores.limit(1)), "repeated in Gold"),
        (transactions, scores.drop("event_time"), "lacks required columns: event_time"),
    ):
        with pytest.raises(ContractError, match=expected_error), row_checks():
            reconciliation.find_unmatched_events(silver_df, gold_df).collect()


def test_gold_audit_reports_invalid_rows_instead_of_raising(spark):
    rows = [
        stored_score(1, math.nan),
        stored_score(1, 1.5),
        stored_score(2, None, trans_num=None),
    ]
    audit_df = reconciliation.audit_gold(builders.gold(spark, rows))
    assert audit_df.first() == (3, 3, 1, 1, 1, ["v1"], [0.5], False)
    with pytest.raises(ContractError, match="repeats columns: amt"):
        reconciliation.audit_gold(builders.gold(spark, rows).select("*", "amt"))


def test_fresh_release_spot_check_passes_and_counts_rejected_rows(
    spark, awkward_data_dir
):
    summary = spot_check_release(spark, awkward_data_dir, sample_size=40).first()
    assert summary.silver_rows == summary.gold_rows == summary.matched_event_ids > 40
    assert summary.overall_pass and summary.mismatching_rows == 0
    assert (
        0 < summary.refused_rows < summary.requested_rows == summary.sample_size == 40
    )
    pass_counts = {summary[check] for check in reconciliation.PARITY_CHECKS}
    assert pass_counts == {summary.tested_rows} == {40 - summary.refused_rows}
