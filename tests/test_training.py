"""Tests for training, saving and reloading the classifier. Each test needs only a few trees."""

import math
import random
from datetime import date, datetime
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests import builders
from tests.builders import RUN_TIME, silver_row, values
from tests.side_by_side import started
from tillwatch.operators import boosting, metrics, periods, scoring
from tillwatch.operators.boosting import BoostingParameters
from tillwatch.plans import training
from tillwatch.queries import inputs
from tillwatch.queries import training as queries
from tillwatch.queries.ingestion import bronze_to_silver
from tillwatch.schemas import FEATURES
from tillwatch.sources import registry
from tillwatch.validation import ContractError

FEW_TREES = BoostingParameters(trees=8)
TINY = BoostingParameters(trees=3, max_depth=3, feature_share=1.0, min_rows_per_leaf=1)


@pytest.fixture(scope="module")
def result_of(spark, large_data_dir):
    training_queries = (
        queries.train_fraud_classifier,
        queries.explain_trained_model,
        queries.retrain_and_publish,
    )
    with started(
        spark, training_queries, lambda s, query: query(s, large_data_dir, FEW_TREES)
    ) as futures:
        yield lambda query: futures[query].result()


def edge_case_rows(ingest_path, start_id):
    """Build Silver rows labeled as fraud when the population is missing or the amount is infinite."""
    rng = random.Random(start_id)
    overrides = [
        {"city_pop": None},
        {"city_pop": math.nan},
        {"amt": math.inf},
        {},
        {},
        {"dob": None},
    ]
    return [
        silver_row(
            start_id + n,
            ingest_path=ingest_path,
            amt=rng.uniform(0, 9),
            is_fraud=int(n % 6 < 3),
        )
        | overrides[n % 6]
        for n in range(60)
    ]


def test_default_parameters_match_production_model():
    assert BoostingParameters() == BoostingParameters(
        trees=300,
        max_depth=6,
        learning_rate=0.05,
        row_share=0.8,
        feature_share=0.8,
        seed=42,
    )


def test_classifier_ranks_fraud_on_holdout_set(result_of):
    predictions = result_of(queries.train_fraud_classifier)
    summary = metrics.ranking_metrics(
        predictions.withColumnRenamed("y_true", "is_fraud")
    ).first()
    assert summary.row_count == 12_000
    assert summary.roc_auc > 0.85 and summary.pr_auc > 0.3
    for suffix, threshold in (("030", 0.3), ("050", 0.5), ("070", 0.7)):
        expected = (F.col("fraud_probability") >= threshold).cast("int")
        assert predictions.filter(
            F.col(f"prediction_at_{suffix}") != expected
        ).isEmpty()


def test_saved_run_reproduces_edge_case_scores_and_preserves_earlier_runs(spark, lake):
    silver = builders.silver(
        spark, [*edge_case_rows("batch", 0), *edge_case_rows("streaming", 100)]
    )
    run = training.train_classifier(lake, silver, RUN_TIME, TINY)
    original_scores = dict(values(run.predictions, "event_id", "fraud_probability"))
    rescored_df = scoring.score(periods.evaluation_rows(silver), run.model)
    reloaded_scores = dict(values(rescored_df, "event_id", "fraud_probability"))
    assert reloaded_scores == pytest.approx(original_scores, abs=1e-12)
    assert rescored_df.filter("predicted_fraud <> is_fraud").isEmpty()

    def read_artifact(name):
        return spark.read.json(
            lake.path(registry.artifact_table(run.model.run_id, name))
        )

    manifest = read_artifact("manifest").first()
    assert (manifest.model_parameters.trees, manifest.training_rows) == (3, 60)
    expected_counts = {"metrics": 4, "class_report": 4, "gain_importance": 11}
    assert {
        name: read_artifact(name).count() for name in expected_counts
    } == expected_counts

    with pytest.raises(ContractError, match="exists already"):
        training.train_classifier(lake, silver, RUN_TIME, TINY)
    flipped_label = F.when(periods.in_evaluation(), 1 - F.col("is_fraud")).otherwise(
        F.col("is_fraud")
    )
    second_run = training.train_classifier(
        lake, silver.withColumn("is_fraud", flipped_label), datetime(2021, 2, 1), TINY
    )
    assert (
        dict(values(second_run.predictions, "event_id", "fraud_probability"))
        == original_scores
    )
    assert (
        values(registry.from_lake(lake).statuses(), "tree_count", "status")
        == [(3, "ok")] * 2
    )


def test_model_is_independent_of_partitioning_and_row_order(spark, large_data_dir):
    def fit_and_predict(session, num_partitions):
        silver = inputs.silver(session, large_data_dir)
        train_df = periods.training_rows(silver).repartition(num_partitions)
        class_counts = [
            train_df.filter(F.col("is_fraud") == label).count() for label in (1, 0)
        ]
        shuffled_df = train_df.sortWithinPartitions(F.rand(num_partitions))
        model = boosting.fit_classifier(
            shuffled_df, *class_counts, BoostingParameters(trees=4)
        )
        return values(boosting.predict(model, silver), "event_id", "fraud_probability")

    with started(spark, (1, 4, 17), fit_and_predict) as futures:
        assert futures[1].result() == futures[4].result() == futures[17].result()


@pytest.mark.parametrize(
    "step", [(registry, "register"), (metrics, "classification_report")]
)
def test_failed_run_is_not_registered_and_can_be_retried(
    spark, lake, monkeypatch, step
):
    def interrupt(*_):
        raise InterruptedError

    silver = builders.silver(
        spark, [*edge_case_rows("batch", 0), *edge_case_rows("streaming", 100)]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(*step, interrupt)
        training.train_classifier(lake, silver, RUN_TIME, TINY)
    assert registry.from_lake(lake).loadable() == []
    assert (
        training.train_classifier(lake, silver, RUN_TIME, TINY).predictions.count()
        == 60
    )


@pytest.mark.parametrize("path", ["batch", "streaming"])
def test_training_and_evaluation_sets_require_both_classes(spark, lake, path):
    rows = [*edge_case_rows("batch", 0), *edge_case_rows("streaming", 100)]
    filtered_rows = [
        row for row in rows if (row["ingest_path"], row["is_fraud"]) != (path, 1)
    ]
    with pytest.raises(ContractError, match="both classes"):
        training.train_classifier(
            lake, builders.silver(spark, filtered_rows), RUN_TIME, TINY
        )


def test_amount_and_hour_rank_among_top_features(result_of):
    importance_df = result_of(queries.explain_trained_model)
    assert values(importance_df, "feature", "explained_rows") == [
        (n, 5000) for n in sorted(FEATURES)
    ]
    assert {"amt", "transaction_hour"} <= set(
        values(importance_df.filter("rank <= 4"), "feature")
    )


def test_retraining_publishes_every_accepted_event(spark, large_data_dir, result_of):
    published_df = result_of(queries.retrain_and_publish)
    accepted_df = periods.evaluation_rows(bronze_to_silver(spark, large_data_dir))
    assert values(published_df, "event_id", "amt") == values(
        accepted_df, "event_id", "amt"
    )
    assert metrics.ranking_metrics(published_df).first().roc_auc > 0.85


def test_backtest_excludes_test_month_from_training(spark, tmp_path):
    """Large amounts are fraud through February but legitimate in April, exposing any data leakage."""

    def build_month_rows(month, label_fn):
        month_start = datetime(2020, month, 1)
        return [
            silver_row(
                100 * month + n,
                event_time=month_start,
                amt=n % 2 * 9.0,
                is_fraud=label_fn(n),
            )
            for n in range(10 * month**2)
        ]

    rows = [
        *build_month_rows(1, lambda n: n % 2),
        *build_month_rows(2, lambda n: n % 2),
        *build_month_rows(4, lambda n: 1 - n % 2),
    ]
    rows += [*build_month_rows(5, lambda n: 0), silver_row(9999, event_time=None)]
    input_dir = builders.write_tables(tmp_path, silver_transactions=rows)
    assert sorted(queries.rolling_backtest(spark, input_dir, 4, TINY).collect()) == [
        (date(2020, 1, 1), 0, 0, 10, 5, None, None),
        (date(2020, 2, 1), 10, 5, 40, 20, 1.0, 1.0),
        (date(2020, 4, 1), 50, 25, 160, 80, 0.0, 0.5),
        (date(2020, 5, 1), 210, 105, 250, 0, None, None),
    ]


def test_backtest_splits_parallelism_across_fits(spark, monkeypatch):
    rows = [
        silver_row(
            n,
            event_time=datetime(2020, 1 + n // 20, 1),
            amt=n % 2 * 9.0,
            is_fraud=n % 2,
        )
        for n in range(60)
    ]
    silver = builders.silver(spark, rows)
    stump_params = BoostingParameters(trees=1, max_depth=1)
    boost_spy = Mock(wraps=boosting._boost_across_tasks)
    monkeypatch.setattr(boosting, "_MIN_ROWS_PER_TASK", 1)
    monkeypatch.setattr(boosting, "_boost_across_tasks", boost_spy)
    training.backtest(silver, 2, stump_params)
    task_counts = [call.args[0].getNumPartitions() for call in boost_spy.call_args_list]
    assert len(task_counts) == 2
    assert sum(task_counts) <= max(spark.sparkContext.defaultParallelism + 1, 4)
