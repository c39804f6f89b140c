"""Test that gradient boosting fits the same trees as MLlib, in one pass per tree level."""

from dataclasses import replace
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark import RDD
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from tests.builders import values
from tests.spark_stages import capture_stages
from tillwatch.kernels import growth
from tillwatch.operators import boosting
from tillwatch.operators.boosting import BoostingParameters
from tillwatch.operators.features import feature_vector, with_features
from tillwatch.schemas import PASSTHROUGH_FEATURES
from tillwatch.session import materialize

FRAUDS, OTHERS = 3_000, 27_000
SMALL = BoostingParameters(trees=3, max_depth=3, min_rows_per_leaf=500)


@pytest.fixture(scope="module")
def history(spark):
    """Return synthetic transactions where fraud slightly raises every passthrough feature."""
    is_fraud = (F.col("id") < FRAUDS).cast("int")
    df = spark.range(FRAUDS + OTHERS, numPartitions=2).select(
        F.col("id").cast("string").alias("event_id"),
        is_fraud.alias("is_fraud"),
        F.timestamp_seconds(1e9 + F.rand(10) * 1e8)
        .cast("timestamp_ntz")
        .alias("event_time"),
        F.date_from_unix_date((F.rand(20) * 3_000).cast("int")).alias("dob"),
        *(
            (F.randn(100 * n) + is_fraud / 3).alias(name)
            for n, name in enumerate(PASSTHROUGH_FEATURES)
        ),
    )
    return materialize(df)


@pytest.fixture(scope="module")
def mllib_probabilities(history):
    train_df = with_features(
        history.repartition(2, "event_id").sortWithinPartitions("event_id")
    )
    weight = F.when(F.col("is_fraud") == 1, OTHERS / FRAUDS).otherwise(1.0)
    train_df = materialize(
        train_df.withColumns(
            {"features": array_to_vector(feature_vector()), "weight": weight}
        )
    )
    model = GBTClassifier(
        labelCol="is_fraud",
        weightCol="weight",
        maxIter=3,
        maxDepth=3,
        stepSize=0.05,
        subsamplingRate=0.8,
        featureSubsetStrategy="0.8",
        minInstancesPerNode=500,
        maxBins=64,
        seed=42,
    ).fit(train_df)
    scored = model.transform(train_df).withColumn(
        "p", vector_to_array(F.col("probability"))[1]
    )
    return dict(values(scored, "event_id", "p"))


def force_large_node_path(monkeypatch):
    monkeypatch.setattr(boosting, "_MIN_ROWS_PER_TASK", 10_000)
    monkeypatch.setattr(boosting, "_ROWS_PER_BLOCK", 4_000)
    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(growth, "_LARGE_TREE_ROWS", 0)
    monkeypatch.setattr(growth, "_LARGE_NODE_ROWS", 0)


@pytest.mark.parametrize("is_large", [False, True])
def test_predictions_match_mllib(history, mllib_probabilities, monkeypatch, is_large):
    if is_large:
        force_large_node_path(monkeypatch)
    scored = boosting.predict(
        boosting.fit_classifier(history, FRAUDS, OTHERS, SMALL), history
    )
    probabilities = dict(values(scored, "event_id", "fraud_probability"))
    assert probabilities == pytest.approx(mllib_probabilities, abs=1e-12)


def test_each_tree_level_runs_one_stage_without_a_shuffle(spark, history, monkeypatch):
    def capture_fit_stages(num_trees):
        parameters = replace(SMALL, trees=num_trees)
        return capture_stages(
            spark, lambda: boosting.fit_classifier(history, FRAUDS, OTHERS, parameters)
        )

    monkeypatch.setattr(boosting, "_MIN_ROWS_PER_TASK", 10_000)
    assert len(capture_fit_stages(2)) - len(capture_fit_stages(1)) == SMALL.max_depth


def test_fit_cleans_up_cached_and_checkpointed_blocks(spark, history, monkeypatch):
    def get_cached_rdd_ids():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    force_large_node_path(monkeypatch)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    cached_before = get_cached_rdd_ids()
    checkpoints_before = set(checkpoint_dir.iterdir())
    boosting.fit_classifier(history, FRAUDS, OTHERS, SMALL)
    assert get_cached_rdd_ids() <= cached_before
    # The training data checkpoint remains until Spark's ContextCleaner removes it.
    assert len(set(checkpoint_dir.iterdir()) - checkpoints_before) <= 1


@pytest.mark.parametrize(
    "setting", [{"row_share": 0}, {"learning_rate": 2}, {"max_bins": 1}]
)
def test_rejects_invalid_parameters(setting):
    with pytest.raises(ValueError):
        BoostingParameters(**setting)


def test_single_task_fit_adds_no_stages_per_tree(spark, history):
    def capture_fit_stages(num_trees):
        parameters = replace(SMALL, trees=num_trees)
        return capture_stages(
            spark, lambda: boosting.fit_classifier(history, FRAUDS, OTHERS, parameters)
        )

    assert len(capture_fit_stages(5)) == len(capture_fit_stages(1))


def test_blocks_are_not_persisted_for_every_tree(history, monkeypatch):
    parameters = replace(SMALL, trees=6, max_depth=1)
    monkeypatch.setattr(boosting, "_MIN_ROWS_PER_TASK", 10_000)
    with patch.object(
        RDD, "persist", autospec=True, side_effect=RDD.persist
    ) as persist:
        fitted = boosting.fit_classifier(history, FRAUDS, OTHERS, parameters)
    # Each tree persists its sample; only the first and fifth also persist their blocks.
    assert persist.call_count == parameters.trees + 2

    monkeypatch.setattr(boosting, "_TREES_PER_CACHE", 1)
    assert boosting.fit_classifier(history, FRAUDS, OTHERS, parameters) == fitted
