"""Tests for model features and feature profiling."""

import math
from datetime import date, datetime

import numpy as np
import pytest

from tests import builders
from tests.builders import RUN_TIME, silver_row, values
from tillwatch.operators import features, profiles
from tillwatch.plans import training
from tillwatch.queries import datasets, inputs
from tillwatch.schemas import DERIVED_FEATURES, FEATURES
from tillwatch.sources import registry
from tillwatch.validation import ContractError


def test_derives_expected_features_from_typed_and_string_inputs(spark):
    sunday_night = datetime(2020, 3, 8, 2, 30)
    coordinates = {"lat": 0.0, "long": 0.0, "merch_lat": 0.0, "merch_long": 1.0}
    purchase = silver_row(event_time=sunday_night, dob=date(2016, 3, 8), **coordinates)
    typed_df = builders.silver(spark, [purchase])
    string_df = typed_df.withColumns(
        {name: typed_df[name].cast("string") for name in ("event_time", "dob")}
    )
    for source_df in (typed_df, string_df):
        features_df = features.feature_table(source_df)
        assert tuple(features_df.columns) == FEATURES
        assert features_df.select(*DERIVED_FEATURES).first() == (
            2,
            6,
            3,
            4.0,
            pytest.approx(111.19493),
        )


def test_error_lists_missing_input_columns(spark):
    with pytest.raises(ContractError, match="dob, merch_lat"):
        features.with_features(builders.silver(spark, []).drop("dob", "merch_lat"))


def test_features_must_be_numeric_and_in_order(spark):
    features_df = features.feature_table(builders.silver(spark, []))
    with pytest.raises(ContractError, match="order"):
        features.feature_quality(features_df.select(*reversed(FEATURES)))
    with pytest.raises(ContractError, match="not numeric: month"):
        features.feature_quality(
            features_df.withColumn("month", features_df.month.cast("string"))
        )


def test_strict_scoring_rejects_null_and_infinite_but_allows_implausible_values(spark):
    features.require_scorable(
        builders.silver(spark, [silver_row(dob=date(2031, 1, 1))])
    )
    with pytest.raises(ContractError, match="2 transactions"):
        rows = [silver_row(1, amt=math.inf), silver_row(2, dob=None), silver_row(3)]
        features.require_scorable(builders.silver(spark, rows))


def test_manifest_is_stored_as_json_under_run_id(spark, lake):
    rows = [silver_row(n, ingest_path="batch", is_fraud=int(n == 0)) for n in range(4)]
    training.describe_training_data(lake, builders.silver(spark, rows), RUN_TIME)
    manifest = spark.read.json(
        lake.path(registry.artifact_table("20210110T000000Z", "manifest"))
    ).first()
    assert (manifest.scale_pos_weight, manifest.trainable) == (3.0, False)
    assert tuple(manifest.features) == FEATURES


@pytest.mark.parametrize("tables", ["large_data_dir", "awkward_data_dir"])
def test_approx_quantiles_are_within_rank_error_tolerance(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    features_pdf = features.feature_table(
        inputs.silver(spark, input_dir), "ingest_path"
    ).toPandas()
    estimates = datasets.approx_feature_quantiles(spark, input_dir).collect()
    assert len(estimates) == 2 * len(FEATURES)
    for row in estimates:
        feature_values = features_pdf[features_pdf.ingest_path == row.ingest_path][
            row.feature
        ].to_numpy(float)
        feature_values = feature_values[np.isfinite(feature_values)]
        assert row.value_count == len(feature_values)
        for name, quantile in profiles.PERCENTILES.items():
            assert (feature_values < row[name]).sum() <= (quantile + 0.001) * len(
                feature_values
            ) + 1
            assert (feature_values <= row[name]).sum() >= (quantile - 0.001) * len(
                feature_values
            ) - 1


def test_all_null_feature_has_null_quantiles(spark):
    estimates_df = profiles.estimated_quantiles(
        builders.silver(spark, [silver_row(dob=None)])
    )
    assert values(estimates_df.where("p50 IS NULL"), "feature", "value_count") == [
        ("customer_age", 0)
    ]
