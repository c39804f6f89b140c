"""Test that SHAP work is balanced across tasks even when the rows to explain are skewed by file."""

import pytest
from pyspark.sql import functions as F

from tests import awkward_tables, builders
from tests.builders import silver_row, values
from tests.spark_stages import capture_stages
from tillwatch.operators import explanations
from tillwatch.queries import explanations as queries
from tillwatch.queries import inputs
from tillwatch.sources import storage

FILES, ROWS_PER_FILE, TASKS = 4, 900, 6


@pytest.fixture
def lopsided(spark, tmp_path, monkeypatch):
    """Return a function that writes Silver with all rows to explain in its last file.

    The function also patches the bytes-per-task bounds so the table needs ``TASKS`` tasks.
    """

    def write_skewed_tables(rows_to_explain):
        history = [silver_row(n, ingest_path="batch") for n in range(ROWS_PER_FILE)]
        for file_index, rows in enumerate([history] * (FILES - 1) + [rows_to_explain]):
            path = tmp_path / "silver_transactions.parquet" / f"{file_index}.parquet"
            builders.write_parquet_file(path, "silver_transactions", rows)
        for name, rows in awkward_tables.model_tables().items():
            builders.write_parquet_file(tmp_path / f"{name}.parquet", name, rows)
        size = storage.size_in_bytes(inputs.silver(spark, str(tmp_path)))
        for bound in ("_LEAST_BYTES_PER_TASK", "_MOST_BYTES_PER_TASK"):
            monkeypatch.setattr(explanations, bound, size // TASKS)
        return str(tmp_path)

    return write_skewed_tables


def edge_case_rows():
    null_row = silver_row(
        2, event_id=None, event_time=None, dob=None, amt=None, city_pop=None
    )
    return [
        silver_row(1),
        silver_row(1),
        null_row,
        null_row,
        silver_row(3, event_id="", amt=900.0),
    ]


@pytest.mark.parametrize(
    "shared", [{"amt": 1.0}, {"event_id": "hot"}, {"event_id": None}]
)
def test_partitions_are_balanced_despite_skewed_values(spark, lopsided, shared):
    tables_dir = lopsided(
        [silver_row(n, amt=float(n)) | shared for n in range(ROWS_PER_FILE)]
    )
    contributions_df = queries.explain_transactions(spark, tables_dir)
    sizes = values(contributions_df.groupBy(F.spark_partition_id()).count(), "count")
    assert len(sizes) == TASKS and max(sizes) < 1.5 * min(sizes)


@pytest.mark.parametrize("later", [edge_case_rows(), []], ids=["odd", "none"])
def test_repartitioning_preserves_contributions(spark, lopsided, later):
    tables_dir = lopsided(later)
    model = inputs.model(spark, tables_dir, inputs.PINNED_RUN_ID)
    expected = explanations.contributions(builders.silver(spark, later), model)
    actual = queries.explain_transactions(spark, tables_dir)
    assert values(actual, *actual.columns) == values(expected, *expected.columns)


def test_importance_is_computed_after_repartitioning(spark, lopsided):
    tables_dir = lopsided([silver_row(n) for n in range(ROWS_PER_FILE)])
    importance_df = queries.shap_feature_importance(spark, tables_dir)
    assert (
        max(
            stage.numCompletedTasks
            for stage in capture_stages(spark, importance_df.collect)
        )
        == TASKS
    )


@pytest.mark.parametrize("later", [edge_case_rows(), []], ids=["odd", "none"])
def test_repartitioning_preserves_importance(spark, lopsided, later):
    tables_dir = lopsided(later)
    model = inputs.model(spark, tables_dir, inputs.PINNED_RUN_ID)
    expected = explanations.importance(builders.silver(spark, later), model)
    columns = ("feature", "rank", "mean_absolute_shap")
    assert values(queries.shap_feature_importance(spark, tables_dir), *columns) == [
        (feature, rank, pytest.approx(mean, abs=1e-12))
        for feature, rank, mean in values(expected, *columns)
    ]


def test_already_repartitioned_input_is_returned_unchanged(spark, lopsided):
    repartitioned_df = (
        inputs.silver(spark, lopsided(edge_case_rows()))
        .repartition(3)
        .filter("amt > 0")
    )
    assert explanations.repartition_evenly(repartitioned_df) is repartitioned_df
