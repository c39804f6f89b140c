"""Tests for explaining a newly trained, full-size model."""

from tests.spark_stages import capture_stages
from tillwatch.operators.boosting import BoostingParameters
from tillwatch.queries.training import explain_trained_model
from tillwatch.schemas import FEATURES


def test_explains_small_table_without_a_stage_per_tree_level(spark, data_dir):
    def collect_importances():
        importances.extend(explain_trained_model(spark, data_dir).collect())

    importances = []
    assert (
        len(capture_stages(spark, collect_importances)) < 2 * BoostingParameters().trees
    )
    assert sorted(row.feature for row in importances) == sorted(FEATURES)
    assert {row.explained_rows for row in importances} == {1_200}
