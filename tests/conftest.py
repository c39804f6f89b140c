import os

import pytest

from tests import awkward_tables, builders
from tillwatch.queries import inputs
from tillwatch.session import build_session
from tillwatch.sources.lake import Lake


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def small_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_data_dir(tmp_path_factory):
    return builders.write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_tables.tables()
    )


@pytest.fixture(scope="session")
def empty_data_dir(tmp_path_factory):
    """Return a data directory with saved models but no transactions."""
    return builders.write_tables(
        tmp_path_factory.mktemp("empty"), **awkward_tables.model_tables()
    )


@pytest.fixture(scope="session")
def pinned_model(spark, data_dir):
    return inputs.model(spark, data_dir, inputs.PINNED_RUN_ID)


@pytest.fixture(scope="session")
def amount_model(spark):
    """Return a model that flags a transaction if and only if ``amt >= 100``."""
    return builders.build_model(
        spark, [builders.decision_stump("amt", 100.0, -2.0, 2.0)]
    )
