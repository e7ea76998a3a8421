import os
from pathlib import Path

import pytest

from tests import made_up
from tests.settings import LARGE_DATA_CONF, changed_settings
from txscore.runtime import build_session

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    """Return the path of the smallest dataset with enough labels to evaluate a trained model."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory, small) -> str:
    return made_up.write_data_folder(
        tmp_path_factory.mktemp("messy"),
        made_up.generate_dirty_tables(),
        models_from=small,
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory, small) -> str:
    tables = {
        name: table[:0] for name, table in made_up.generate_dirty_tables().items()
    }
    return made_up.write_data_folder(
        tmp_path_factory.mktemp("empty"), tables, models_from=small
    )


@pytest.fixture
def as_if_large(spark):
    with changed_settings(spark, LARGE_DATA_CONF):
        yield
