import os
from contextlib import ExitStack

import pytest

from tests.awkward_site import write_edge_case_site
from tests.helpers import LARGE_DATA_CONF
from threadmill.session import build_session, changed_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession in a time zone with DST transitions, which must not affect any result."""
    session = build_session(
        "threadmill tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return _data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_site(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def settings(spark):
    """Override the Spark session config for the duration of one test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(changed_settings(spark, overrides))


@pytest.fixture
def as_if_large(settings):
    settings(LARGE_DATA_CONF)
