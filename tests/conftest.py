"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from tests.support import LARGE_GRAPH_CONF
from tests.tables import generate_edge_case_tables, write_tables
from tightknit.plans.lookups import BROADCAST_BYTES
from tightknit.session import get_session, temporary_settings


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "tightknit tests",
        {
            "spark.master": "local[*]",
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def large_graph_plans(spark):
    with temporary_settings(spark, LARGE_GRAPH_CONF):
        yield


@pytest.fixture(params=["broadcast", "salted"])
def either_plan(request):
    """Run a test with both the broadcast (small graph) and salted (large graph) plans."""
    if request.param == "salted":
        request.getfixturevalue("large_graph_plans")


def get_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def tight_broadcasts(spark):
    """Limit the broadcast size to fit a prefilter and the values of about 50 vertices."""
    with temporary_settings(spark, {BROADCAST_BYTES: "3000"}):
        yield
