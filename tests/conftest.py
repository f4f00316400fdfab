import os
from pathlib import Path

import pytest

from stayledger.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import NON_UTC_CLUSTER_SETTINGS, CLUSTER_SETTINGS


def pytest_addoption(parser):
    parser.addoption("--seed", type=int, default=7, help="seed of the awkward tables")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "stayledger tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # These settings only reduce the overhead of running thousands of tiny Spark jobs.
            "spark.buffer.pageSize": "1m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.ui.explainMode": "simple",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure):
    """Simulate a cluster on tiny inputs: many partitions, shuffle joins and hot-key splitting."""
    configure(CLUSTER_SETTINGS)


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample extracts")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory, pytestconfig):
    return write_edge_case_tables(
        tmp_path_factory.mktemp("awkward"), pytestconfig.getoption("seed")
    )


@pytest.fixture(params=["supplied", "awkward"])
def extract(request, configure):
    """Return a full extract directory: sample data, or edge cases with non-UTC cluster settings."""
    if request.param == "supplied":
        return request.getfixturevalue("data_dir") / "sf0.01"
    configure(NON_UTC_CLUSTER_SETTINGS)
    return request.getfixturevalue("awkward")
