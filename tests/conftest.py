"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import chdir
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from jamflow.session import build_session, using_settings
from tests import tables

pytest.register_assert_rewrite("tests.compare")

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    local_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    # Start from an empty directory so Python workers cannot import jamflow, as on a cluster.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("jamflow-tests", local_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def like_a_cluster(spark, monkeypatch):
    """Simulate a cluster on small data: multiple partitions, hot keys and no auto-broadcast joins.

    Also sets the session time zone to one that observes daylight saving time.
    """
    monkeypatch.setattr("jamflow.operators.joins.ROWS_PER_SLICE", 3)
    monkeypatch.setattr("jamflow.operators.graphs.LINKS_PER_TASK", 60)
    monkeypatch.setattr("jamflow.operators.intervals.STARTERS_PER_SLICE", 3)
    cluster_conf = {
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/New_York",
    }
    with using_settings(spark, cluster_conf):
        yield


@pytest.fixture(scope="session")
def small_dir():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return tables.write_tables(
        tmp_path_factory.mktemp("awkward"), tables.generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    networks = {"saved_networks": tables.generate_edge_case_rows()["saved_networks"]}
    return tables.write_tables(tmp_path_factory.mktemp("empty"), networks)
