from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from itertools import product
from pathlib import Path

import pytest

from tests.awkward_tables import write_edge_case_tables
from trailsift.operators import crowds
from trailsift.scaling import skew
from trailsift.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "trailsift-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # This time zone has a DST transition on 9 March 2025, which must not affect any result.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.driver.memory": "3g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(directory)
    return str(directory)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def finished(spark, sample_dir, awkward_dir, request):
    """Run the module's selected queries and return their futures, keyed by ``(query, data_dir)``.

    The queries run concurrently because each one leaves most cores idle.
    """

    def run_query(query, data_dir):
        result = query(spark, data_dir)
        result.collect()
        return result

    tests = [item for item in request.session.items if item.module is request.module]
    queries = dict.fromkeys(
        item.callspec.params["query"]
        for item in tests
        if "finished" in item.fixturenames
    )
    with ThreadPoolExecutor(6) as pool:
        return {
            case: pool.submit(run_query, *case)
            for case in product(queries, (sample_dir, awkward_dir))
        }


@pytest.fixture
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def small_crowds(monkeypatch):
    """Lower the degree threshold so that pairs are not enumerated for links with more than three entities."""
    monkeypatch.setattr(crowds, "CROWDED_DEGREE", 3)


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Force the large-input code paths: disable broadcast joins and treat any repeated key as a hot key."""
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 3)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 20)
    monkeypatch.setattr(skew, "FULL_TASK_BYTES", 1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
