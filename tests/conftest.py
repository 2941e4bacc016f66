"""Shared fixtures for Spark sessions and input directories."""

import inspect
import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from sightline.session import session_builder
from tests.tables import EdgeCaseTables

# Thresholds low enough for a few hundred rows to exercise every code path meant for large, skewed data.
SMALL_LIMITS_CONF = {
    "spark.sightline.hotGroupRows": "8",
    "spark.sightline.broadcastRows": "3",
    "spark.sightline.pileSize": "2",
    "spark.sightline.sectorBoxes": "6",
    "spark.sightline.tileBoxes": "2",
    "spark.sightline.wideSceneTiles": "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark():
    builder = session_builder("sightline tests").master("local[*]")
    conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = builder.config(map=conf).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Create a session with ``SMALL_LIMITS_CONF`` and a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    for key, value in SMALL_LIMITS_CONF.items():
        session.conf.set(key, value)
    return session


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return EdgeCaseTables(seed=1).write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture(scope="module")
def side_by_side(request):
    """Run a function concurrently on the parameters of every selected test that uses a given fixture.

    A small job spends most of its time in single-threaded query planning. Each test waits on its own future.
    """
    executor = ThreadPoolExecutor(5)

    def submit_cases(fixture_name: str, func: Callable) -> dict[tuple, Future]:
        tests = [
            test for test in request.session.items if fixture_name in test.fixturenames
        ]
        cases = [
            tuple(
                test.callspec.params[name]
                for name in inspect.signature(func).parameters
            )
            for test in tests
        ]
        return {case: executor.submit(func, *case) for case in cases}

    yield submit_cases
    executor.shutdown(cancel_futures=True)
