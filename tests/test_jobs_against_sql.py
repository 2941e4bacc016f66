"""Tests that jobs match their brute-force SQL on sample and edge-case tables, and return no rows on empty ones."""

import pytest

from sightline.catalogue import JOBS
from tests.comparing import assert_same_rows, run_sql, get_job_sql
from tests.tables import write_tables


@pytest.fixture(scope="module")
def setups(spark, strained_spark, small_dir, awkward_dir, tmp_path_factory):
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return {
        "sample": (spark, small_dir),
        "awkward": (strained_spark, awkward_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def results(side_by_side, setups):
    return side_by_side(
        "results", lambda name, setup: JOBS[name](*setups[setup]).toArrow()
    )


@pytest.mark.parametrize("setup", ["sample", "awkward"])
@pytest.mark.parametrize("name", [name for name in JOBS if get_job_sql(name)])
def test_job_matches_sql(results, setups, name, setup):
    expected = run_sql(get_job_sql(name), setups[setup][1])
    assert expected.num_rows > 0
    assert_same_rows(results[name, setup].result(), expected)


@pytest.mark.parametrize("setup", ["empty"])
@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows(results, name, setup):
    assert results[name, setup].result().num_rows == 0
