"""Spark session fixtures for the corpus operator tests."""

import pytest

from sightline.llm.prefix_trie import MAX_PATHS_PER_FOREST
from sightline.llm.simhash import SIGNATURE_ROWS
from sightline.llm.substring_dedup import BUCKET_BYTES, SEGMENT_WINDOWS
from sightline.llm.vector_search import BLOCK_VALUES
from tests.conftest import SMALL_LIMITS_CONF

_LIMITS = {
    SIGNATURE_ROWS: 30,
    BUCKET_BYTES: 500,
    SEGMENT_WINDOWS: 700,
    MAX_PATHS_PER_FOREST: 20,
    BLOCK_VALUES: 200,
}


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """Create a session with limits low enough for small corpora to exercise every code path for large, skewed data."""
    session = spark.newSession()
    for key, value in (
        SMALL_LIMITS_CONF | {setting.key: limit for setting, limit in _LIMITS.items()}
    ).items():
        session.conf.set(key, value)
    return session


@pytest.fixture(params=["spark", "cramped_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)
