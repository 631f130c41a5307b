from collections.abc import Iterator

import pytest

from geoseason.llm.frequent import MAX_HEAD_GRAMS, MAX_HEAD_WORDS
from geoseason.llm.group_linking import BLOCK_MEMBERS
from geoseason.llm.search import MAX_SHARD_COMPONENTS


@pytest.fixture
def as_if_huge(spark, tight_limits) -> Iterator[None]:
    """Lower the broadcast, block, shard and Arrow batch limits so a small corpus exceeds them."""
    overrides = {
        MAX_HEAD_WORDS.setting: 20,
        MAX_HEAD_GRAMS.setting: 100,
        BLOCK_MEMBERS.setting: 6,
        MAX_SHARD_COMPONENTS.setting: 400,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


@pytest.fixture(params=["small", "as if huge"])
def any_size(request) -> None:
    if request.param != "small":
        request.getfixturevalue("as_if_huge")
