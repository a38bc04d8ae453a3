from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from tests.llm.support import NO_BROADCAST_CONF
from tests.support import create_session


@pytest.fixture(scope="session")
def shuffling_spark(spark: SparkSession) -> SparkSession:
    """Return a session with broadcasts disabled to force the shuffle joins used on a large corpus."""
    return create_session(spark, NO_BROADCAST_CONF)


@pytest.fixture(scope="session")
def corpus_dir(data_root: str) -> str:
    return f"{data_root}/sf0.01"
