from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import samples
from tests.support import LARGE_DATA_CONF, create_session
from tillhouse.session import get_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = get_local_session(
        settings={"spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog"))}
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_spark(spark: SparkSession) -> SparkSession:
    """Return a session configured to simulate large-scale execution on small test data."""
    return create_session(spark, LARGE_DATA_CONF)


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the generated retail tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), samples.generate_edge_case_tables()
    )
