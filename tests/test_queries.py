"""Tests that compare each query with its reference SQL on the shop, edge-case and empty datasets."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests import samples
from tests.support import LARGE_DATA_CONF, assert_matches_sql, create_session
from tillhouse import expected_sql
from tillhouse.catalog import QUERIES

# Run the edge-case tables through the large-input code paths, with settings that must not affect results.
NON_DEFAULT_CONF = {
    **LARGE_DATA_CONF,
    "spark.sql.session.timeZone": "America/Santiago",
    "spark.sql.ansi.enabled": "false",
}
# The excluded job builds gold from two input snapshots; test_publishing.py checks it against the gold reference SQL.
QUERY_NAMES = [name for name in QUERIES if name != "warehouse_publish_tables"]


@pytest.fixture(scope="module", params=["shop", "odd", "empty"])
def checks(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Yield futures for the selected query checks, run concurrently because jobs this small mostly wait."""
    if request.param == "shop":
        data_dir = f"{request.getfixturevalue('data_root')}/sf0.001"
    elif request.param == "odd":
        spark, data_dir = create_session(
            spark, NON_DEFAULT_CONF
        ), request.getfixturevalue("odd_dir")
    else:
        data_dir = samples.write_tables(tmp_path_factory.mktemp("empty"), {})

    def check_query(name: str) -> None:
        result_df = QUERIES[name](spark, data_dir)
        if name in expected_sql.names():
            assert_matches_sql(result_df, data_dir, name)
        else:
            assert bool(result_df.collect()) == (request.param != "empty")

    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if item.function is test_query
    )
    with ThreadPoolExecutor(6) as pool:
        yield {
            case["name"]: pool.submit(check_query, case["name"])
            for case in selected_cases
            if case["checks"] == request.param
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query(checks, name):
    checks[name].result()


def test_only_approximate_and_ml_queries_lack_reference_sql():
    names_without_sql = {
        name for name in QUERY_NAMES if name not in expected_sql.names()
    }
    assert all(
        name.startswith("approx_") or "learning" in QUERIES[name].__module__
        for name in names_without_sql
    )
