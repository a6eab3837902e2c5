"""Test every deterministic query against its equivalent DuckDB SQL statement."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pyarrow as pa
import pytest

from tests.helpers import assert_same_rows, run_duckdb_query
from trajkit.queries.catalog import all_queries

QUERIES = all_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if find_spec(f"{query.__module__}_sql")
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Submit the selected cases up front to run concurrently, since queries on small tables mostly sit idle."""
    selected = (
        item.callspec.params
        for item in request.session.items
        if item.function is test_query_agrees_with_sql
    )
    cases = [
        (case["name"], request.getfixturevalue(case["data_dir"])) for case in selected
    ]

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_agrees_with_sql(results, data_dir, name):
    expected = run_duckdb_query(STATEMENTS[name], data_dir)
    assert expected.num_rows > 0
    assert_same_rows(results[name, data_dir].result(), expected)


@pytest.mark.parametrize(
    "other",
    [
        {"k": [1], "v": [0.5]},
        {"k": [1, 2], "v": [0.5, 0.0]},
        {"k": [1, 3], "v": [0.5, None]},
        {"k": [1, 2], "w": [0.5, None]},
    ],
)
def test_assert_same_rows_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table({"k": [1, 2], "v": [0.5, None]}), pa.table(other))
