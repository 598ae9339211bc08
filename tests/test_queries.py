"""Test each built-in query against its reference SQL.

On tables this small, Spark scheduling overhead dominates the runtime. The queries are therefore
submitted concurrently, and each test waits for its own result.
"""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import LARGE_GRAPH_CONF, assert_matches_sql
from tightknit.queries import catalog

QUERIES = catalog()
SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
SETTINGS = {
    "small_data": {},
    "odd_data": LARGE_GRAPH_CONF
    | {"spark.sql.session.timeZone": "America/Los_Angeles"},
    "empty_data": {},
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield the futures for the selected tests, keyed by data fixture and query name."""

    def run_query(name, data_dir, conf):
        session = spark.newSession()
        for key, value in conf.items():
            session.conf.set(key, value)
        return QUERIES[name](session, data_dir).toArrow()

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.parent is request.node
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (data, name): pool.submit(
            run_query, name, request.getfixturevalue(data), SETTINGS[data]
        )
        for data, name in ((case["data"], case["name"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL)
@pytest.mark.parametrize("data", SETTINGS)
def test_matches_sql(results, request, data, name):
    assert_matches_sql(
        results[data, name].result(), request.getfixturevalue(data), SQL[name]
    )
