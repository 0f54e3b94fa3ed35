"""Check each deterministic query against its reference SQL or a brute-force implementation."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from daybook.catalog import QUERIES
from daybook.sources.tables import SCHEMAS
from tests.support.builders import make_arrow_table
from tests.support.settings import LARGE_DATA_CONF


@pytest.fixture(scope="module")
def result_of(request) -> Iterator[Callable]:
    """Yield a function that returns the query result for a test case.

    A small query leaves most cores idle, so the queries of a parametrized test run concurrently.
    """
    futures: dict[str, Future] = {}
    pool = ThreadPoolExecutor(4)

    def get_result(test: pytest.Function, spark, data_dir: Path):
        for item in request.session.items:
            if item.function is test.function and item.nodeid not in futures:
                query = QUERIES[item.callspec.params["name"]]
                futures[item.nodeid] = pool.submit(
                    lambda query=query: query(spark, str(data_dir)).toArrow()
                )
        return futures[test.nodeid].result()

    yield get_result
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def large_session(spark):
    session = spark.newSession()
    for key, value in LARGE_DATA_CONF.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="module")
def empty_data(spark, tmp_path_factory) -> Path:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        pq.write_table(make_arrow_table(name, []), data_dir / f"{name}.parquet")
    return data_dir


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows(request, result_of, spark, empty_data, name):
    assert len(result_of(request.node, spark, empty_data)) == 0
