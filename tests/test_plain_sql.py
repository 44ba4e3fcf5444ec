"""Check that every query with a SQL equivalent returns the same rows as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from marketlake.catalog import QUERIES
from marketlake.plain_sql import has_sql
from tests.compare import assert_matches_sql


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir):
    """Run the selected comparisons concurrently, since each uses only one core on data this small."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir}

    def compare(name: str, data: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dirs[data]), QUERIES[name], data_dirs[data]
        )

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            test.name: pool.submit(compare, **test.callspec.params)
            for test in selected_tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if has_sql(query)]
)
def test_query_matches_reference_sql(request, comparisons, name, data):
    comparisons[request.node.name].result()
