"""Check report output against manually calculated expected results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from tallyroad.plans import discover_queries
from tests.support import to_multiset, write_tables
from tests.worked_examples import EXAMPLES


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future per selected example, run concurrently because a single query leaves most cores idle."""
    queries = discover_queries()
    pool = ThreadPoolExecutor(3)
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    input_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), EXAMPLES[name][0])
        for name in names
    }
    yield {
        name: pool.submit(
            lambda name: queries[name](spark, input_dirs[name]).collect(), name
        )
        for name in names
    }
    pool.shutdown(cancel_futures=True)


def written_out(value):
    return str(value).removesuffix(" 00:00:00") if isinstance(value, date) else value


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(results, name):
    assert to_multiset(
        map(written_out, row) for row in results[name].result()
    ) == to_multiset(EXAMPLES[name][1])
