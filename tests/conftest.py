"""Shared fixtures for Spark sessions, stores and data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from itertools import count

import pytest

from tallyroad.plans import discover_queries
from tallyroad.session import build_session
from tallyroad.sources import files
from tallyroad.sources.store import Store
from tests import odd_tables
from tests.support import SimulatedCrash, write_tables


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving time to catch code that assumes UTC.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def large_spark(spark):
    """A session that simulates large tables by disabling automatic broadcast joins and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR must name the folder of the sample tables")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


# Maps each setting to the names of its session and data directory fixtures.
DATASET_FIXTURES = {
    "odd": ("spark", "odd_dir"),
    "empty": ("spark", "empty_dir"),
    "sample": ("spark", "sample_dir"),
    "large": ("large_spark", "sample_dir"),
}


@pytest.fixture(scope="session", autouse=True)
def running_queries(request):
    """Run the queries needed by the selected tests concurrently, since a single test leaves most cores idle."""
    queries = discover_queries()
    pool = ThreadPoolExecutor(3)
    futures = {}

    def run_query(name, session, data_dir):
        df = queries[name](session, data_dir)
        return data_dir, df.columns, df.collect()

    for item in (
        item for item in request.session.items if "query_result" in item.fixturenames
    ):
        name, fixture_names = (
            item.callspec.params["name"],
            DATASET_FIXTURES[item.callspec.params["setting"]],
        )
        with suppress(pytest.skip.Exception):
            futures[item.nodeid] = pool.submit(
                run_query, name, *map(request.getfixturevalue, fixture_names)
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def query_result(request, running_queries, setting):
    """The data directory, columns and rows for the query and setting that the test is parametrized with."""
    request.getfixturevalue(DATASET_FIXTURES[setting][1])
    return running_queries.pop(request.node.nodeid).result()


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def stop_at_commit(monkeypatch, store):
    """A context manager that simulates a crash just before or just after the n-th commit to the test's store."""

    @contextmanager
    def crash_at_commit(nth: int = 1, after: bool = False):
        original_publish = files.publish_text
        commit_counter = count(1)

        def publish_or_crash(spark, path, text):
            should_crash = path.startswith(store.root) and next(commit_counter) >= nth
            if after or not should_crash:
                original_publish(spark, path, text)
            if should_crash:
                raise SimulatedCrash("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(files, "publish_text", publish_or_crash)
            yield

    return crash_at_commit
