"""Shared fixtures for the Spark session and test data directories."""

import inspect
import os
import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest

from evenhand.cluster import session_builder, create_small_table
from evenhand.operators.joins import BROADCAST_LIMIT_CONF_KEY
from tests.odd_rows import write_edge_case_tables


def pytest_addoption(parser):
    parser.addoption(
        "--trees", type=int, default=12, help="trees per ensemble; 300 is full size"
    )


@pytest.fixture(scope="session")
def trees(request):
    return request.config.getoption("--trees")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("evenhand-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # Keep small inputs in multiple partitions to exercise the merging of partial results.
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.default.parallelism", "4")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "false")
        # Use a non-UTC time zone to verify that months and weeks are still computed in UTC.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def data_dir():
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    """Return a data directory with over 5,000 training records per dataset."""
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_dir, tmp_path_factory):
    """Return a data directory containing the smallest tables with edge-case rows added."""
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir, output_dir)
    return str(output_dir)


@pytest.fixture(scope="module")
def _query_runs(request, spark, odd_dir, trees):
    """Run the queries for a module's selected tests concurrently to reduce test time."""

    def run_query(query):
        kwargs = (
            {"trees": trees} if "trees" in inspect.signature(query).parameters else {}
        )
        return query(spark, odd_dir, **kwargs).toArrow()

    tests = [test for test in request.session.items if test.module is request.module]
    queries = [
        test.callspec.params["query"] for test in tests if "result" in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {query: pool.submit(run_query, query) for query in queries}


@pytest.fixture
def result(_query_runs, query):
    """Return the output of the parametrized ``query`` on the edge-case tables as an Arrow table."""
    return _query_runs[query].result()


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that creates a DataFrame from a schema and rows."""
    return lambda schema, rows: create_small_table(spark, list(rows), schema)


@pytest.fixture
def no_broadcast(spark):
    """Set the broadcast limit to zero so that group aggregates are never broadcast."""
    spark.conf.set(BROADCAST_LIMIT_CONF_KEY, "0")
    yield
    spark.conf.unset(BROADCAST_LIMIT_CONF_KEY)


@pytest.fixture
def tiny_batches(spark):
    """Reduce the Arrow batch size so that groups and blocks span multiple pandas batches."""
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(conf_key, "100")
    yield
    spark.conf.unset(conf_key)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def count_jobs(spark):
    """Return a helper that runs a function and counts the Spark jobs it triggers."""

    def run_and_count(func):
        context = spark.sparkContext
        group_id = uuid.uuid4().hex
        context.setLocalProperty("spark.jobGroup.id", group_id)
        try:
            func()
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)
        return len(context.statusTracker().getJobIdsForGroup(group_id))

    return run_and_count
