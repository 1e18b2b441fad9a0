"""Shared Spark session and input fixtures, and support for running tests concurrently."""

import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.logger import PySparkLogger

from keelson.functions.dates import REPORTING_DAY_VARIABLE
from keelson.operators.broadcasts import BROADCAST_SETTING
from keelson.operators.skew import SLICE_SETTING
from keelson.plans.marts.export import SECRET_ENV_VAR
from keelson.session import build_session
from keelson.sources.warehouse import Warehouse
from tests.odd_events import make_edge_case_tables
from tests.support import write_source

MAX_CONCURRENT_TESTS = 6

# Last event date in the sample data.
os.environ[REPORTING_DAY_VARIABLE] = "2024-01-30"

# Dummy secret used only in tests.
os.environ[SECRET_ENV_VAR] = "test-secret"

# Initialize these loggers up front. PySpark creates them lazily on the first error, and uses the
# wrong class if two threads fail at the same time.
PySparkLogger.getLogger("DataFrameQueryContextLogger")
PySparkLogger.getLogger("SQLQueryContextLogger")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # The suite runs thousands of tiny queries, too short to benefit from the C2 JIT.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Return a session that forces large-data query plans and uses a time zone far from UTC.

    The hot-key threshold is 12 rows, and size-based broadcast joins are disabled.
    """
    session = spark.newSession()
    session.conf.set(SLICE_SETTING, "12")
    session.conf.set(BROADCAST_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(scope="session")
def sample_source():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_source():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("odd"), make_edge_case_tables(seed=1))


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def sources(sample_source, odd_source, empty_source):
    return {"sample": sample_source, "odd": odd_source, "empty": empty_source}


@pytest.fixture
def warehouse(request):
    return new_warehouse(request)


def new_folder(request):
    return request.getfixturevalue("tmp_path_factory").mktemp("case")


def new_warehouse(request):
    return Warehouse(request.getfixturevalue("spark"), new_folder(request))


@pytest.fixture(scope="module", autouse=True)
def concurrent_tests(request):
    """Submit a module's ``concurrent`` tests to a thread pool; pytest then awaits each result.

    A single small Spark job leaves most cores idle. Concurrent tests may use parametrized
    arguments, ``tmp_path``, ``warehouse``, and any fixture shared by the whole module.
    """

    def resolve_argument(item, name):
        params = item.callspec.params if hasattr(item, "callspec") else {}
        factories = {"tmp_path": new_folder, "warehouse": new_warehouse}
        if name in params:
            return params[name]
        return (
            factories[name](request)
            if name in factories
            else request.getfixturevalue(name)
        )

    pool = ThreadPoolExecutor(MAX_CONCURRENT_TESTS)
    for item in request.session.items:
        if item.module is request.module and item.get_closest_marker("concurrent"):
            args = [
                resolve_argument(item, name)
                for name in inspect.signature(item.function).parameters
            ]
            item.runtest = pool.submit(item.function, *args).result
    yield
    pool.shutdown(cancel_futures=True)
