"""Shared Spark session and input data fixtures."""

import inspect
import os
from concurrent.futures import ThreadPoolExecutor, wait
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from coverbook.operators.joins import BROADCAST_BYTES_SETTING
from coverbook.operators.sequences import MIN_SLICE_ROWS_SETTING
from coverbook.session import build_session
from coverbook.sources.feeds import Feeds
from coverbook.sources.warehouse import Warehouse
from tests.messy import MessyDataGenerator, write_tables

# Tests that use only these fixtures are safe to run concurrently.
SHARED_FIXTURES = {"spark", "strained", "sample_data", "messy_dir", "inputs"}
PER_TEST_FIXTURES = {"tmp_path", "warehouse"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            # Some tests deliberately and repeatedly delete shuffle output, forcing stage retries.
            "spark.stage.maxConsecutiveAttempts": "100",
            # The tests run thousands of tiny jobs, so these settings reduce per-job overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """A session that triggers skew handling on tiny tables and disables broadcast joins."""
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_SETTING, "10")
    session.conf.set(BROADCAST_BYTES_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # This time zone skipped 30 December 2011, which must not affect any result.
    session.conf.set("spark.sql.session.timeZone", "Pacific/Apia")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The folder that holds the sample tables in the sizes sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"), **MessyDataGenerator(1).tables()
    )


@pytest.fixture(scope="session")
def inputs(
    spark, strained, sample_data, messy_dir, tmp_path_factory
) -> dict[str, Feeds]:
    """The input datasets that every job must handle."""
    return {
        "sample": Feeds(spark, str(sample_data / "sf0.001")),
        "messy": Feeds(strained, messy_dir),
        "empty": Feeds(spark, write_tables(tmp_path_factory.mktemp("empty"))),
    }


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def _started_cases():
    pool = ThreadPoolExecutor(6)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, _started_cases):
    """Run a check concurrently for all selected cases of this test, and wait for the current case.

    Query planning dominates the runtime of tiny Spark jobs, so running several at once is faster.
    """
    pool, futures = _started_cases

    def run_check(check) -> None:
        for item in request.session.items:
            if item.function is request.function and item.nodeid not in futures:
                futures[item.nodeid] = pool.submit(check, **item.callspec.params)
        futures[request.node.nodeid].result()

    return run_check


@pytest.fixture(autouse=True)
def _run_with_neighbours(request, _started_cases, tmp_path_factory):
    """Run all of a module's independent Spark tests concurrently, like `side_by_side`."""
    pool, futures = _started_cases

    def get_params(item) -> dict:
        return item.callspec.params if hasattr(item, "callspec") else {}

    def get_fixtures(item) -> set[str]:
        return set(inspect.signature(item.function).parameters) - set(get_params(item))

    def is_independent(item) -> bool:
        return (
            bool(get_fixtures(item))
            and get_fixtures(item) <= SHARED_FIXTURES | PER_TEST_FIXTURES
        )

    def submit_test(item) -> None:
        test_dir = tmp_path_factory.mktemp("test")
        session = request.getfixturevalue("spark")
        per_test = {
            "tmp_path": test_dir,
            "warehouse": Warehouse(session, str(test_dir / "warehouse")),
        }
        fixture_values = {
            name: per_test.get(name) or request.getfixturevalue(name)
            for name in get_fixtures(item)
        }
        futures[item.nodeid] = pool.submit(
            item.function, **fixture_values, **get_params(item)
        )

    def run_if_independent() -> bool:
        if not is_independent(request.node):
            if "side_by_side" not in request.fixturenames:
                wait(futures.values())
            return False
        for item in filter(is_independent, request.session.items):
            if item.module is request.module and item.nodeid not in futures:
                submit_test(item)
        futures[request.node.nodeid].result()
        return True

    return run_if_independent


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    return pyfuncitem.funcargs["_run_with_neighbours"]() or None
