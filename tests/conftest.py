import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyshelf import build_session
from tests import odd_store
from tests.building import write_store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # On tiny datasets, compilation takes more time than execution.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the time zone, so use one far from UTC and with daylight saving.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds the sample stores sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_store.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_store(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def start_cases(request):
    """Provide a function that submits all selected cases of a parametrized test to a thread pool.

    On small datasets a single query leaves most cores idle. Each test case then just waits on its own future.
    """
    pool = ThreadPoolExecutor(max_workers=6)

    def submit_cases(test_func, run_case):
        cases = [
            item.callspec.params
            for item in request.session.items
            if item.function is test_func
        ]
        return {
            frozenset(case.values()): pool.submit(run_case, **case) for case in cases
        }

    yield submit_cases
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def settings(spark):
    """Provide a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    set_conf(dict(original_conf))


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
