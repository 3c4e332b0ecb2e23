import os
from concurrent.futures import ThreadPoolExecutor
from itertools import count
from pathlib import Path

import pytest

from mailtally.session import build_session
from tests.accounts import write_account
from tests.awkward import make_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "mailtally-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # The tests run thousands of tiny stages, too short to benefit from the optimising JIT.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=600m -XX:+UseParallelGC"
                " -Djdk.lang.Process.launchMechanism=VFORK"
            ),
            # Without its native library, Hadoop spawns a process for each local file and directory.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.hadoop.mapreduce.fileoutputcommitter.algorithm.version": "2",
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a DST time zone that no job uses, to expose any reliance on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def pool(spark):
    """Yield a thread pool for concurrent jobs; on small tables a job mostly waits for Spark."""

    def set_active_session():
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)

    thread_pool = ThreadPoolExecutor(6, initializer=set_active_session)
    yield thread_pool
    thread_pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def start_cases(request, pool):
    """Return a function that submits a parametrised test's selected cases, keying futures by node ID."""

    def submit_cases(test, run_case):
        cases = (item for item in request.session.items if item.function is test)
        return {
            case.nodeid: pool.submit(run_case, **case.callspec.params) for case in cases
        }

    return submit_cases


def _sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables {name}",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir():
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_account(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_account(tmp_path_factory.mktemp("empty"), metric_catalog=[])


@pytest.fixture
def account(tmp_path):
    """Return a factory that writes an account from the given rows and returns its directory."""
    account_ids = count()
    return lambda **tables: write_account(
        tmp_path / f"account-{next(account_ids)}", **tables
    )


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")
