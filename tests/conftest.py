import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from kithlink import settings
from kithlink.session import build_session
from tests import awkward

pytest.register_assert_rewrite("tests.support")

# Low thresholds let a few hundred rows exercise the code paths intended for billions of rows.
TIGHT_LIMITS = {
    settings.BROADCAST_BYTES.key: "1500",
    settings.ROWS_PER_TASK.key: "300",
    settings.BLOCK_ROWS.key: "64",
    settings.HUB_DEGREE.key: "12",
    settings.RANGE_BYTES.key: "700",
}


@pytest.hookimpl(trylast=True)
def pytest_collection_modifyitems(items):
    """Start the SQL comparisons first and check them last, so they overlap with other tests."""
    sql_tests = [item for item in items if "outcomes" in item.fixturenames]
    items[:] = (
        sql_tests[:1]
        + [item for item in items if item not in sql_tests]
        + sql_tests[1:]
    )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "kithlink-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Thousands of tiny jobs run fastest with low parallelism, C1-only JIT and small pages.
            "spark.default.parallelism": "2",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.buffer.pageSize": "1m",
            # Use a non-UTC zone to catch any dependency on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tight_spark(spark):
    """Return a session whose low thresholds force salted joins, hub handling and file splits."""
    session = spark.newSession()
    for key, value in TIGHT_LIMITS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="module")
def pool():
    """Provide a thread pool for a module's fixtures to submit Spark jobs concurrently."""
    executor = ThreadPoolExecutor(6)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out put")
