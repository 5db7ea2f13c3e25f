import os

import pytest

from firmsift.session import build_session
from tests.made_up import generate_fuzz_tables
from tests.support import Dataset, save_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        # Using only the C1 JIT compiler is faster for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Some clusters disable _SUCCESS markers; tables must still detect their committed writes.
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        # Results must not depend on the time zone, so use one with a fractional-hour UTC offset.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    # Allow two attempts per task so failed tasks are retried, as on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    return Dataset(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_sample():
    return Dataset(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def hostile(tmp_path_factory):
    return Dataset(
        save_tables(tmp_path_factory.mktemp("hostile"), generate_fuzz_tables())
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return Dataset(save_tables(tmp_path_factory.mktemp("empty"), {}))


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing and broadcast joins so small tables behave like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)
