"""Shared fixtures for the SparkSession and input table directories."""

from contextlib import ExitStack

import pytest

from tests import awkward, small_shop
from tests.support import LARGE_DATA_CONF, sample_dir, settings_changed, write_inputs
from tillworks.session import build_session

# The tests run many small plans, for which the optimising JIT compiler costs more than it saves.
TEST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession in a time zone with DST to expose time zone dependencies."""
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.extraJavaOptions": TEST_JVM_OPTIONS,
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides the Spark config until the end of the test."""
    with ExitStack() as stack:
        yield lambda conf: stack.enter_context(settings_changed(spark, conf))


@pytest.fixture
def as_if_large(configure):
    configure(LARGE_DATA_CONF)


@pytest.fixture(scope="session")
def sample():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_inputs(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_inputs(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def shop(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("shop"), small_shop.TABLES)
