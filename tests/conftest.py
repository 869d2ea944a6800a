import os

import pytest

from pedalcast.session import session_builder
from pedalcast.sources.outputs import Outputs
from tests.odd_tables import write_edge_case_tables
from tests.support import Dataset


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("pedalcast-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.ui.showConsoleProgress", "false")
        # Unix socket paths have a length limit that the JVM's temporary directory may exceed.
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.python.unix.domain.socket.dir", "/tmp")
        # Use a time zone with daylight saving time to expose unintended shifts of wall-clock timestamps.
        .config("spark.sql.session.timeZone", "Europe/Brussels")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables() -> Dataset:
    """Return the sample dataset with 100 sites."""
    return Dataset(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def tiny_tables() -> Dataset:
    """Return the sample dataset with 10 sites."""
    return Dataset(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> Dataset:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd_tables"))


@pytest.fixture
def outputs(spark, tmp_path) -> Outputs:
    return Outputs(spark, str(tmp_path / "outputs"))


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins to simulate large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
