import os

import pytest

from tests.awkward_tables import write_edge_case_tables
from tests.support import LARGE_DATA_CONF
from tillroll.session import build_session, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession in a time zone with DST. Results must not depend on the session time zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
