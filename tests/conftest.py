import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    LARGE_SCALE_CONF,
    build_valid_tables,
    session_settings,
    write_source,
)
from thermoline import create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with daylight saving time, which must not affect any result."""
    session = create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            # The suite runs thousands of tiny jobs, so fast JIT compilation matters more than peak throughput.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_source(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(), files=2
    )


@pytest.fixture(scope="session")
def clean(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("clean"), build_valid_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def configure(spark):
    """Yield a function that overrides the session configuration for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(session_settings(spark, settings))


@pytest.fixture
def at_scale(configure):
    configure(LARGE_SCALE_CONF)
