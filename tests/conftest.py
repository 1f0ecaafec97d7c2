import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support.odd_rows import EDGE_CASE_ROWS
from tests.support.tables import extend_tables, write_tables
from wardtalk.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a non-UTC Spark session so that jobs that depend on the session time zone fail."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample tables (about 6,000 posts)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_sample_dir(spark, sample_dir, tmp_path_factory) -> str:
    """Return the path to the sample tables extended with edge-case rows."""
    return extend_tables(
        sample_dir, tmp_path_factory.mktemp("odd-sample"), **EDGE_CASE_ROWS
    )


@pytest.fixture
def make_tables(spark, tmp_path_factory) -> Callable[..., str]:
    """Provide a factory that writes rows as input tables in a new directory and returns its path."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("tables"), **tables)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark configs for one test. Use only for keys the session leaves at their default."""
    overridden_keys = []

    def set_conf(key: str, value: object) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def many_tasks(configure) -> None:
    """Disable AQE partition coalescing so small shuffles span multiple tasks, as large ones do."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")
