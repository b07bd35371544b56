import os
from pathlib import Path

import pytest

from tacticmap.session import build_session
from tests.awkward_data import write_edge_case_tables
from tests.building import STRESS_SETTINGS

_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tacticmap-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def unkind_spark(spark):
    """Return a session with non-default settings that force large-data code paths on small data."""
    session = spark.newSession()
    for key, value in STRESS_SETTINGS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
