"""Shared fixtures: a session-scoped SparkSession and common test data."""

import pytest

from reelgap.operators.reshape import create_small_dataframe
from reelgap.session import build_session
from tests.awkward import write_edge_case_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    return build_session("local[*]", config)


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a small DataFrame from a schema and rows; single-column rows may be scalars."""

    def build(schema: str, *rows):
        return create_small_dataframe(
            spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
        )

    return build


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_sources(output_dir)
    return str(output_dir)


@pytest.fixture
def configure(spark):
    """Override Spark configuration for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def tiny_splits(configure):
    """Force Spark to read even small files as multiple input splits."""
    configure({"spark.sql.files.maxPartitionBytes": "256"})
