"""Shared pytest fixtures."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from wardlight.queries.inputs import create_empty_warehouse
from wardlight.scratch import scratch_scope
from wardlight.session import build_session
from wardlight.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def session() -> SparkSession:
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "2",
        # Use a time zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Chicago",
    }
    spark_session = build_session("local[*]", conf)
    spark_session.sparkContext.setLogLevel("OFF")
    return spark_session


@pytest.fixture
def spark(session: SparkSession) -> Iterator[SparkSession]:
    with scratch_scope(session):
        yield session


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return create_empty_warehouse(spark)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward.write(awkward.generate_tables(), tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    empty_tables = {
        name: table.slice(0, 0) for name, table in awkward.generate_tables().items()
    }
    return awkward.write(empty_tables, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a setter for Spark config overrides and restore the original values on teardown."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
