"""Shared fixtures for the Spark session, sample data and temporary warehouses."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelfline.session import build_session
from shelfline.sources.warehouse import Warehouse, temporary_warehouse

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    folder = tmp_path_factory.mktemp("spark")
    # The suite runs many short jobs, which finish faster without the JVM's optimising compiler.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    settings = {
        "spark.buffer.pageSize": "1m",
        "spark.checkpoint.dir": str(folder / "checkpoints"),
        "spark.driver.extraJavaOptions": java_options,
        "spark.driver.memory": "4g",
        "spark.log.level": "OFF",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(folder / "managed"),
    }
    # Allow two attempts per task so that tests can inject a task failure.
    return build_session("local[*,2]", settings)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample archives sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Iterator[Warehouse]:
    with temporary_warehouse(spark, str(tmp_path / "warehouse")) as tmp_warehouse:
        yield tmp_warehouse


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[Mapping[str, object]], None]]:
    """Yield a function that overrides session settings, and restore them after the test."""
    original_settings: dict[str, str | None] = {}

    def override_settings(settings: Mapping[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in reversed(original_settings.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
