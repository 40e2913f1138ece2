from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from haulwire.session import build_session
from tests.rough_tables import write_dirty_tables
from tests.support import LARGE_INPUT_SETTINGS, settings


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """A SparkSession in a time zone with DST and a half-hour offset, to expose code that assumes UTC."""
    session = build_session(
        "haulwire-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def rough_tables(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> Path:
    tables_dir = tmp_path_factory.mktemp("rough-tables")
    write_dirty_tables(data_root / "sf0.001", tables_dir)
    return tables_dir


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force the large-input code paths on small inputs: materialized intermediates and groups split into blocks."""
    with settings(spark, LARGE_INPUT_SETTINGS):
        yield


@pytest.fixture(params=["whole", "cut"])
def either_size(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_INPUT_SETTINGS if request.param == "cut" else {}):
        yield
