"""Shared fixtures for the Spark session and the test export directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_exports import generate_dirty_rows
from tests.support import make_clean_rows, write_csv_rows, write_exports
from waybill.session import build_session
from waybill.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
            # Past DST transitions in this zone skipped midnight, which exposes time zone bugs.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(spark_dir / "shared"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir: Path) -> str:
    """Return the path to a sample marketplace dataset of about 3,000 orders."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a small marketplace dataset with many kinds of data quality issues."""
    return write_exports(tmp_path_factory.mktemp("odd"), generate_dirty_rows())


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a set of empty exports."""
    return write_exports(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def tidy_csv(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a batch of nine CSV files that pass all validation rules."""
    csv_dir = tmp_path_factory.mktemp("delivery")
    for export, rows in make_clean_rows().items():
        write_csv_rows(csv_dir / f"{export.raw_name}.csv", export, rows)
    return str(csv_dir)


@pytest.fixture(params=["sample", "odd", "empty"])
def exports_folder(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the three marketplace datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark)
