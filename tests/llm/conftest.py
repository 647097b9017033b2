"""Fixtures for the corpus operators."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame, DataFrameWriter


@pytest.fixture
def chance() -> random.Random:
    return random.Random(11)


@pytest.fixture
def stored(monkeypatch: pytest.MonkeyPatch) -> list[DataFrame]:
    """Capture every intermediate DataFrame written to Parquet during the test."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, path: str) -> None:
        written_dfs.append(writer._df)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return written_dfs
