"""Readers for Parquet exports at ``<folder>/raw_<table>.parquet`` (a file or a folder of files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.model.exports import Export
from waybill.sources.files import (
    BATCH_BYTES,
    create_file_stream_reader,
    escape_glob_path,
)


def read_parquet_export(spark: SparkSession, path: str, export: Export) -> DataFrame:
    """Read an export with its declared schema, avoiding schema inference from file footers."""
    return spark.read.schema(export.schema).parquet(escape_glob_path(path))


def stream_export(
    spark: SparkSession, folder: str, export: Export, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read an export as a stream, starting with existing files and then picking up new ones."""
    # The file stream source rejects a single-file path but accepts a glob that matches one file.
    pattern = f"{escape_glob_path(str(folder))}/{{{export.raw_name}.parquet}}"
    return create_file_stream_reader(spark, export.schema, batch_bytes).parquet(pattern)
