"""Locate and read Parquet or CSV exports in a delivery folder."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from waybill.model.exports import EXPORTS, Export
from waybill.sources.csv import read_csv_export
from waybill.sources.files import StoragePath
from waybill.sources.parquet import read_parquet_export

# Maps each CSV file name in a delivery to its export.
Manifest = Mapping[str, Export]

DEFAULT_MANIFEST: Manifest = {f"{export.raw_name}.csv": export for export in EXPORTS}
MANIFEST_FILE = "manifest.json"


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Read and validate a JSON manifest that maps file names to staging tables."""
    file = StoragePath(spark, path)
    if not file.exists():
        raise FileNotFoundError(f"{path} doesn't exist")
    tables_by_file = json.loads(file.read_text())
    exports_by_table = {export.staging_name: export for export in EXPORTS}
    if unknown := [
        table for table in tables_by_file.values() if table not in exports_by_table
    ]:
        raise ValueError(
            f"{path} names {unknown}, but the tables are {', '.join(exports_by_table)}"
        )
    if len(set(tables_by_file.values())) < len(tables_by_file):
        raise ValueError(f"{path} names two files for one table")
    return {name: exports_by_table[table] for name, table in tables_by_file.items()}


def resolve_manifest(spark: SparkSession, folder: str) -> Manifest:
    """The folder's own ``manifest.json``, or else the usual file names."""
    path = f"{folder}/{MANIFEST_FILE}"
    return (
        read_manifest(spark, path)
        if StoragePath(spark, path).exists()
        else DEFAULT_MANIFEST
    )


def read_export(spark: SparkSession, folder: str, export: Export) -> DataFrame:
    """Read a raw export from ``raw_<table>.parquet``, falling back to its CSV file."""
    path = f"{folder}/{export.raw_name}.parquet"
    if StoragePath(spark, path).exists():
        return read_parquet_export(spark, path, export)
    files_by_export = {
        table: file for file, table in resolve_manifest(spark, folder).items()
    }
    path = f"{folder}/{files_by_export.get(export, f'{export.raw_name}.csv')}"
    if not StoragePath(spark, path).exists():
        raise FileNotFoundError(
            f"{folder} has {export.raw_name} neither as Parquet nor as CSV"
        )
    return read_csv_export(spark, path, export)
