"""Load a delivery of CSV exports into cleaned staging tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.measures import sum_or_zero
from waybill.operators.reshape import union_with_label
from waybill.plans.staging import stage_export
from waybill.session import run_in_parallel
from waybill.sources.csv import read_csv_export
from waybill.sources.deliveries import Manifest, resolve_manifest
from waybill.sources.files import StoragePath
from waybill.warehouse import Warehouse

log = logging.getLogger(__name__)

LOADED, MISSING = "loaded", "missing"


def ingest(
    warehouse: Warehouse, folder: str, manifest: Manifest | None = None
) -> dict[str, str]:
    """Overwrite the staging table for each file in the manifest, which defaults to the folder's.

    A missing file leaves its table unchanged and doesn't block the others. Rows are cleaned
    without a shuffle. Returns ``LOADED`` or ``MISSING`` for each staging table.
    """
    manifest = manifest or resolve_manifest(warehouse.spark, folder)

    def load_file(file: str) -> tuple[str, str]:
        export, path = manifest[file], f"{folder}/{file}"
        if not StoragePath(warehouse.spark, path).exists():
            log.warning(
                "%s is missing, so %s stays as it was", path, export.staging_name
            )
            return export.staging_name, MISSING
        raw = read_csv_export(warehouse.spark, path, export)
        warehouse.staging.replace(export.staging_name, stage_export(export, raw))
        log.info("loaded %s from %s", export.staging_name, path)
        return export.staging_name, LOADED

    return dict(run_in_parallel(warehouse.spark, load_file, manifest))


def build_ingest_report(warehouse: Warehouse, statuses: Mapping[str, str]) -> DataFrame:
    """Summarize an ``ingest`` run by profiling the currently stored staging tables.

    ``rows_loaded`` is null for a missing file. ``rows_stored``, ``null_cells`` and ``text_chars``
    are null for a table that doesn't exist.
    """
    null_metric = F.lit(None).cast("bigint")

    def profile_table(table: str, status: str) -> DataFrame:
        if warehouse.staging.exists(table):
            df, row_count = warehouse.staging.read(table), F.count("*")
            null_count = sum(row_count - F.count(name) for name in df.columns)
            char_count = sum(
                sum_or_zero(F.length(name))
                for name, dtype in df.dtypes
                if dtype == "string"
            )
        else:
            df, row_count, null_count, char_count = (
                warehouse.spark.range(1),
                null_metric,
                null_metric,
                null_metric,
            )
        return df.select(
            F.lit(status).alias("status"),
            (row_count if status == LOADED else null_metric).alias("rows_loaded"),
            row_count.alias("rows_stored"),
            null_count.alias("null_cells"),
            char_count.alias("text_chars"),
        )

    return union_with_label(
        "table_name",
        {table: profile_table(table, statuses[table]) for table in statuses},
    )
