"""Test batch job output and idempotency across reruns and restarts."""

from __future__ import annotations

import re
from datetime import date
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    collect_rows,
    settings,
    make_clean_rows,
    write_csv_rows,
)
from waybill.jobs import changes, dashboard, full_build, ingest, publish
from waybill.model import exports
from waybill.model.tables import FACT_ORDER_ITEMS, STAR_TABLES
from waybill.model.views import EXECUTIVE_OVERVIEW
from waybill.plans.star import Star
from waybill.sources.deliveries import DEFAULT_MANIFEST
from waybill.sources.tables import Namespace

FACT = FACT_ORDER_ITEMS.name


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the whole application."""


def crash_before_publishing(monkeypatch: pytest.MonkeyPatch, table: str) -> None:
    original_publish = Namespace._publish

    def publish_or_crash(self, name, version):
        if name == table:
            raise SimulatedCrash
        return original_publish(self, name, version)

    monkeypatch.setattr(Namespace, "_publish", publish_or_crash)


def run_full_build(warehouse, input_dir, **options):
    return full_build.build_warehouse(
        warehouse.spark,
        str(input_dir),
        warehouse.root,
        prefix=warehouse.prefix,
        **options,
    )


def test_interrupted_build_completes_on_rerun(warehouse, tidy_csv, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_publishing(patch, FACT)
        run_full_build(warehouse, tidy_csv)
    assert not warehouse.analytics.exists(FACT)

    metrics_df = run_full_build(warehouse, tidy_csv)

    assert collect_rows(metrics_df) == [(4, 2, 48, 0.25, 1, 7.5, 3 / 7, -1)]
    assert [warehouse.read(table.name).count() for table in STAR_TABLES] == [
        2,
        1,
        1,
        1,
        2,
        1096,
        4,
    ]
    report_df = dashboard.refresh_dashboard(warehouse).filter(
        "table_name = 'executive_kpis'"
    )
    assert collect_rows(report_df) == [("executive_kpis", 1, 4, 16)]


def test_missing_file_preserves_staging_table_and_fails_build(
    spark, warehouse, tidy_csv
):
    warehouse.staging.replace("stg_sellers", spark.sql("SELECT 'old' AS seller_id"))
    manifest = {
        (
            f"absent_{file}" if export in (exports.SELLERS, exports.PRODUCTS) else file
        ): export
        for file, export in DEFAULT_MANIFEST.items()
    }

    statuses = ingest.ingest(warehouse, tidy_csv, manifest)

    report = {
        row[0]: row[1:]
        for row in collect_rows(ingest.build_ingest_report(warehouse, statuses))
    }
    assert report["stg_sellers"] == ("missing", None, 1, 0, 3)
    assert report["stg_products"] == ("missing", None, None, None, None)
    assert report["stg_category_translation"] == ("loaded", 1, 1, 0, 8)
    with pytest.raises(
        full_build.IncompleteDelivery, match="stg_products, stg_sellers"
    ):
        run_full_build(warehouse, tidy_csv, manifest=manifest)
    assert warehouse.analytics.tables() == []


def test_failed_build_leaves_published_views_unchanged(warehouse, tidy_csv, tmp_path):
    run_full_build(warehouse, tidy_csv)
    rows_before = [
        collect_rows(view) for view in publish.read_published_views(warehouse)
    ]
    for export, rows in make_clean_rows().items():
        if export is exports.ORDER_REVIEWS:
            rows = [row | {"review_score": 1} for row in rows]
        if export is not exports.SELLERS:
            write_csv_rows(tmp_path / f"{export.raw_name}.csv", export, rows)

    with pytest.raises(full_build.IncompleteDelivery):
        run_full_build(warehouse, tmp_path)

    for view, rows in zip(
        publish.read_published_views(warehouse), rows_before, strict=True
    ):
        assert_same_rows(view, rows)


def test_calendar_range_can_be_inferred_from_orders(spark, odd, empty):
    def get_date_key_range(input_dir: str) -> list[tuple]:
        calendar_df = Star.from_exports(spark, input_dir, calendar=None).read(
            "dim_date"
        )
        return collect_rows(calendar_df.agg(F.min("date_key"), F.max("date_key")))

    assert get_date_key_range(odd) == [(20150101, 20181231)]
    assert get_date_key_range(empty) == [(20160101, 20181231)]


def test_fact_files_are_sorted_by_seller_and_have_bloom_filters(
    spark, warehouse, sample
):
    # Use unique values because Parquet omits Bloom filters for fully dictionary-encoded columns.
    unique_columns = dict.fromkeys(("product_id", "customer_unique_id"), F.uuid())
    fact_df = Star.from_exports(spark, sample).read(FACT).withColumns(unique_columns)
    warehouse.analytics.replace(FACT, fact_df)
    files = [file.removeprefix("file://") for file in warehouse.read(FACT).inputFiles()]

    for file in files:
        seller_ids = (
            pq.ParquetFile(file).read(["seller_id"]).drop_null().column(0).to_pylist()
        )
        assert seller_ids == sorted(seller_ids)
    bloom_filter_columns = duckdb.sql(
        f"SELECT path_in_schema FROM parquet_metadata({files}) WHERE bloom_filter_offset > 0"
    )
    assert set(bloom_filter_columns.fetchall()) == {
        ("product_id",),
        ("customer_unique_id",),
    }
