"""End-to-end CLI tests, from CSV ingestion to warehouse queries."""

from __future__ import annotations

import json

import pytest

from tests.support import collect_rows
from waybill.cli import main
from waybill.model.exports import DELIVERED_AT, EXPORTS, ORDER_UPDATES, ORDERS


@pytest.fixture
def run(spark, tmp_path_factory):
    """Provide a helper that runs a command, asserts that it succeeds and returns its output rows."""

    def run_command(*args: str) -> list[tuple]:
        output_path = str(tmp_path_factory.mktemp("result") / "rows")
        assert main([*args, "--output", output_path]) == 0
        return collect_rows(spark.read.parquet(output_path))

    return run_command


@pytest.fixture
def target(warehouse) -> list[str]:
    return [warehouse.root, "--prefix", warehouse.prefix]


def test_audit_and_profile(run, tidy_csv):
    findings = {row for row in run("audit", tidy_csv) if row[2] and row[1] != "rows"}

    assert findings == {
        ("raw_customers", "short_zip", 2),
        ("raw_order_reviews", "has_null", 3),
        ("raw_order_reviews", "no_title", 3),
    }
    assert ("raw_order_items", "price", 6, "number", 4, 4) in run("profile", tidy_csv)


def test_query_reads_csv_exports_and_prints_result(spark, tidy_csv, capsys):
    assert main(["query", "daily_order_volume", tidy_csv]) == 0
    assert "2018-03-02" in capsys.readouterr().out


def test_ingest_and_build_fail_on_missing_file(
    spark, target, tidy_csv, tmp_path, caplog
):
    manifest = tmp_path / "manifest.json"
    manifest.write_text(
        json.dumps({"raw_sellers.csv": "stg_sellers", "gone.csv": "stg_orders"})
    )

    assert main(["ingest", tidy_csv, *target, "--manifest", str(manifest)]) == 1
    assert "stg_orders is missing" in caplog.text
    assert main(["build", tidy_csv, *target, "--manifest", str(manifest)]) == 1


def test_refresh_requires_staging_tables(spark, target, caplog):
    assert main(["refresh", *target]) == 1
    assert "there is no table stg_" in caplog.text
