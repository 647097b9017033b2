"""Test that streaming tables are independent of arrival order, batch boundaries and restarts."""

from __future__ import annotations

import os
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_exports import generate_dirty_rows
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_final_plan,
    settings,
    write_csv_rows,
    write_parquet_rows,
)
from waybill.jobs import changes
from waybill.model.exports import ORDER_ITEMS, ORDER_REVIEWS, ORDER_UPDATES, ORDERS
from waybill.plans.staging import stage_export
from waybill.plans.star import Star
from waybill.queries.equivalent_sql import equivalent_sql
from waybill.sources.csv import MISSING_MARKERS, stream_csv_paths
from waybill.sources.deliveries import read_export
from waybill.sources.parquet import stream_export
from waybill.sources.tables import Namespace
from waybill.streaming import sinks, tables
from waybill.streaming.standing import BucketedLookupTable

NUM_PARTS = 3

# Maps each streaming table to its job, streaming sources, static inputs and reference SQL name.
JOBS = {
    tables.FACT: (
        tables.keep_fact,
        [ORDER_ITEMS],
        lambda star: [star],
        "fact_order_items",
    ),
    tables.DAILY_ORDER_VOLUME: (
        tables.keep_daily_order_volume,
        [ORDERS],
        None,
        "distinct_daily_orders",
    ),
    tables.ORDER_STATE: (tables.keep_order_state, [ORDER_UPDATES], None, "order_state"),
    tables.SELLER_SENTIMENT: (
        tables.keep_seller_sentiment,
        [ORDER_REVIEWS],
        lambda star: [star.read("fact_order_items")],
        "seller_sentiment",
    ),
    tables.LATE_REVIEW_ALERTS: (
        tables.keep_late_review_alerts,
        [ORDERS, ORDER_REVIEWS],
        None,
        "late_review_alerts",
    ),
}


def write_landing_file(landing_dir: Path, export, part: int) -> None:
    path = landing_dir / f"{export.raw_name}.parquet" / f"{part}.parquet"
    write_parquet_rows(path, export, generate_dirty_rows()[export][part::NUM_PARTS])


@pytest.fixture
def catch_up(spark, warehouse, odd, tmp_path):
    """Return a function that writes a table's input parts and runs one micro-batch per part."""

    def run(table: str, *parts: int) -> None:
        start_query, exports, get_static_inputs, _ = JOBS[table]
        for export, part in product(exports, parts):
            write_landing_file(tmp_path, export, part)
        streams = [
            stream_export(spark, str(tmp_path), export, batch_bytes=1)
            for export in exports
        ]
        static_inputs = (
            get_static_inputs(Star.from_exports(spark, odd))
            if get_static_inputs
            else []
        )
        query = start_query(warehouse, *streams, *static_inputs)
        query.awaitTermination()
        assert query.lastProgress.batchId == parts[-1]

    return run


def assert_table_is_complete(warehouse, table: str, input_dir: str) -> None:
    stored_df = warehouse.live.read(table)
    reference_sql = equivalent_sql(JOBS[table][-1])
    assert_matches_sql(
        stored_df.drop(*tables.INTERNAL_COLUMNS), reference_sql, input_dir
    )
    assert_same_rows(
        warehouse.spark.table(warehouse.live.catalog_name(table)), stored_df
    )


@pytest.mark.parametrize("table", JOBS)
def test_out_of_order_stream_matches_batch_result_after_restart(
    catch_up, warehouse, odd, table
):
    catch_up(table, 0, 1)
    catch_up(table, 2)

    assert_table_is_complete(warehouse, table, odd)


@pytest.mark.parametrize(
    "table", [tables.FACT, tables.ORDER_STATE, tables.SELLER_SENTIMENT]
)
def test_replaying_written_but_uncommitted_batch_is_idempotent(
    catch_up, warehouse, odd, monkeypatch, table
):
    def fail(*_) -> None:
        raise RuntimeError("lost between the write and its registration")

    catch_up(table, 0, 1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Namespace, "define_view", fail)
        catch_up(table, 2)
    catch_up(table, 2)

    assert_table_is_complete(warehouse, table, odd)


def test_csv_files_are_staged_exactly_once_across_restart(
    spark, warehouse, odd, tmp_path
):
    def start_query(**options):
        paths_stream = stream_csv_paths(spark, str(tmp_path))
        return tables.keep_staged_orders(warehouse, paths_stream, **options)

    rows = generate_dirty_rows()[ORDERS]
    write_csv_rows(tmp_path / "first.csv", ORDERS, rows[::2])
    query = start_query(every="1 second")
    query.processAllAvailable()
    query.stop()
    # Simulate a late-arriving file with an old modification time.
    write_csv_rows(tmp_path / "later" / "second.csv", ORDERS, rows[1::2])
    os.utime(tmp_path / "later" / "second.csv", (1e9, 1e9))
    start_query().awaitTermination()

    raw_df = read_export(spark, odd, ORDERS).replace(["", *MISSING_MARKERS], None)
    assert_same_rows(
        warehouse.staging.read(tables.STAGED_ORDERS), stage_export(ORDERS, raw_df)
    )


def test_bucketed_lookup_table_is_not_shuffled_or_sorted(spark):
    lookup_table = BucketedLookupTable(
        spark.range(1000).selectExpr("string(id % 500) AS k", "id"), "k"
    )
    batch_df = spark.range(40).selectExpr("string(id % 4) AS k")

    large_scale_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 50,
    }
    with settings(spark, large_scale_conf):
        matched_df = lookup_table.matching(batch_df)
        plan_above_scan = get_final_plan(matched_df).split("FileScan")[0]

    assert "Exchange" not in plan_above_scan and "Sort" not in plan_above_scan
    assert matched_df.count() == 8


def test_uses_rocksdb_state_store_and_restores_session_conf(spark, warehouse, odd):
    query = tables.keep_order_state(warehouse, stream_export(spark, odd, ORDER_UPDATES))
    query.awaitTermination()

    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert [spark.conf.get(name, None) for name in sinks.STATE_STORE_SETTINGS] == [
        None,
        None,
    ]
