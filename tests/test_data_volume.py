"""Tests for the shuffle volume and storage size of loads with automatic broadcast joins disabled."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path
from urllib.parse import urlparse

import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tests.support import assert_same_rows, settings
from waybill.jobs import changes
from waybill.model import exports
from waybill.model.tables import FACT_ORDER_ITEMS, Field, ForeignKey, Table
from waybill.operators import sieve
from waybill.operators.constraints import validate_constraints
from waybill.plans.staging import stage_export
from waybill.plans.star import Star
from waybill.sources.scratch import create_local_dataframe

FACT = FACT_ORDER_ITEMS.name
ORDERS, ITEMS, CHANGES = 1_000, 20_000, 10


@pytest.fixture(autouse=True)
def without_broadcasts(spark) -> Iterator[None]:
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture
def star(spark) -> Star:
    """Build a star schema from valid data with many items per order and a small change feed."""
    column_exprs = {
        **dict.fromkeys(("order_id", "customer_id"), f"md5(string(id % {ORDERS}))"),
        **dict.fromkeys(("product_id", "seller_id"), "md5(string(id % 37))"),
        **dict.fromkeys(("order_item_id", "update_id", "product_category_name"), "id"),
        **dict.fromkeys((*exports.MILESTONE_COLUMNS, "updated_at"), "'2018-03-01'"),
        "customer_unique_id": "md5(string(-id))",
    }
    row_counts = {exports.ORDER_ITEMS: ITEMS, exports.ORDER_UPDATES: CHANGES}

    def build_staged_df(export):
        columns = (
            f"CAST({column_exprs.get(name, 1)} AS {dtype}) {name}"
            for name, dtype in export.columns.items()
        )
        return stage_export(
            export,
            spark.range(0, row_counts.get(export, ORDERS), 1, 2).selectExpr(*columns),
        )

    return Star(spark, build_staged_df)


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute a DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node: JavaObject) -> int:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return sum_shuffle_records(execution.executedPlan())


def track_write_shuffles(monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Return a list that records ``count_shuffled_rows`` for each subsequent Parquet write."""
    shuffle_counts = []
    original_write = DataFrameWriter.parquet

    def count_and_write(writer, path, **options):
        shuffle_counts.append(count_shuffled_rows(writer._df))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    return shuffle_counts


@pytest.mark.parametrize(("words", "most"), [(sieve.SIEVE_WORDS, 510), (1, 5_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", words)
    df = spark.range(5_000).selectExpr("nullif(id, 7) AS id")
    keys_df = spark.range(0, 5_000, 10).selectExpr("int(id) AS id")

    candidates_df, unmatched_df = sieve.bloom_split_by_key(df, keys_df, ["id"])

    assert_same_rows(candidates_df.union(unmatched_df), df)
    assert unmatched_df.filter("id % 10 = 0").isEmpty()
    assert candidates_df.count() <= most
    assert sieve.bloom_filter_by_key(df, keys_df.limit(0), ["id"]).isEmpty()


def test_merged_table_read_shuffles_only_changed_keys(spark, warehouse):
    warehouse.live.replace("t", spark.range(ITEMS).withColumn("n", F.lit(0)))
    warehouse.live.merge(
        "t", ["id"], create_local_dataframe(spark, [(5, 1), (-1, 1)], "id long, n int")
    )
    merged_df = warehouse.live.read("t")

    assert count_shuffled_rows(merged_df) < 100
    assert_same_rows(merged_df.groupBy("n").count(), [(0, ITEMS - 1), (1, 2)])


@pytest.mark.parametrize("words", [sieve.SIEVE_WORDS, 1])
def test_constraint_validation_is_exact_even_with_saturated_bloom_filter(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", words)
    parent_table = Table("parent", ("id",), (Field("id", "bigint"),))
    fields = tuple(Field(name, "bigint") for name in ("a", "b", "parent"))
    child_table = Table(
        "child", ("a", "b"), fields, (ForeignKey("parent", parent_table),)
    )
    expected_rows = [
        *((n, 0, n, 1, "no_parent:parent" if n % 2 else "") for n in range(600)),
        (None, 1, 2, 1, ""),
        (1, None, None, 3, ""),
        (None, None, 2, 2, "shared_key"),
        (None, None, 3, 1, "no_parent:parent shared_key"),
    ]
    rows = [row for *row, copies, _ in expected_rows for _ in range(copies)]

    input_df = create_local_dataframe(spark, rows, "a long, b long, parent long")
    result = validate_constraints(
        input_df, child_table, lambda _: spark.range(0, 600, 2)
    )

    assert_same_rows(result.rows, expected_rows)
    assert result.built == len(rows)


def test_stored_appended_and_validated_ids_are_compressed(spark, warehouse):
    ids_df = spark.range(0, ITEMS, 1, 1).selectExpr("md5(string(id)) AS k")
    warehouse.staging.replace("t", ids_df)
    warehouse.staging.append("t", ids_df, "again")
    result = validate_constraints(
        ids_df, Table("t", ("k",), (Field("k", "string"),)), warehouse.read
    )

    for df in (warehouse.staging.read("t"), result.rows):
        files = [Path(urlparse(file).path) for file in df.inputFiles()]
        assert sum(file.stat().st_size for file in files) < 20 * df.count()
