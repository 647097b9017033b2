"""Test that table writes are atomic and that the catalog and ``read`` return the same rows."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from waybill.sources import scratch, tables
from waybill.sources.layout import TableLayout, Partitioning
from waybill.sources.scratch import (
    materialize,
    allocate_scratch_folder,
    create_local_dataframe,
)
from waybill.sources.tables import Namespace


@pytest.fixture
def space(spark, tmp_path, warehouse) -> Namespace:
    layout = TableLayout(
        Partitioning("tens", "n", lambda n: (n / 10).cast("int")), sort_by=("k",)
    )
    return Namespace(
        spark, warehouse.staging.name, f"{tmp_path}/it's [here]", {"parted": layout}
    )


@pytest.fixture
def frame(spark):
    return lambda *rows: create_local_dataframe(spark, rows, "n int, k string")


def assert_table_equals(
    namespace: Namespace, table: str, expected: list[tuple]
) -> None:
    assert_same_rows(namespace.read(table), expected)
    assert_same_rows(namespace.spark.table(namespace.catalog_name(table)), expected)


def test_replace_overwrites_rows_and_schema_without_affecting_open_readers(
    spark, space, frame
):
    space.replace("t", frame((1, "a")))
    snapshot_df = space.read("t")
    space.replace("t", spark.sql("SELECT 'new' AS other"))

    assert_table_equals(space, "t", [("new",)])
    assert_same_rows(snapshot_df, [(1, "a")])


def test_failed_write_preserves_previous_version(spark, space, frame):
    space.replace("t", frame((1, "a")))
    with pytest.raises(Exception, match="disk full"):
        failing_expr = F.assert_true(F.col("id") < 8, "disk full").cast("int")
        space.replace("t", spark.range(9).select(failing_expr))
    assert_table_equals(space, "t", [(1, "a")])

    space.replace("t", frame((2, "b")))
    assert_table_equals(space, "t", [(2, "b")])


@pytest.mark.parametrize(
    ("compact_at", "folders"),
    [(0, 99), (1e9, 2), (1e9, 99)],
    ids=["compact", "fold", "accumulate"],
)
def test_merge_upserts_and_deletes_rows(space, frame, monkeypatch, compact_at, folders):
    monkeypatch.setattr(tables, "COMPACT_AT", compact_at)
    monkeypatch.setattr(tables, "MAX_CHANGE_FOLDERS", folders)
    space.replace("t", frame((1, "a"), (2, "a"), (3, "b"), (3, "b"), (4, "c")))
    for _ in range(2):
        space.merge("t", ["k"], frame((5, "a"), (6, "d")))
        space.tidy("t")
    space.merge("t", ["k"], frame((7, "d"), (8, "d")), keys=frame((0, "c"), (0, "d")))
    expected = [(5, "a"), (3, "b"), (3, "b"), (7, "d"), (8, "d")]

    assert_table_equals(space, "t", expected)
    space.compact("t")
    assert_table_equals(space, "t", expected)


def test_merge_writes_only_changed_rows(spark, space, frame):
    large_df = spark.range(50_000).selectExpr("int(id) AS n", "md5(string(id)) AS k")
    space.replace("t", large_df)
    for step in (2, 3, 5):
        space.merge("t", ["k"], large_df.filter(f"n % {step} = 0"))
    base_files = set(space.read("t").inputFiles())

    space.merge("t", ["k"], frame((1, "new")))

    assert base_files < set(space.read("t").inputFiles())
    new_files = Path(space.location("t").removeprefix("file:")).glob("*.parquet")
    assert sum(file.stat().st_size for file in new_files) < 10_000
    assert space.read("t").count() == 50_001


def test_append_is_idempotent_and_merge_updates_appended_rows(space, frame):
    for batch_id, row in [("1", (1, "a")), ("2", (2, "b")), ("2", (2, "b"))]:
        space.append("t", frame(row), batch_id)
    assert_table_equals(space, "t", [(1, "a"), (2, "b")])

    space.merge("t", ["k"], frame((3, "a")))
    space.append("t", frame((0, "a")).drop("n"), "3")
    assert_table_equals(space, "t", [(3, "a"), (2, "b"), (None, "a")])
    space.compact("t")
    space.append("t", frame((0, "a")), "3")
    assert space.read("t").count() == 3


def test_context_exit_deletes_only_its_own_temporary_tables(spark):
    def exists(df) -> bool:
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    preexisting_df = materialize(spark.range(1))
    with scratch.temporary_tables(spark):
        temporary_df = materialize(spark.range(2))
        retained_df = materialize(temporary_df, lasting=True)

    assert [exists(df) for df in (preexisting_df, temporary_df, retained_df)] == [
        True,
        False,
        True,
    ]


def test_partitioned_table_handles_empty_input_nulls_and_partition_changes(
    space, frame
):
    space.replace("parted", frame())
    assert_table_equals(space, "parted", [])
    space.replace("parted", frame((None, "a")))
    assert_table_equals(space, "parted", [(None, "a", None)])

    space.replace("parted", frame((None, "a"), (15, "b"), (25, "c")))
    space.merge("parted", ["k"], frame((35, "b")))
    assert_table_equals(
        space, "parted", [(None, "a", None), (35, "b", 3), (25, "c", 2)]
    )
    assert_same_rows(space.lookup("parted", "n", 15), [])
    assert_same_rows(space.lookup("parted", "n", 35), [(35, "b", 3)])


def test_superseded_lists_only_unreferenced_folders(space, frame):
    space.replace("t", frame((1, "a")))
    first_location = space.location("t")
    space.replace("t", frame((2, "a")))
    space.merge("t", ["k"], frame((3, "b")))

    assert space.superseded() == [first_location]


def test_new_namespace_attaches_to_existing_tables(spark, space, frame):
    space.replace("t", frame((1, "a")))
    new_namespace = Namespace(spark, f"{space.name}_again", space.root)
    new_namespace.attach()

    assert new_namespace.tables() == ["t"]
    assert_table_equals(new_namespace, "t", [(1, "a")])
    with pytest.raises(FileNotFoundError):
        new_namespace.read("absent")


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3)).inputFiles()

    assert files and all(urlparse(checkpoint_dir).path in file for file in files)
    assert allocate_scratch_folder(spark, "rows") != allocate_scratch_folder(
        spark, "rows"
    )


def test_scratch_folder_requires_shared_storage_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "waybill.never.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors can reach"):
        allocate_scratch_folder(spark, "rows")
