"""Tests that CSV reads preserve every row, regardless of how the file is partitioned."""

from __future__ import annotations

import csv
import gzip
import random
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import assert_same_rows, get_final_plan, collect_rows, settings
from waybill.model import exports
from waybill.sources.csv import (
    MISSING_MARKERS,
    read_csv,
    read_csv_export,
    read_csv_folder,
    write_csv,
)
from waybill.sources.deliveries import read_export
from waybill.sources.scratch import create_local_dataframe

TRANSLATIONS = exports.CATEGORY_TRANSLATION
parametrize_block_sizes = pytest.mark.parametrize(
    "block_bytes", [10**9, 700], ids=["whole", "split"]
)
FILLER_ROWS = "0,filler\n" * 300


def _generate_adversarial_rows(fragments: list[str]) -> list[tuple]:
    """Generate rows of random text that exercise CSV parsing edge cases."""
    rng = random.Random(5)
    return [
        tuple(
            "".join(rng.choices(fragments, k=rng.randint(0, 6))) or None
            for _ in range(3)
        )
        for _ in range(400)
    ]


def _write_csv(path: Path, rows: list[tuple], line_end: str = "\n") -> str:
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerows([("a", "b c", "d.e"), *rows])
    return str(path)


@parametrize_block_sizes
@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["lf", "crlf"])
@pytest.mark.parametrize(
    "breaks", [[], ["\n", "\r\n", "line\n" * 400]], ids=["flat", "multiline"]
)
def test_read_preserves_arbitrary_text(spark, tmp_path, block_bytes, line_end, breaks):
    rows = _generate_adversarial_rows(
        [*'",\\ \t#📦x\0\uffff' * 16, '""', '","', *breaks]
    )
    path = _write_csv(tmp_path / "text [1].csv", rows, line_end)

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 37}):
        df = read_csv(spark, path, block_bytes=block_bytes)
        assert df.columns == ["a", "b c", "d.e"]
        assert_same_rows(df, rows)


@pytest.mark.parametrize("name", ["flat.csv", "FLAT.CSV", "flat.txt"])
def test_large_file_is_read_in_parallel_without_shuffle(spark, tmp_path, name):
    df = read_csv(
        spark,
        _write_csv(tmp_path / name, _generate_adversarial_rows([*'",x'])),
        block_bytes=1000,
    )

    assert df.rdd.getNumPartitions() > 5
    assert "Exchange" not in get_final_plan(df)


def test_preserves_rows_when_partition_config_changes_before_action(spark, tmp_path):
    rows = _generate_adversarial_rows([*'",x', "\n"])
    df = read_csv(spark, _write_csv(tmp_path / "rows.csv", rows), block_bytes=1000)

    for parallelism, max_bytes in [(3, 333), (1, 10**9)]:
        overrides = {
            "leafNodeDefaultParallelism": parallelism,
            "files.maxPartitionBytes": max_bytes,
        }
        with settings(
            spark, {f"spark.sql.{name}": value for name, value in overrides.items()}
        ):
            assert_same_rows(df.select("*"), rows)


@parametrize_block_sizes
def test_handles_unescaped_quotes_mixed_line_endings_and_short_rows(
    spark, tmp_path, block_bytes
):
    text = (
        f'a,b\r\n1,a 5" screen\n{FILLER_ROWS}2,"x\r\ny"\r\n\n3,7" nail\r\n4\n5,"open"ed'
    )
    (tmp_path / "rows.csv").write_bytes(text.encode())

    df = read_csv(spark, str(tmp_path / "rows.csv"), block_bytes=block_bytes)

    edge_case_rows = [
        ("1", 'a 5" screen'),
        ("2", "x\r\ny"),
        ("3", '7" nail'),
        ("4", None),
        ("5", "opened"),
    ]
    assert_same_rows(df, [*edge_case_rows, *[("0", "filler")] * 300])


@parametrize_block_sizes
@pytest.mark.parametrize(
    ("line", "problem"),
    [
        ("1,good, fast", "more than its 2"),
        ("1,x,", "more than its 2"),
        ('1,"on', "unclosed quote"),
    ],
)
def test_malformed_row_raises_despite_column_pruning(
    spark, tmp_path, block_bytes, line, problem
):
    (tmp_path / "rows.csv").write_text(f"a,b\n{FILLER_ROWS}{line}\n{FILLER_ROWS}")
    with pytest.raises(Exception, match=problem):
        read_csv(spark, str(tmp_path / "rows.csv"), block_bytes=block_bytes).select(
            "a"
        ).collect()


@parametrize_block_sizes
def test_rejects_part_files_with_mismatched_headers(spark, tmp_path, block_bytes):
    (tmp_path / "1.csv").write_text('a,b\n1,"two\nlines"\n')
    (tmp_path / "2.csv").write_text(f"b,a\n{FILLER_ROWS}")
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path), block_bytes=block_bytes).collect()


def test_reads_compressed_part_files(spark, tmp_path):
    (tmp_path / "1.csv.gz").write_bytes(gzip.compress(b'a,b\n1,"two\nlines"\n'))
    assert collect_rows(read_csv(spark, str(tmp_path), block_bytes=5)) == [
        ("1", "two\nlines")
    ]


def test_write_read_round_trip(spark, tmp_path):
    rows = _generate_adversarial_rows([*'",\\ x\0', "\n", "\r\n", "\r"])
    write_csv(
        create_local_dataframe(spark, rows, "a string, b string, c string"),
        str(tmp_path / "rows.csv"),
    )
    assert_same_rows(read_csv(spark, str(tmp_path / "rows.csv")), rows)


def test_null_markers_require_exact_match(spark, tmp_path):
    rows = [(marker, f" {marker}", "none") for marker in MISSING_MARKERS]
    df = read_csv(spark, _write_csv(tmp_path / "markers.csv", rows))
    assert_same_rows(df, [(None, *row[1:]) for row in rows])


def test_columns_are_resolved_by_name_and_cast_to_schema(spark, tmp_path):
    path = tmp_path / "payments.csv"
    path.write_text(
        "payment_value,extra,payment_installments,payment_type,order_id,payment_sequential\n"
        "10.005,x,3.0,card,007,1\n"
    )
    payments_df = read_csv_export(spark, str(path), exports.ORDER_PAYMENTS)
    assert collect_rows(payments_df) == [("007", 1, "card", 3, Decimal("10.01"))]
    with pytest.raises(ValueError, match="lacks the columns"):
        read_csv_export(spark, str(path), exports.ORDERS)


def test_reviews_round_trip(spark, exports_folder, tmp_path):
    reviews_df = read_export(spark, exports_folder, exports.ORDER_REVIEWS)
    write_csv(reviews_df.repartition(3), str(tmp_path / "reviews.csv"))

    assert_same_rows(
        read_csv_export(spark, str(tmp_path / "reviews.csv"), exports.ORDER_REVIEWS),
        reviews_df.replace(["", *MISSING_MARKERS], None),
    )


def test_read_csv_folder_ignores_non_csv_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_csv_folder(spark, str(tmp_path))
    for name in ("one.csv", "two.csv", "notes.txt"):
        (tmp_path / name).write_text("a\n1\n")
    assert list(read_csv_folder(spark, str(tmp_path))) == ["one", "two"]


def test_resolves_file_names_from_manifest(spark, tmp_path):
    (tmp_path / "names 2018.csv").write_text(
        ",".join(TRANSLATIONS.columns) + "\ncasa,home\n"
    )
    with pytest.raises(FileNotFoundError, match="neither as Parquet nor as CSV"):
        read_export(spark, str(tmp_path), TRANSLATIONS)

    (tmp_path / "manifest.json").write_text(
        '{"names 2018.csv": "stg_category_translation"}'
    )
    assert collect_rows(read_export(spark, str(tmp_path), TRANSLATIONS)) == [
        ("casa", "home")
    ]


@pytest.mark.parametrize(
    ("manifest", "problem"),
    [
        ('{"a.csv": "stg_parcels"}', "stg_parcels"),
        ('{"a.csv": "stg_orders", "b.csv": "stg_orders"}', "two files"),
    ],
)
def test_rejects_invalid_manifest(spark, tmp_path, manifest, problem):
    (tmp_path / "manifest.json").write_text(manifest)
    with pytest.raises(ValueError, match=problem):
        read_export(spark, str(tmp_path), TRANSLATIONS)
