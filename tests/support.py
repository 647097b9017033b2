"""Helpers for building inputs and comparing results."""

from __future__ import annotations

import csv
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from waybill.model.exports import EXPORTS, MONEY_TYPE, ORDER_UPDATES, Export
from waybill.queries.equivalent_sql import equivalent_sql

ALL_EXPORTS = (*EXPORTS, ORDER_UPDATES)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY_TYPE: pa.decimal128(10, 2),
}
_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def write_parquet_rows(path: Path, export: Export, rows: Iterable[Mapping]) -> None:
    """Write rows of an export as a Parquet file. Missing columns are written as null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in export.columns.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_csv_rows(path: Path, export: Export, rows: Iterable[Mapping]) -> None:
    """Write rows of an export as a single CSV file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, list(export.columns))
        writer.writeheader()
        writer.writerows(rows)


def make_clean_rows() -> dict[Export, list[dict]]:
    """Build two valid orders: one late (three items, scores 1 and 5) and one on time (one item, score 4)."""
    march = [f"2018-03-{day:02d}" for day in range(32)]
    item = ("p1", "s1", march[5], Decimal("10.00"), Decimal("2.00"))
    review_fields = (None, "fine", march[20], march[21])
    rows = {
        "orders": [
            (
                "o1",
                "c1",
                "delivered",
                march[1],
                march[1],
                march[2],
                march[12],
                march[10],
            ),
            (
                "o2",
                "c2",
                "delivered",
                march[2],
                march[2],
                march[3],
                march[3],
                march[10],
            ),
        ],
        "order_items": [
            ("o1", 1, *item),
            ("o1", 2, *item),
            ("o1", 3, *item),
            ("o2", 1, *item),
        ],
        "order_payments": [
            ("o1", 1, "card", 1, Decimal(36)),
            ("o2", 1, "card", 1, Decimal(12)),
        ],
        "order_reviews": [
            ("r1", "o1", 1, *review_fields),
            ("r2", "o1", 5, *review_fields),
            ("r3", "o2", 4, *review_fields),
        ],
        "customers": [
            ("c1", "u1", "7301", "alba", "AA"),
            ("c2", "u2", "7301.0", "alba", "AA"),
        ],
        "products": [("p1", "casa", *["10"] * 7)],
        "sellers": [("s1", "07301", "alba", "AA")],
        "geolocation": [("07301", -20.0, -120.0, "alba", "AA")],
        "category_translation": [("casa", "home")],
    }
    return {
        e: [dict(zip(e.columns, row, strict=True)) for row in rows[e.name]]
        for e in EXPORTS
    }


def write_exports(folder: Path, rows: Mapping[Export, Sequence[Mapping]]) -> str:
    """Write every export as Parquet. Exports missing from ``rows`` are written as empty tables."""
    for export in ALL_EXPORTS:
        write_parquet_rows(
            folder / f"{export.raw_name}.parquet", export, rows.get(export, [])
        )
    return str(folder)


def run_sql(statement: str, folder: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a SQL statement in DuckDB and return its schema (using Spark type names) and rows."""
    with duckdb.connect() as connection:
        for export in ALL_EXPORTS:
            name = export.raw_name
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        result = connection.sql(statement)
        duckdb_types = (str(dtype).lower() for dtype in result.types)
        spark_types = (_SPARK_TYPES.get(dtype, dtype) for dtype in duckdb_types)
        return list(zip(result.columns, spark_types, strict=True)), result.fetchall()


def run_named_query(name: str, folder: str) -> pd.DataFrame:
    """Run a library query's equivalent SQL in DuckDB and return a pandas DataFrame."""
    columns, rows = run_sql(equivalent_sql(name), folder)
    return pd.DataFrame(rows, columns=[column for column, _ in columns])


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for a, b in zip(actual_rows, expected_rows, strict=True):
        assert len(a) == len(b) and all(map(_values_match, a, b)), f"{a} instead of {b}"


def assert_matches_sql(actual_df: DataFrame, statement: str, folder: str) -> None:
    """Assert that column names, types and rows match the result of a SQL statement."""
    columns, rows = run_sql(statement, folder)
    assert actual_df.dtypes == columns, f"{actual_df.dtypes} instead of {columns}"
    assert_same_rows(actual_df, rows)


def assert_is_geometric_median(
    points: np.ndarray, count: int, x: float, y: float, distance: float
) -> None:
    """Validate a geometric median against the input points and a coarse-to-fine grid search."""

    def compute_mean_distances(candidates: np.ndarray) -> np.ndarray:
        return np.linalg.norm(candidates[:, None] - points, axis=2).mean(axis=1)

    grid = np.stack(np.meshgrid(*[np.linspace(-1, 1, 11)] * 2), axis=-1).reshape(-1, 2)
    best_point = points[compute_mean_distances(points).argmin()]
    radius = np.ptp(points, axis=0).max()
    for _ in range(40):
        candidates = best_point + radius * grid
        best_point = candidates[compute_mean_distances(candidates).argmin()]
        radius = radius * 0.6
    actual_distance, min_distance = compute_mean_distances(
        np.array([(x, y), best_point])
    )
    assert count == len(points)
    assert (
        abs(distance - actual_distance) < 1e-9
    ), f"reported {distance}, but it is {actual_distance}"
    assert (
        actual_distance <= min_distance + 1e-3
    ), f"{actual_distance} where {min_distance} is possible"


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().split("== Initial Plan ==")[0]


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, object]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
