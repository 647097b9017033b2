"""Test the generic operators against brute-force results on small inputs and edge cases."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_is_geometric_median,
    assert_same_rows,
    get_final_plan,
    collect_rows,
    settings,
)
from waybill.model.tables import Calendar, Field, ForeignKey, Table
from waybill.operators import daily, geometric_median, outliers
from waybill.operators.additive_effects import fit_additive_effects, compute_residuals
from waybill.operators.clustering import segment
from waybill.operators.constraints import validate_constraints
from waybill.operators.geometric_median import geometric_medians
from waybill.operators.joins import filter_by_selection, lookup_join, skew_join
from waybill.operators.least_squares import fit_least_squares
from waybill.operators.quantiles import Distribution
from waybill.operators.ranking import with_row_number
from waybill.operators.reshape import aggregate_scopes
from waybill.plans.dimensions import dim_date
from waybill.sources.scratch import materialize, create_local_dataframe

OVERALL_GROUPING = {"all": ()}


@pytest.fixture
def random() -> np.random.Generator:
    return np.random.default_rng(3)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti", "full"])
def test_skew_join_matches_plain_join(spark, how):
    left_df = create_local_dataframe(
        spark, [("a", 1), ("a", 2), ("b", 3), (None, 4)], "k string, x int"
    )
    right_df = create_local_dataframe(
        spark, [("a", 5), ("a", 6), ("c", 7), (None, 8)], "k string, y int"
    )
    assert_same_rows(
        skew_join(left_df, right_df, "k", how), left_df.join(right_df, "k", how)
    )


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        skew_join(spark.sql("SELECT 1 AS k"), spark.sql("SELECT 1L AS k"), "k")


def test_filter_by_selection_does_not_duplicate_rows(spark):
    target_df = create_local_dataframe(
        spark, [(1, "a"), (1, "a"), (2, "b")], "x int, order_id string"
    )
    selection_df = create_local_dataframe(spark, [("a",), ("a",)], "order_id string")
    assert_same_rows(filter_by_selection(target_df, selection_df), [(1, "a"), (1, "a")])
    assert_same_rows(filter_by_selection(target_df, selection_df.limit(0)), [])


def test_aggregate_scopes_distinguishes_null_group_from_grand_total(spark):
    df = create_local_dataframe(spark, [("a", 1), (None, 2)], "k string, x int")
    totals_df = aggregate_scopes(
        df, {"key": ["k"], **OVERALL_GROUPING}, F.sum("x").alias("x")
    )
    assert_same_rows(totals_df, [("key", "a", 1), ("key", None, 2), ("all", None, 3)])


def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(2000).withColumn("group", F.col("id") % 3)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_df = with_row_number(df, [F.desc("group"), "id"], "place")
    sorted_ids = sorted(range(2000), key=lambda n: (-(n % 3), n))
    assert_same_rows(
        numbered_df,
        [(n, n % 3, row_number) for row_number, n in enumerate(sorted_ids, start=1)],
    )


def test_quantiles_are_exact_for_edge_case_distributions(spark, random):
    series = {
        "smooth": random.normal(size=20_000),
        "one_hot_value": np.where(
            random.random(9000) < 1 / 3, 2.5, random.exponential(3, 9000)
        ),
        "far_outliers": np.append(random.random(999), [-1e300, 1e300]),
        "many_magnitudes": 10.0 ** random.uniform(-12, 12, 500),
        "neighbours": np.array([0.0, 5e-324, 1e-323, 1.0, np.nextafter(1.0, 2)]),
        "single": np.array([7.0]),
    }
    rows = ((name, value) for name, values in series.items() for value in values)
    probabilities = [0, 0.1, 0.25, 0.5, 0.75, 1]

    actual = Distribution(
        create_local_dataframe(spark, rows, "series string, value double")
    ).quantiles(probabilities)

    for name, values in series.items():
        assert actual[name] == pytest.approx(
            np.quantile(values, probabilities), rel=1e-12, abs=0
        )


def _create_daily_df(spark, values, data_type="decimal(10,2)"):
    rows = ((date(2018, 3, 1) + timedelta(n), value) for n, value in enumerate(values))
    return create_local_dataframe(spark, rows, f"date date, amount {data_type}")


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        (["10", "30", "20"], (3, "0,50 75,0 150,25", 150, 25)),
        (["10"], (1, "0,50", 0, 0)),
        (["5", "5"], (2, "0,50 150,50", 150, 0)),
        # In floating point, 50 * 0.58 is slightly less than 29.
        (["0", "1", "0.58"], (3, "0,50 75,0 150,21", 150, 29)),
    ],
)
def test_sparkline_paths(spark, amounts, expected):
    paths_df = daily.sparkline_paths(
        _create_daily_df(spark, map(Decimal, amounts)),
        F.sum("amount"),
        OVERALL_GROUPING,
    )
    assert collect_rows(paths_df) == [("all", *expected)]


@pytest.mark.parametrize(
    ("pad_names", "month", "day"),
    [(True, "May      ", "Sunday   "), (False, "May", "Sunday")],
)
def test_dim_date_for_single_day(spark, pad_names, month, day):
    sunday = date(2018, 5, 6)
    calendar_df = dim_date(spark, Calendar(sunday, sunday), pad_names=pad_names)
    assert collect_rows(calendar_df) == [
        (20180506, sunday, 2018, "Q2", month, 5, day, 1)
    ]


def test_date_gaps_groups_consecutive_missing_dates(spark):
    df = _create_daily_df(spark, [1, 0, 0, 1, 0, 1], "int").where("amount = 1")
    dates = [None, *(date(2018, 3, n) for n in range(1, 7))]
    expected = [
        (dates[2], dates[2], 2),
        (dates[3], dates[2], 2),
        (dates[5], dates[5], 1),
    ]
    assert_same_rows(daily.date_gaps(df, F.col("date")), expected)


def test_open_intervals_are_clipped_to_calendar_range(spark):
    intervals = [(1, 4), (4, None), (5, 3), (1, 2), (None, 9), (5, 20)]
    dates = ([n and date(2018, 3, n) for n in interval] for interval in intervals)
    df = create_local_dataframe(spark, dates, "a date, b date")
    calendar = Calendar(date(2018, 3, 3), date(2018, 3, 5))
    counts_df = daily.count_open_intervals(
        df, {"open": (F.col("a"), F.col("b"))}, calendar
    )
    assert [row.open for row in counts_df.orderBy("date").collect()] == [1, 1, 2]


def test_validate_constraints_reports_every_violation(spark):
    parent = Table("parent", ("id",), (Field("id", "int"),))
    fields = (
        Field("k", "string", required=True, max_length=2),
        Field("amount", "decimal(3,1)"),
        Field("parent", "int"),
    )
    table = Table("child", ("k",), fields, (ForeignKey("parent", parent),))
    rows = [
        *[("a", 1.0, 1)] * 3,
        ("📦📦", 99.94, None),
        ("b", 1.0, 1),
        ("b", 2.0, 1),
        ("long", 99.95, 2),
        (None, None, 1),
    ]
    child_df = create_local_dataframe(
        spark, rows, "k string, amount double, parent int"
    )

    result = validate_constraints(
        child_df,
        table,
        lambda _: create_local_dataframe(spark, [(1,), (1,), (None,)], "id int"),
    )

    assert_same_rows(
        result.rows.select("k", "copies", "reasons"),
        [
            ("a", 3, ""),
            ("📦📦", 1, ""),
            *[("b", 1, "shared_key")] * 2,
            ("long", 1, "too_large:k too_large:amount no_parent:parent"),
            (None, 1, "null:k"),
        ],
    )


@pytest.mark.parametrize(
    "max_points_per_task", [10_000, 0], ids=["in_tasks", "across_tasks"]
)
def test_geometric_medians_handle_edge_cases(spark, random, max_points_per_task):
    def make_cluster(size, x, y):
        return random.normal([x, y], 0.03, (size, 2))

    point_sets = {
        "single": [(3, 4)],
        "identical": [(0.1, 0.7)] * 9,
        "pair": [(0, 0), (100, 50)],
        "on_a_point": [(0, 0), (1, 0), (-1, 0), (0, 1), (0, -1)],
        "in_a_line": [(n * n, 2 * n * n) for n in range(8)],
        "bare_majority": [(0, 0)] * 101 + [(-30, -120)] * 100,
        "two_equal_towns": [*make_cluster(20, -30, -120), *make_cluster(20, 30, 120)],
        "strays": [*make_cluster(200, -30, -120), (0, 0), (30, 120)],
        "one_third_copies": [*make_cluster(200, -30, -120), *[(-30.01, -120)] * 100],
    }
    rows = ((name, *point) for name, points in point_sets.items() for point in points)
    points_df = create_local_dataframe(spark, rows, "shape string, a double, b double")

    actual = geometric_medians(
        points_df, "shape", "a", "b", 1e-3, max_points_per_task
    ).collect()

    assert sorted(row.shape for row in actual) == sorted(point_sets)
    for name, *median in actual:
        assert_is_geometric_median(np.array(point_sets[name], dtype=float), *median)


def test_additive_effects_match_ridge_regression(spark, random):
    cardinalities = {"shop": 30, "kind": 4, "flag": 2}
    pdf = pd.DataFrame(
        {
            name: random.integers(num_levels, size=120)
            for name, num_levels in cardinalities.items()
        }
    )
    pdf["y"] = pdf.kind - 2 * pdf.flag + random.normal(size=len(pdf))
    design = pd.get_dummies(pdf[list(cardinalities)].astype(str), dtype=float)
    gram = design.T @ design + 100 * np.eye(design.shape[1])
    expected = np.linalg.solve(gram, design.T @ (pdf.y - pdf.y.mean()))

    effects_df = fit_additive_effects(
        spark.createDataFrame(pdf), list(cardinalities), F.lit(1), F.col("y"), 100
    )

    actual = {
        f"{row.factor}_{row.factor_level}": row.effect for row in effects_df.collect()
    }
    assert actual == pytest.approx(dict(zip(design, expected, strict=True)), abs=1e-4)


@pytest.mark.parametrize(
    ("columns", "coefficients", "r_squared"),
    [
        (["id AS a", "id % 2 AS b", "1 + 2 * a - 3 * b AS y"], [1.0, 2.0, -3.0], 1.0),
        (["id AS a", "id % 2 AS b", "4 AS y"], [4.0, 0.0, 0.0], None),
        (["id AS a", "3 * id + 1 AS b", "id % 2 AS y"], [None] * 3, None),
        (["id AS a", "0 AS b", "id % 2 AS y"], [None] * 3, None),
    ],
    ids=["exact", "constant_outcome", "dependent", "constant_predictor"],
)
def test_fit_least_squares(spark, columns, coefficients, r_squared):
    fit_df = fit_least_squares(spark.range(10).selectExpr(*columns), "y", ["a", "b"])
    terms = zip(["intercept", "a", "b"], coefficients, strict=True)
    assert_same_rows(fit_df, [(*term, 10, r_squared) for term in terms])


def test_geometric_medians_raise_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(geometric_median, "MAX_STEPS", 1)
    points_df = spark.range(9).selectExpr(
        "'k' AS k", "double(id * id * id) AS a", "double(id) AS b"
    )
    with pytest.raises(ArithmeticError, match="converged"):
        geometric_medians(points_df, "k", "a", "b", max_points_per_task=0)


@pytest.mark.parametrize(("length", "is_broadcast"), [(10, True), (30_000, False)])
def test_lookup_join_broadcasts_by_memory_size_not_disk_size(
    spark, length, is_broadcast
):
    lookup_df = materialize(
        spark.range(100).withColumn("zeros", F.array_repeat(F.lit(0), length))
    )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = lookup_join(spark.range(95, 105), lookup_df, "id").select(
            "id", F.size("zeros")
        )
        assert ("Broadcast" in get_final_plan(joined_df)) == is_broadcast

    assert_same_rows(joined_df, [(n, length) for n in range(95, 100)])


def test_residuals_match_least_squares(spark, random):
    cardinalities = {"shop": 40, "kind": 4, "flag": 2}
    levels = pd.DataFrame(
        {
            name: random.integers(num_levels, size=150)
            for name, num_levels in cardinalities.items()
        }
    )
    pdf = levels.astype(str).assign(
        id=range(150), y=levels.kind + random.normal(size=150)
    )
    design = pd.get_dummies(pdf[list(cardinalities)], dtype=float).to_numpy()
    expected = pdf.y - design @ np.linalg.lstsq(design, pdf.y)[0]

    actual = (
        compute_residuals(spark.createDataFrame(pdf), list(cardinalities), ["y"])
        .orderBy("id")
        .toPandas()
    )

    assert actual.y.tolist() == pytest.approx(expected.tolist(), abs=1e-3)


@pytest.mark.parametrize(
    ("values", "expected"), [([5], [1]), ([5, 5], [1, 1]), ([9, 1, 1, 9], [2, 1, 1, 2])]
)
def test_segment_count_is_limited_by_distinct_points(spark, values, expected):
    df = create_local_dataframe(spark, enumerate(values), "id int, x int")
    segments_df = segment(df, [F.col("x"), F.lit(1)], 4, order_by="x")
    assert [row.segment for row in segments_df.orderBy("id").collect()] == expected
