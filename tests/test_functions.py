"""Test column expressions against hand-computed cases and Python reference implementations."""

from __future__ import annotations

import math
import re
import sys
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import support
from waybill.functions import logistics, text, times
from waybill.functions.logistics import CANCELED_WITH_ARRIVAL, DELIVERED_WITHOUT_ARRIVAL
from waybill.model.exports import MILESTONE_COLUMNS
from waybill.plans.fact import with_delivery_metrics
from waybill.sources.scratch import create_local_dataframe

TIMESTAMP_PATTERN = r"[0-9]{4}-[01][0-9]-[0-3][0-9]([ T][0-2][0-9](:[0-6][0-9]){2})?"

batch_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def apply(spark, function, values, data_type="string") -> list:
    df = create_local_dataframe(spark, zip(values), f"value {data_type}")
    return [
        value for (value,) in support.collect_rows(df.select(function(F.col("value"))))
    ]


def batch_strategy(elements: st.SearchStrategy) -> st.SearchStrategy:
    return st.lists(elements, min_size=100, max_size=200)


def test_whitespace_matches_python_excluding_separator_controls():
    python_whitespace = {
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    }
    assert set(text.WHITE_SPACE) == python_whitespace - set("\x1c\x1d\x1e\x1f")


@batch_settings
@given(
    values=batch_strategy(
        st.text(text.WHITE_SPACE + "a!~\x7f\x00\xe0\u200b📦", max_size=6)
    )
)
def test_strip_matches_python(spark, values):
    assert apply(spark, text.strip, values) == [
        value.strip(text.WHITE_SPACE) for value in values
    ]


@batch_settings
@given(values=batch_strategy(st.text("0123456789.+-eE", max_size=5)))
def test_parse_number_matches_python(spark, values):
    def expected(value: str) -> float | None:
        try:
            return number if math.isfinite(number := float(value)) else None
        except ValueError:
            return None

    assert apply(spark, text.parse_number, values) == list(map(expected, values))


@batch_settings
@given(values=batch_strategy(st.from_regex(TIMESTAMP_PATTERN, fullmatch=True)))
def test_parse_time_matches_python(spark, values):
    def expected(value: str) -> datetime | None:
        try:
            return datetime(*map(int, re.findall(r"\d+", value)))
        except ValueError:
            return None

    assert apply(spark, times.parse_time, values) == list(map(expected, values))


def test_parse_time_returns_null_for_single_invalid_character(spark):
    valid = "2018-03-04 10:20:30"
    malformed = [
        valid[:index] + character + valid[index + skipped :]
        for index in range(len(valid) + 1)
        for character in " \t+-.:Zx\x00"
        for skipped in (0, 1)
    ]
    assert set(apply(spark, times.parse_time, set(malformed) - {valid})) == {None}


def test_parsers_are_stricter_than_cast(spark):
    numbers = ["nan", "Infinity", "1d", "1f", "0x1p3", "1e999", "1\n", None]
    timestamps = [
        "2018",
        "2018-03",
        "2018-3-4",
        "2018-03-04 10:00",
        "2018-03-04 10:00:00Z",
        "now",
    ]
    assert set(apply(spark, text.parse_number, numbers)) == {None}
    assert set(apply(spark, times.parse_time, [*timestamps, None])) == {None}


def test_pad_zip(spark):
    cases = {
        "4195": "04195",
        "4195.0": "04195",
        "123456": "123456",
        "": "00000",
        "x": "0000x",
    }
    cases[None] = None
    assert apply(spark, text.pad_zip, cases) == list(cases.values())


def test_parse_as_int_accepts_padded_and_float_formatted_integers(spark):
    cases = {"3": 3, "\xa03 ": 3, "3.00": 3, "3.5": None, "three": None, "9" * 12: None}
    assert apply(spark, lambda value: text.parse_as(value, "int"), cases) == list(
        cases.values()
    )


# Input: status, carrier handoff and delivery time in March 2018. Expected: processing, transit,
# actual and variance days, late flag and cleaned status.
# Every order is purchased on "01 10:00", approved on "01 23:00" and estimated for "10 00:00".
DELIVERY_CASES = [
    (("delivered", "02 01:00", "08 12:00"), (0, 6, 7, -1, 0, "delivered")),
    (("delivered", "03 23:00", "10 23:59"), (2, 7, 9, 0, 0, "delivered")),
    (("delivered", "03 23:00", "11 00:00"), (2, 7, 9, 1, 1, "delivered")),
    (("delivered", "01 12:00", "05 12:00"), (None, 4, 4, -4, 0, "delivered")),
    (("delivered", "06 00:00", "05 00:00"), (4, None, 3, -5, 0, "delivered")),
    (("delivered", "10 12:00", "11 12:00"), (8, 1, 10, 1, 1, "delivered")),
    (
        ("delivered", "03 23:00", None),
        (2, None, None, None, 0, DELIVERED_WITHOUT_ARRIVAL),
    ),
    (("canceled", "03 23:00", "13 00:00"), (2, 9, None, 3, 1, CANCELED_WITH_ARRIVAL)),
    (("canceled", None, None), (None, None, None, None, 0, "canceled")),
    (("Delivered", None, None), (None, None, None, None, 0, "Delivered")),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_durations_count_full_days_in_any_time_zone(spark, zone):
    def make_order(status, *shipping_times):
        milestones = ("01 10:00", "01 23:00", *shipping_times, "10 00:00")
        return status, *(
            ts and datetime.fromisoformat(f"2018-03-{ts}") for ts in milestones
        )

    schema = "order_status string, " + ", ".join(
        f"{name} timestamp_ntz" for name in MILESTONE_COLUMNS
    )
    with support.settings(spark, {"spark.sql.session.timeZone": zone}):
        orders_df = with_delivery_metrics(
            create_local_dataframe(
                spark, (make_order(*case) for case, _ in DELIVERY_CASES), schema
            )
        )
        actual = support.collect_rows(
            orders_df.select(*orders_df.columns[-5:], "clean_order_status")
        )

    assert actual == [expected for _, expected in DELIVERY_CASES]


def test_distance_km_along_equator(spark):
    def distance_from_origin(longitude):
        return logistics.distance_km(F.lit(0), F.lit(0), F.lit(0), longitude)

    quarter_circle_km = math.pi / 2 * logistics.EARTH_RADIUS_KM
    actual = apply(spark, distance_from_origin, [0, 90, 180, None], "double")
    assert actual == [
        0,
        pytest.approx(quarter_circle_km),
        pytest.approx(2 * quarter_circle_km),
        None,
    ]
