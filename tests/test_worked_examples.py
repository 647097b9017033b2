"""Test reports on small datasets against manually calculated results."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, collect_rows, make_clean_rows, write_exports
from waybill.model import exports
from waybill.model.exports import DELIVERED_AT, SHIPPED_AT, PURCHASED_AT
from waybill.model.tables import CATEGORY_COLUMN
from waybill.plans.views import with_review_stats
from waybill.queries import checks, delivery, reviews, star_schema
from waybill.reports import executive, logistics, reliability, retention, sentiment
from waybill.reports.scopes import OVERALL
from waybill.sources.scratch import create_local_dataframe

START = datetime(2018, 1, 1)
PHASES_SCHEMA = "seller_processing_days int, carrier_transit_days int"


def day(offset: float) -> datetime:
    return START + timedelta(offset)


@pytest.fixture
def table(spark):
    return lambda schema, *rows: create_local_dataframe(spark, rows, schema)


@pytest.fixture
def market(tmp_path):
    """Return a writer for two clean orders plus extra rows by export name. Omitted trailing columns are null."""

    def write(**extra_rows: list[tuple]) -> str:
        rows = {
            export: [
                *base_rows,
                *(
                    dict(zip(export.columns, row))
                    for row in extra_rows.get(export.name, [])
                ),
            ]
            for export, base_rows in make_clean_rows().items()
        }
        return write_exports(tmp_path, rows)

    return write


def test_dim_customers_uses_address_of_lowest_customer_id_with_nulls_last(
    spark, market
):
    records = [
        ("k2", "u", "1", "aa", "AA"),
        ("k1", "u", "1", None, "BB"),
        ("k1", "u", "1", "zz"),
    ]
    customers_df = star_schema.dim_customers(spark, market(customers=records))
    assert collect_rows(customers_df.filter("customer_unique_id = 'u'")) == [
        ("u", "zz", None)
    ]


def test_dim_geography_averages_coordinates_and_takes_max_city_and_state_independently(
    spark, market
):
    points = [("9", 0.0, 3.0, "zeta", "AA")] * 2 + [
        ("00009.0", 3.0, float("nan"), "alba", "ZZ")
    ]
    geography_df = star_schema.dim_geography(spark, market(geolocation=points))
    assert collect_rows(geography_df.filter("zip_code_prefix = '00009'")) == [
        ("00009", 1, 3, "ZZ", "zeta")
    ]


def test_order_summary_counts_each_review_once(spark, market):
    summary_df = star_schema.order_summary(spark, market()).filter("order_id = 'o1'")
    purchased_at = datetime(2018, 3, 1)
    assert collect_rows(summary_df) == [
        ("o1", "u1", purchased_at, 3, 1, 36, 1, 10, 11, 2, 1, 2, 1, 3)
    ]


def test_route_risk_has_one_route_per_seller_state_including_null(spark, market):
    routes_df = delivery.route_risk(spark, market(sellers=[("s1", "07301", "alba")]))
    assert_same_rows(
        routes_df, [(state, "AA", 4, 2, 0.75, 7.5) for state in ("AA", None)]
    )


def test_distance_bands_use_lowest_seller_zip_prefix_as_origin(spark, market):
    # Three degrees of latitude are 333.6 km.
    source_dir = market(
        sellers=[("s1", "00001")],
        geolocation=[("00001", -23.0, -120.0)],
        order_items=[("o2", 2, "p1", "unknown", None, Decimal(1), Decimal(7))],
    )
    bands_df = delivery.transit_by_distance(spark, source_dir)
    expected_band = 333 // logistics.DISTANCE_BAND_KM * logistics.DISTANCE_BAND_KM
    assert_same_rows(
        bands_df, [(expected_band, 4, 7.5, 2.0, 0.75), (None, 1, 0.0, 7.0, 0.0)]
    )


def test_payment_reconciliation_returns_only_mismatched_orders(spark, market):
    source_dir = market(order_payments=[("o2", 2, "coupon", 1, Decimal(5))])
    assert collect_rows(checks.payment_reconciliation(spark, source_dir)) == [
        ("o2", 12, 17, 5, "overpaid")
    ]


def test_source_link_audit_counts_each_unmatched_row(spark, market):
    source_dir = market(order_reviews=[("r8", "gone", 3), ("r9", "gone", 3)])
    violations_df = checks.source_link_audit(spark, source_dir).filter(
        "unmatched_rows > 0"
    )
    assert collect_rows(violations_df) == [("order_reviews", "orders", 5, 0, 2, 1)]


def test_delay_is_attributed_to_phases_at_or_above_target(table):
    durations = [(2, 6), (3, 6), (2, 7), (3, 7), (None, 9)]
    fact_df = table(
        f"{PHASES_SCHEMA}, order_id string, {PURCHASED_AT} timestamp_ntz, {SHIPPED_AT} timestamp_ntz,"
        " shipping_limit_date timestamp_ntz, total_item_value decimal(10,2),"
        " delivery_variance_days int, is_late int",
        *((*days, "o", START, day(3), day(3), Decimal(5), 4, 1) for days in durations),
        (9, 9, "punctual", START, day(4), day(3), Decimal(5), 0, 0),
    )
    causes = ["neither", "seller", "carrier", "both", "unknown"]
    expected = [
        (START.date(), cause, 1, 1, Decimal("5.00"), 0, 4.0) for cause in causes
    ]
    assert_same_rows(logistics.late_order_blame(fact_df), expected)


def test_rolling_scorecard_window_includes_day_89_and_excludes_day_90(table):
    fact_df = table(
        f"seller_id string, {PURCHASED_AT} timestamp_ntz, is_late int, seller_processing_days int",
        *[("s", day(0), 1, 5), ("s", day(89), 0, 1), ("s", day(90), 0, None)],
    )
    scorecard_df = logistics.seller_rolling_scorecard(fact_df).orderBy("purchase_date")
    expected = [(1, 1.0, 5.0, False), (2, 0.5, 3.0, False), (2, 0.0, 1.0, True)]
    assert [row[2:] for row in collect_rows(scorecard_df)] == expected


def test_repeat_purchase_window_ends_at_exactly_180_days(table):
    repurchase_times = {
        "in time": day(180),
        "too late": day(180) + timedelta(seconds=1),
        "at once": START,
    }
    orders_df = table(
        "customer_unique_id string, purchased_at timestamp_ntz, order_id string, is_late int",
        *((customer_id, START, "a", 1) for customer_id in repurchase_times),
        *(
            (customer_id, purchased_at, "b", 0)
            for customer_id, purchased_at in repurchase_times.items()
        ),
    )
    assert_same_rows(
        retention.repeat_purchase_after_late(orders_df),
        [(START.date(), 1, 3, 1, 1 / 3)],
    )


def test_correlation_is_null_for_constant_column(table):
    items_df = table(
        f"{CATEGORY_COLUMN} string, product_volume_cm3 decimal(10,2), actual_delivery_days int,"
        " review_score int",
        *(
            ("c", Decimal(8), days, score)
            for days, score in [(1, 5), (2, 3), (3, 4), (4, None)]
        ),
    )
    result_df = sentiment.delivery_correlation(with_review_stats(items_df), OVERALL)
    expected = [("volume_delivery", "all", 4, None), ("delivery_score", "all", 3, -0.5)]
    assert_same_rows(result_df, expected)


def test_phase_means_accumulate_and_mean_equal_to_target_is_a_miss(table):
    items_df = table(
        f"{CATEGORY_COLUMN} string, {PHASES_SCHEMA}",
        ("c", 2, 6),
        ("c", 4, None),
        ("c", None, 7),
    )

    waterfall_df = logistics.fulfillment_waterfall(items_df, OVERALL)
    targets_df = logistics.phase_vs_target(items_df, OVERALL)

    assert_same_rows(
        waterfall_df.select("mean_days", "cumulative_days"), [(3.0, 3.0), (6.5, 9.5)]
    )
    assert_same_rows(targets_df.select("target_days", "met"), [(3, False), (7, True)])


def test_duration_percentiles_for_1_to_100_days(table):
    items_df = table(
        f"{PHASES_SCHEMA}, actual_delivery_days int",
        *((None, n, None) for n in range(1, 101)),
    )
    result_df = logistics.duration_percentiles(items_df, OVERALL)
    assert collect_rows(result_df.select("p50", "p90", "p99")) == [(50, 90, 99)]


def test_risk_rank_breaks_ties_by_order_count_then_seller_id_then_non_null_state(table):
    sellers = [
        ("b", "AA", 6),
        ("a", "ZZ", 5),
        ("a", None, 5),
        ("c", "AA", 5),
        ("new", "AA", 4),
    ]
    items_df = table(
        "seller_id string, seller_state string, order_id string, is_late int, review_score int",
        *(
            (seller_id, state, str(n), 0, 2)
            for seller_id, state, order_count in sellers
            for n in range(order_count)
        ),
    )
    ranked_df = sentiment.seller_risk_matrix(with_review_stats(items_df))
    expected = [
        (*seller, rank)
        for seller, rank in zip(sellers, [1, 2, 3, 4, None], strict=True)
    ]
    assert_same_rows(
        ranked_df.select("seller_id", "seller_state", "orders", "risk_rank"), expected
    )


def test_sparkline_points_are_min_max_scaled(table):
    overview_df = table(
        "date date, order_id string, total_item_value decimal(10,2), is_late int",
        *(
            (day(n).date(), "o", Decimal(n * n), int(k >= n))
            for n in range(3)
            for k in range(3)
        ),
    )
    assert_same_rows(
        executive.kpi_sparkline_paths(overview_df).select("kpi", "points"),
        [
            ("on_time_rate", "0,50 75,25 150,0"),
            ("revenue", "0,50 75,38 150,0"),
            ("orders", "0,50 75,50 150,50"),
        ],
    )


def test_selection_includes_whole_orders_once_and_keeps_total_row_when_empty(
    spark, market
):
    def collect_totals(predicate: str) -> list[tuple]:
        report_df = reviews.sentiment_under_selection(spark, market(), predicate)
        return [row[4:] for row in collect_rows(report_df.filter("scope = 'all'"))]

    assert collect_totals("order_item_id > 1") == [(1, 6, 1.0, 3.0, 0.5, None, None)]
    assert collect_totals("false") == [(0, 0, None, None, 0.0, None, None)]


def test_excluding_anomalous_and_open_orders_lowers_on_time_rate(spark, market):
    item = (1, "p1", "s1")
    source_dir = market(
        orders=[
            ("o3", "c1", "delivered", "2018-03-09"),
            ("o4", "c1", None, "2018-03-09"),
        ],
        order_items=[("o3", *item), ("o4", *item)],
    )
    result_df = delivery.delivery_without_anomalies(spark, source_dir).filter(
        "scope = 'all'"
    )
    assert_same_rows(
        result_df.select(
            "population", "items", "orders", "on_time_rate", "on_time_shift"
        ),
        [
            ("all_orders", 6, 4, 0.5, 0.0),
            ("no_anomalies", 5, 3, 0.4, -0.1),
            ("delivered_only", 4, 2, 0.25, -0.25),
        ],
    )


def test_delivery_survival_censors_open_orders_at_observation_date(table):
    outcomes = [("delivered", 1), ("shipped", None), ("delivered", 3), ("delivered", 5)]
    overview_df = table(
        "order_id string, date date, clean_order_status string, actual_delivery_days int",
        *[(str(n), START.date(), *outcome) for n, outcome in enumerate(outcomes)] * 2,
        ("gone", START.date(), "canceled", None),
    )
    survival_df = reliability.delivery_survival(
        overview_df, date(2018, 1, 3), OVERALL
    ).drop("scope")
    expected = [
        (1, 4, 1, 0, 0.25),
        (2, 3, 0, 1, 0.25),
        (3, 2, 1, 0, 0.625),
        (5, 1, 1, 0, 1.0),
    ]
    assert_same_rows(survival_df, expected)


def test_route_load_excludes_parcels_shipped_or_delivered_at_ship_time(table):
    shipments = [(0, 2, 10), (0, 4, 20), (2, 3, 10), (3, 3, 99)]
    parcels_df = table(
        f"seller_state string, customer_state string, {SHIPPED_AT} timestamp_ntz,"
        f" {DELIVERED_AT} timestamp_ntz, carrier_transit_days int, product_volume_cm3 decimal(10,2)",
        *(
            (None, "AA", day(start), day(end), end - start, Decimal(volume))
            for start, end, volume in shipments
        ),
    )
    # In-transit volumes at ship time are 0, 0, 20 and 20; transit times are 2, 4, 1 and 0 days.
    expected = (None, "AA", 4, Decimal("30.00"), START, 10.0, -50 / (400 * 8.75) ** 0.5)
    assert_same_rows(reliability.route_capacity_strain(parcels_df), [expected])
