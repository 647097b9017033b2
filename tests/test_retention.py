"""Test that the lost revenue estimate recovers a known effect and controls for confounders."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import run_named_query
from waybill.model.exports import ESTIMATED_DELIVERY_AT
from waybill.queries import sales
from waybill.reports.retention import lateness_revenue_loss
from waybill.sources.scratch import create_local_dataframe

ORDER_DETAILS_SCHEMA = (
    f"customer_unique_id string, purchased_at timestamp_ntz, {ESTIMATED_DELIVERY_AT} timestamp_ntz,"
    " delivery_variance_days int, is_late int, order_value decimal(20,2), category string,"
    " seller_id string, seller_state string, customer_state string"
)


def _make_order(
    customer_id: str,
    day_offset: int,
    state: str,
    is_late: int | None,
    value: int,
    seller_id="s1",
    promise=10,
) -> tuple:
    purchased_at = datetime(2017, 1, 1) + timedelta(day_offset)
    estimated_delivery_at = purchased_at + timedelta(promise)
    return (
        customer_id,
        purchased_at,
        estimated_delivery_at,
        is_late,
        is_late or 0,
        Decimal(value),
        "toys",
        seller_id,
        "AA",
        state,
    )


@pytest.mark.parametrize("planted", [0, 10])
def test_return_rate_drop_controls_for_customer_state(spark, planted):
    # State is a confounder: "far" has mostly late deliveries and a low baseline repurchase rate.
    cohorts = [
        ("near", 0, 4000, 60),
        ("near", 1, 1000, 60),
        ("far", 0, 1000, 20),
        ("far", 1, 4000, 20),
    ]
    rows = [
        _make_order("last buyer", 400, "near", None, 1),
        _make_order("too recent", 399, "far", 1, 50),
    ]
    for state, is_late, size, repurchase_pct in cohorts:
        for i in range(size):
            customer_id = f"{state} {is_late} {i}"
            is_retained = i % 100 < repurchase_pct - planted * is_late
            rows.append(_make_order(customer_id, 0, state, is_late, 50))
            rows.append(
                _make_order(customer_id, 190 if is_retained else 191, state, None, 80)
            )

    loss_df = lateness_revenue_loss(
        create_local_dataframe(spark, rows, ORDER_DETAILS_SCHEMA)
    )

    far_row = loss_df.where("customer_state = 'far'").first()
    assert (far_row.arrived_orders, far_row.late_orders) == (5001, 4001)
    assert far_row.return_rate_drop == pytest.approx(planted / 100, abs=0.005)
    assert far_row.next_purchase_value == pytest.approx(80)
    assert (
        far_row.lost_revenue_low < 4001 * 80 * planted / 100 < far_row.lost_revenue_high
    )


@pytest.mark.parametrize("planted", [0, 0.1])
def test_revenue_loss_is_not_confounded_by_small_sellers(spark, planted):
    rng = random.Random(3)
    rows = [_make_order("last buyer", 400, "near", None, 1)]
    for i in range(2000 * 12):
        seller_id = f"s{i // 12}"
        is_low_quality = i // 12 % 2
        is_late = int(rng.random() < (0.6 if is_low_quality else 0.1))
        rows.append(_make_order(str(i), 0, "near", is_late, 50, seller_id))
        if rng.random() < (0.2 if is_low_quality else 0.6) - planted * is_late:
            rows.append(_make_order(str(i), 50, "near", None, 80, seller_id))

    loss_pdf = lateness_revenue_loss(
        create_local_dataframe(spark, rows, ORDER_DETAILS_SCHEMA)
    ).toPandas()

    expected_loss = planted * 80 * loss_pdf.late_orders.sum()
    assert (
        loss_pdf.lost_revenue_low.sum()
        < expected_loss
        < loss_pdf.lost_revenue_high.sum()
    )
    assert (loss_pdf.lost_revenue_low.sum() > 0) == (planted > 0)
    assert loss_pdf.return_rate_drop[0] == pytest.approx(planted, abs=0.015)


def test_next_purchase_value_sums_same_day_orders(spark):
    rows = [
        _make_order("last buyer", 400, "near", None, 1),
        _make_order("buyer", 0, "near", 1, 50),
        _make_order("buyer", 30, "near", None, 5, promise=7),
        _make_order("buyer", 30, "near", None, 500, promise=20),
    ]
    (actual,) = lateness_revenue_loss(
        create_local_dataframe(spark, rows, ORDER_DETAILS_SCHEMA)
    ).collect()

    assert actual.next_purchase_value == pytest.approx(505)
    assert actual.return_rate_drop is None


def test_each_arrived_order_is_counted_once(spark, exports_folder):
    arrived_pdf = run_named_query("order_summary", exports_folder).dropna(
        subset="delivery_variance_days"
    )

    loss_pdf = sales.lateness_revenue_loss(spark, exports_folder).toPandas()

    assert not loss_pdf.duplicated(
        ["seller_id", "seller_state", "customer_state"]
    ).any()
    assert loss_pdf.arrived_orders.sum() == len(arrived_pdf)
    assert loss_pdf.late_orders.sum() == arrived_pdf.is_late.sum()
    assert loss_pdf.lost_revenue.between(
        loss_pdf.lost_revenue_low, loss_pdf.lost_revenue_high
    ).all()
