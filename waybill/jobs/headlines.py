"""Headline KPIs by purchase month, maintained incrementally by recomputing only changed months.

They are computed from the validated fact table. Its foreign keys are valid, so the views' dimension
joins would change no row. Each order belongs to one month, so the months add up to the total.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions import measures
from waybill.jobs.changes import merge_fact
from waybill.model.exports import ORDER_REVIEWS, ORDERS
from waybill.model.tables import FACT_ORDER_ITEMS
from waybill.model.views import MONTH_KEY, REVIEW_STATS_COLUMNS
from waybill.operators.joins import filter_by_selection
from waybill.operators.sieve import bloom_filter_by_key
from waybill.plans.star import Star
from waybill.plans.views import aggregate_reviews_by_order
from waybill.warehouse import Warehouse

HEADLINES_TABLE = "monthly_headlines"

_MONTHLY_SUMS_TABLE = "monthly_sums"
_PHASE_COLUMNS = {
    "processing": "seller_processing_days",
    "transit": "carrier_transit_days",
}


def refresh_headlines(
    warehouse: Warehouse, months: Collection[int] | None = None
) -> None:
    """Recompute the given months (YYYYMM), or all. The row with a null month is the grand total."""
    fact = warehouse.read(FACT_ORDER_ITEMS.name)
    dashboard = warehouse.dashboard
    reviews = warehouse.read(ORDER_REVIEWS.staging_name)
    if months is None:
        dashboard.replace(_MONTHLY_SUMS_TABLE, _compute_monthly_sums(fact, reviews))
    else:
        is_stale = F.col(MONTH_KEY).isin(*months)
        recomputed = _compute_monthly_sums(fact.filter(is_stale), reviews)
        dashboard.replace(
            _MONTHLY_SUMS_TABLE,
            dashboard.read(_MONTHLY_SUMS_TABLE)
            .filter(~is_stale)
            .unionByName(recomputed),
        )

    sums = dashboard.read(_MONTHLY_SUMS_TABLE)
    month_key = F.col(MONTH_KEY)
    month = F.make_date((month_key / 100).cast("int"), month_key % 100, F.lit(1)).alias(
        "purchase_month"
    )
    by_month = sums.groupBy(month).agg(*_kpi_columns())
    dashboard.replace(
        HEADLINES_TABLE,
        by_month.unionByName(sums.agg(*_kpi_columns()), allowMissingColumns=True),
    )


def apply_changes(warehouse: Warehouse, star: Star, changes: DataFrame) -> None:
    """Propagate staged changes to the orders, the validated fact table and the headline KPIs."""

    def get_affected_months() -> set[int]:
        order_months = warehouse.read(FACT_ORDER_ITEMS.name).select(
            "order_id", MONTH_KEY
        )
        changed = filter_by_selection(
            bloom_filter_by_key(order_months, changes, ["order_id"]), changes
        )
        return {month for (month,) in changed.select(MONTH_KEY).distinct().collect()}

    months_before_merge = get_affected_months()
    merge_fact(warehouse, star, changes, checked=True)
    refresh_headlines(warehouse, months_before_merge | get_affected_months())
    warehouse.staging.tidy(ORDERS.staging_name)
    for namespace in (warehouse.analytics, warehouse.rejected):
        namespace.tidy(FACT_ORDER_ITEMS.name)


def _compute_monthly_sums(fact: DataFrame, reviews: DataFrame) -> DataFrame:
    """Sum the item and order measures by month and lateness.

    Items are aggregated map-side. Only one row per order is shuffled for the join to reviews.
    """
    group_keys = (MONTH_KEY, "is_late")
    item_sums = fact.groupBy(*group_keys).agg(
        measures.items(),
        measures.revenue(),
        *(
            F.sum(column).alias(f"{phase}_days")
            for phase, column in _PHASE_COLUMNS.items()
        ),
        *(
            F.count(column).alias(f"{phase}_items")
            for phase, column in _PHASE_COLUMNS.items()
        ),
    )
    items_per_order = fact.groupBy("order_id", *group_keys).agg(measures.items())
    with_reviews = items_per_order.join(
        aggregate_reviews_by_order(reviews), "order_id", "left"
    )
    order_sums = with_reviews.groupBy(*group_keys).agg(
        F.count("order_id").alias("orders"),
        *(
            F.sum(F.col(name) * F.col("items")).alias(name)
            for name in REVIEW_STATS_COLUMNS
        ),
    )
    combined = item_sums.unionByName(order_sums, allowMissingColumns=True)
    sums = (
        F.max(name).alias(name) for name in combined.columns if name not in group_keys
    )
    return combined.groupBy(*group_keys).agg(*sums)


def _kpi_columns() -> list[Column]:
    return [
        measures.sum_or_zero("items").alias("items"),
        measures.sum_or_zero("orders").alias("orders"),
        measures.sum_money("revenue").alias("revenue"),
        F.try_divide(measures.sum_by_lateness("items", 0), F.sum("items")).alias(
            "on_time_rate"
        ),
        *(
            F.try_divide(F.sum(f"{phase}_days"), F.sum(f"{phase}_items")).alias(
                f"mean_{phase}_days"
            )
            for phase in _PHASE_COLUMNS
        ),
        measures.negative_review_rate(),
        measures.star_penalty().alias("late_star_penalty"),
    ]
