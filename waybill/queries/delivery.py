"""Queries for delivery times, bottlenecks and delay attribution."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from waybill.model.exports import SELLERS
from waybill.model.tables import DIM_GEOGRAPHY, FACT_ORDER_ITEMS
from waybill.model.views import ROUTE_PARCELS, ROUTES
from waybill.plans.star import Star
from waybill.queries.staging import stage_orders
from waybill.queries.star_schema import (
    bottleneck_analysis,
    executive_overview,
    fact_order_items,
)
from waybill.reports import logistics, reliability

# The day before the source data was exported.
LAST_DAY_OBSERVED = date(2018, 10, 31)


def fulfillment_waterfall(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean processing and transit days as a waterfall, overall and per seller state."""
    return logistics.fulfillment_waterfall(bottleneck_analysis(spark, folder))


def phase_vs_target(spark: SparkSession, folder: str) -> DataFrame:
    """Compare mean processing and transit days with their targets, overall and per category."""
    return logistics.phase_vs_target(bottleneck_analysis(spark, folder))


def volume_vs_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean package volume, weight and delivery days per category."""
    return logistics.volume_vs_delivery(bottleneck_analysis(spark, folder))


def duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the p50, p90 and p99 of each duration, overall and per seller state."""
    return logistics.duration_percentiles(bottleneck_analysis(spark, folder))


def route_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return volume, late rate and transit time per seller state and customer state."""
    return logistics.route_risk(Star.from_exports(spark, folder).view(ROUTES))


def transit_by_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Return transit time, freight and late rate by seller-to-customer distance."""
    star = Star.from_exports(spark, folder)
    fact = star.table(FACT_ORDER_ITEMS)
    geography = star.table(DIM_GEOGRAPHY)
    return logistics.transit_by_distance(fact, star.staged(SELLERS), geography)


def late_order_blame(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each month's late deliveries to the phase that missed its target."""
    return logistics.late_order_blame(fact_order_items(spark, folder))


def seller_rolling_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return each seller's rolling 90-day volume, late rate and processing time."""
    return logistics.seller_rolling_scorecard(fact_order_items(spark, folder))


def daily_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily counts of orders awaiting shipment, in transit and overdue."""
    return logistics.daily_order_backlog(stage_orders(spark, folder))


def delivery_without_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Show how delivery metrics change when anomalous or undelivered orders are excluded."""
    return reliability.delivery_without_anomalies(fact_order_items(spark, folder))


def delivery_survival(
    spark: SparkSession, folder: str, last_day: date = LAST_DAY_OBSERVED
) -> DataFrame:
    """Return the cumulative delivery rate by elapsed days, accounting for orders still open."""
    return reliability.delivery_survival(executive_overview(spark, folder), last_day)


def route_capacity_strain(spark: SparkSession, folder: str) -> DataFrame:
    """Return each route's peak in-transit volume and how transit time varies with volume."""
    return reliability.route_capacity_strain(
        Star.from_exports(spark, folder).view(ROUTE_PARCELS)
    )
