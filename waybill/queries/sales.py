"""Queries for revenue, order volume, buyer counts and retention."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from waybill.model.views import EXECUTIVE_OVERVIEW
from waybill.plans.star import Star
from waybill.queries.star_schema import executive_overview, order_summary
from waybill.reports import executive, retention
from waybill.warehouse import Warehouse


def executive_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, order volume and on-time rate by month and customer state, with totals."""
    star = Star.from_exports(spark, folder)
    return executive.executive_kpis_by_order(star.overview_orders(), star.baskets())


def revenue_sparkline_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily revenue scaled to the bounding box of the revenue card's sparkline."""
    return executive.revenue_sparkline_points(executive_overview(spark, folder))


def revenue_sparkline_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the revenue sparkline's point list and end marker, overall and per customer state."""
    return executive.revenue_sparkline_paths(executive_overview(spark, folder))


def kpi_sparkline_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return sparklines for the revenue, order volume and on-time rate cards."""
    return executive.kpi_sparkline_paths(executive_overview(spark, folder))


def distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct buyers and orders by month and state from stored HyperLogLog sketches."""
    view = replace(
        EXECUTIVE_OVERVIEW, columns=(*EXECUTIVE_OVERVIEW.columns, "customer_unique_id")
    )
    sketches = executive.buyer_sketches(Star.from_exports(spark, folder).view(view))
    tables = Warehouse.scratch(spark).dashboard
    tables.replace("buyer_sketches", sketches)
    return executive.distinct_buyers(tables.read("buyer_sketches"))


def repeat_purchase_after_late(spark: SparkSession, folder: str) -> DataFrame:
    """Compare repeat purchase rates after late and on-time first orders, by cohort."""
    return retention.repeat_purchase_after_late(order_summary(spark, folder))


def lateness_revenue_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate repeat revenue lost to late deliveries, per seller and route."""
    return retention.lateness_revenue_loss(
        Star.from_exports(spark, folder).order_details()
    )
