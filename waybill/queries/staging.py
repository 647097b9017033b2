"""Staging queries that clean the exports without dropping or adding rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.model import exports
from waybill.plans.star import Star


def stage_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders with trimmed strings and the five milestones parsed as timestamps."""
    return Star.from_exports(spark, folder).staged(exports.ORDERS)


def stage_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return order items with trimmed ids and the shipping deadline parsed as a timestamp."""
    return Star.from_exports(spark, folder).staged(exports.ORDER_ITEMS)


def stage_order_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return reviews with trimmed strings, parsed timestamps and defaults for missing comments."""
    return Star.from_exports(spark, folder).staged(exports.ORDER_REVIEWS)


def stage_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return products with missing categories filled and numeric measurements (0 if invalid)."""
    return Star.from_exports(spark, folder).staged(exports.PRODUCTS)


def stage_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer records with trimmed strings and five-digit zip prefixes."""
    return Star.from_exports(spark, folder).staged(exports.CUSTOMERS)


def stage_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Return sellers with trimmed strings and five-digit zip prefixes."""
    return Star.from_exports(spark, folder).staged(exports.SELLERS)


def stage_geolocation(spark: SparkSession, folder: str) -> DataFrame:
    """Return points with trimmed strings, five-digit zip prefixes and invalid coordinates nulled."""
    return Star.from_exports(spark, folder).staged(exports.GEOLOCATION)
