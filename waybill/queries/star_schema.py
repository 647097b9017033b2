"""Star schema tables and report views, before constraint enforcement removes any rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.model import exports, tables, views
from waybill.operators.geometric_median import geometric_medians
from waybill.plans.star import Star
from waybill.reports.executive import calendar_coverage


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return one city and state per unique customer."""
    return Star.from_exports(spark, folder).table(tables.DIM_CUSTOMERS)


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return products with their English category, weight and package volume."""
    return Star.from_exports(spark, folder).table(tables.DIM_PRODUCTS)


def dim_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct combinations of seller, city and state."""
    return Star.from_exports(spark, folder).table(tables.DIM_SELLERS)


def dim_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per zip prefix, with its mean coordinates, state and city."""
    return Star.from_exports(spark, folder).table(tables.DIM_GEOGRAPHY)


def dim_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned payments."""
    return Star.from_exports(spark, folder).table(tables.DIM_PAYMENTS)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date dimension with the number of orders placed each day."""
    star = Star.from_exports(spark, folder)
    return calendar_coverage(star.table(tables.DIM_DATE), star.staged(exports.ORDERS))


def fact_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return order items with keys, status, milestones, amounts, durations and the late flag."""
    return Star.from_exports(spark, folder).table(tables.FACT_ORDER_ITEMS)


def executive_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the revenue and delivery view: items with date attributes and customer location."""
    return Star.from_exports(spark, folder).view(views.EXECUTIVE_OVERVIEW)


def bottleneck_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the logistics view: item durations with category, size and seller state."""
    return Star.from_exports(spark, folder).view(views.BOTTLENECK_ANALYSIS)


def customer_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sentiment view: each item joined to every review of its order."""
    return Star.from_exports(spark, folder).view(views.CUSTOMER_SENTIMENT)


def order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per order, with its basket totals, durations and review scores."""
    return Star.from_exports(spark, folder).order_summary()


def zip_robust_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zip prefix's geometric median, which is robust to outlier coordinates."""
    points = Star.from_exports(spark, folder).staged(exports.GEOLOCATION)
    medians = geometric_medians(
        points, "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"
    )
    return medians.toDF(
        "zip_code_prefix", "points", "latitude", "longitude", "mean_distance"
    )
