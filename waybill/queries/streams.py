"""Run the streaming jobs on a folder of exports until all available data is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.jobs.changes import load_merge_tables
from waybill.jobs.publish import publish_views
from waybill.jobs.refresh import store_unchecked
from waybill.model.exports import ORDER_ITEMS, ORDER_REVIEWS, ORDER_UPDATES, ORDERS
from waybill.plans.star import Star
from waybill.queries.star_schema import fact_order_items
from waybill.sources.parquet import stream_export
from waybill.streaming import tables
from waybill.warehouse import Warehouse


def stream_daily_order_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct orders per purchase date from the orders stream."""
    warehouse = Warehouse.scratch(spark)
    orders = stream_export(spark, folder, ORDERS)
    tables.keep_daily_order_volume(warehouse, orders).awaitTermination()
    return warehouse.live.read(tables.DAILY_ORDER_VOLUME)


def stream_fact_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append streamed order items to the fact table and return it."""
    warehouse = Warehouse.scratch(spark)
    items = stream_export(spark, folder, ORDER_ITEMS)
    tables.keep_fact(
        warehouse, items, Star.from_exports(spark, folder)
    ).awaitTermination()
    return warehouse.live.read(tables.FACT)


def stream_order_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current status and lateness of each order in the change feed."""
    warehouse = Warehouse.scratch(spark)
    changes = stream_export(spark, folder, ORDER_UPDATES)
    tables.keep_order_state(warehouse, changes).awaitTermination()
    return warehouse.live.read(tables.ORDER_STATE)


def stream_seller_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each seller's mean score and negative review rate from the reviews stream."""
    warehouse = Warehouse.scratch(spark)
    reviews = stream_export(spark, folder, ORDER_REVIEWS)
    fact = fact_order_items(spark, folder)
    tables.keep_seller_sentiment(warehouse, reviews, fact).awaitTermination()
    return warehouse.live.read(tables.SELLER_SENTIMENT).drop(*tables.INTERNAL_COLUMNS)


def stream_late_review_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts for late deliveries that received a one- or two-star review."""
    warehouse = Warehouse.scratch(spark)
    orders, reviews = (
        stream_export(spark, folder, export) for export in (ORDERS, ORDER_REVIEWS)
    )
    tables.keep_late_review_alerts(warehouse, orders, reviews).awaitTermination()
    return warehouse.live.read(tables.LATE_REVIEW_ALERTS)


def stream_changes_to_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the change feed to a validated warehouse and return its monthly headline KPIs."""
    warehouse = Warehouse.scratch(spark)
    star = Star.from_exports(spark, folder)
    store_unchecked(warehouse, star, [ORDER_REVIEWS.staging_name])
    load_merge_tables(warehouse, star)
    publish_views(warehouse)
    changes = stream_export(spark, folder, ORDER_UPDATES)
    tables.keep_headlines(warehouse, changes, star).awaitTermination()
    return warehouse.dashboard.read(tables.HEADLINES_TABLE)
