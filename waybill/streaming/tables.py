"""Streaming jobs that maintain the live tables from streams of raw records.

Static lookup tables are materialized once at job start to avoid cleaning and joining them again in
every micro-batch. Restart the job to pick up newer static data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from waybill.jobs.headlines import HEADLINES_TABLE, apply_changes, refresh_headlines
from waybill.jobs.publish import publish_live_views
from waybill.model.exports import ORDER_ITEMS, ORDER_REVIEWS, ORDER_UPDATES, ORDERS
from waybill.model.tables import FACT_ORDER_ITEMS
from waybill.model.views import REVIEW_STATS_COLUMNS
from waybill.operators.constraints import conform_to_schema
from waybill.plans.fact import fact_order_items
from waybill.plans.staging import stage_export
from waybill.plans.star import Star
from waybill.sources.csv import read_csv_export
from waybill.sources.scratch import held, create_local_dataframe
from waybill.sources.tables import Namespace
from waybill.streaming import figures
from waybill.streaming.sinks import (
    start_incremental_aggregate_sink,
    start_append_sink,
    start_upsert_sink,
    start,
)
from waybill.streaming.standing import BucketedLookupTable
from waybill.warehouse import Warehouse

STAGED_ORDERS = ORDERS.staging_name
FACT = FACT_ORDER_ITEMS.name
DAILY_ORDER_VOLUME = "daily_order_volume"
ORDER_STATE = "order_state"
SELLER_SENTIMENT = "seller_sentiment"
LATE_REVIEW_ALERTS = "late_review_alerts"
TABLES = (
    STAGED_ORDERS,
    FACT,
    DAILY_ORDER_VOLUME,
    ORDER_STATE,
    SELLER_SENTIMENT,
    LATE_REVIEW_ALERTS,
    HEADLINES_TABLE,
)

# Seller sentiment columns that are stored only to support incremental aggregation.
INTERNAL_COLUMNS = (*REVIEW_STATS_COLUMNS, "last_batch")


def home_of(warehouse: Warehouse, table: str) -> Namespace:
    """Return the namespace that contains a streaming job's target table."""
    namespaces = {
        STAGED_ORDERS: warehouse.staging,
        HEADLINES_TABLE: warehouse.dashboard,
    }
    return namespaces.get(table, warehouse.live)


def keep_staged_orders(
    warehouse: Warehouse, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Clean the order files listed by ``stream_csv_paths`` and append them to the staging table."""

    def stage_batch(batch_df: DataFrame) -> DataFrame:
        if paths := [path for (path,) in batch_df.collect()]:
            return stage_export(ORDERS, read_csv_export(warehouse.spark, paths, ORDERS))
        return stage_export(
            ORDERS, create_local_dataframe(warehouse.spark, [], ORDERS.schema)
        )

    return start_append_sink(
        files, warehouse, warehouse.staging, STAGED_ORDERS, stage_batch, every
    )


def keep_fact(
    warehouse: Warehouse, items: DataFrame, standing: Star, every: str | None = None
) -> StreamingQuery:
    """Enrich incoming items with static order and customer data and append them to the fact table.

    New rows are immediately visible in the ``live`` database's report views.
    """
    order_lookup = BucketedLookupTable(standing.order_facts(), "order_id")

    def build_fact_rows(batch_df: DataFrame) -> DataFrame:
        return conform_to_schema(
            fact_order_items(batch_df, order_lookup.matching(batch_df)),
            FACT_ORDER_ITEMS,
        )

    query = start_append_sink(
        stage_export(ORDER_ITEMS, items),
        warehouse,
        warehouse.live,
        FACT,
        build_fact_rows,
        every,
    )
    publish_live_views(warehouse)
    return query


def keep_headlines(
    warehouse: Warehouse, changes: DataFrame, standing: Star, every: str | None = None
) -> StreamingQuery:
    """Apply order changes to staging, the validated fact table and the monthly headline metrics.

    All months are recomputed at startup, which also recovers from a partially applied batch.
    """

    def apply_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with held(batch_df):
            apply_changes(warehouse, standing, batch_df)

    refresh_headlines(warehouse)
    writer = stage_export(ORDER_UPDATES, changes).writeStream.foreachBatch(apply_batch)
    return start(writer, warehouse, HEADLINES_TABLE, every)


def keep_daily_order_volume(
    warehouse: Warehouse, orders: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the distinct order count for each purchase date."""
    volume_df = figures.daily_order_volume(stage_export(ORDERS, orders))
    return start_upsert_sink(
        volume_df, warehouse, DAILY_ORDER_VOLUME, ["purchase_date"], every
    )


def keep_order_state(
    warehouse: Warehouse, changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the current status and lateness of each updated order."""
    state_df = figures.order_state(stage_export(ORDER_UPDATES, changes))
    return start_upsert_sink(state_df, warehouse, ORDER_STATE, ["order_id"], every)


def keep_seller_sentiment(
    warehouse: Warehouse, reviews: DataFrame, fact: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each seller's mean score and negative review rate, using the static fact table."""
    seller_lookup = BucketedLookupTable(
        figures.get_distinct_order_sellers(fact), "order_id"
    )
    return start_incremental_aggregate_sink(
        figures.deduplicate_reviews(stage_export(ORDER_REVIEWS, reviews)),
        warehouse,
        SELLER_SENTIMENT,
        key=["seller_id"],
        increments=lambda batch_df: figures.aggregate_seller_reviews(
            batch_df, seller_lookup.matching(batch_df)
        ),
        add_up=figures.seller_sentiment,
        every=every,
    )


def keep_late_review_alerts(
    warehouse: Warehouse,
    orders: DataFrame,
    reviews: DataFrame,
    every: str | None = None,
    salts: int = figures.ALERT_SALT_BUCKETS,
) -> StreamingQuery:
    """Append an alert once an order has both a late delivery and a negative review."""
    alerts_df = figures.late_review_alerts(
        stage_export(ORDERS, orders), stage_export(ORDER_REVIEWS, reviews), salts
    )
    return start_append_sink(
        alerts_df, warehouse, warehouse.live, LATE_REVIEW_ALERTS, every=every
    )
