"""The order-item fact table, built from staging tables.

Numbers are not yet cast to their declared types. The fact table joins order-level and item-level
facts. Order attributes are computed once at the order grain, so the items table, by far the
largest, goes through only one join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions import logistics
from waybill.functions.times import date_key
from waybill.model.exports import MONEY_TYPE, ORDERS, PURCHASED_AT
from waybill.model.tables import FACT_ORDER_ITEMS
from waybill.operators.constraints import (
    ParentReader,
    ValidationResult,
    validate_constraints,
)
from waybill.operators.joins import skew_join


def with_delivery_metrics(orders: DataFrame) -> DataFrame:
    """Add the date key, the anomaly-aware status, the four durations and the late flag."""
    variance_days = logistics.delivery_variance_days()
    return orders.withColumns(
        {
            "purchase_date_key": date_key(F.col(PURCHASED_AT)),
            "clean_order_status": logistics.clean_order_status(),
            "seller_processing_days": logistics.seller_processing_days(),
            "carrier_transit_days": logistics.carrier_transit_days(),
            "actual_delivery_days": logistics.actual_delivery_days(),
            "delivery_variance_days": variance_days,
            "is_late": logistics.is_late(variance_days),
        }
    )


def order_facts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Build the order-level facts, with one row per matching pair of order and customer records."""
    return skew_join(
        with_delivery_metrics(orders.select(*ORDERS.columns)), customers, "customer_id"
    )


def item_facts(items: DataFrame, *, narrowed: bool = False) -> DataFrame:
    """Add each item's total value. If ``narrowed``, cast it to ``MONEY_TYPE``, with null on overflow."""
    total = F.col("price") + F.col("freight_value")
    return items.withColumn(
        "total_item_value", total.try_cast(MONEY_TYPE) if narrowed else total
    )


def fact_order_items(items: DataFrame, order_facts_df: DataFrame) -> DataFrame:
    """Join staged items, batch or streaming, to their ``order_facts``.

    Items without a matching order or customer are dropped. Duplicate keys on either side fan out.
    """
    return skew_join(item_facts(items), order_facts_df, "order_id").select(
        *FACT_ORDER_ITEMS.columns
    )


def build_validated_fact(
    items: DataFrame, order_facts_df: DataFrame, read_parent: ParentReader
) -> ValidationResult:
    """Build the fact table and check it with ``validate_constraints``.

    The fact table retains all milestone timestamps, so the delivery metrics are derived after the
    joins to avoid shuffling them.
    """
    return validate_constraints(
        with_delivery_metrics(fact_order_items(items, order_facts_df)),
        FACT_ORDER_ITEMS,
        read_parent,
    )
