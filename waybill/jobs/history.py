"""Maintain an SCD Type 2 history of orders, so past reports can be rebuilt.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive); null means
unbounded. Applying the feed is idempotent and independent of ordering and batching.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.model.exports import ORDERS
from waybill.operators.joins import filter_by_selection, skew_join
from waybill.operators.running import with_running_aggregate
from waybill.sources.scratch import materialize, temporary_tables
from waybill.warehouse import Warehouse

HISTORY_TABLE = "order_history"

_MERGE_KEY = "order_id"
_NULL_TIMESTAMP = "CAST(NULL AS timestamp_ntz)"


def initialize_history(warehouse: Warehouse, orders: DataFrame) -> None:
    """Overwrite the history with the distinct staged orders as unbounded initial versions."""
    initial_versions = orders.select(*ORDERS.columns).distinct()
    scd_columns = (
        "bigint(NULL) AS update_id",
        f"{_NULL_TIMESTAMP} AS valid_from",
        f"{_NULL_TIMESTAMP} AS valid_to",
    )
    warehouse.analytics.replace(
        HISTORY_TABLE, initial_versions.selectExpr("*", *scd_columns)
    )


def merge_history(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Merge staged changes into their orders' stored versions and return the full history.

    If an order has several changes with the same timestamp, only the highest ``update_id`` is kept.
    """
    with temporary_tables(warehouse.spark):
        existing = materialize(
            filter_by_selection(warehouse.read(HISTORY_TABLE), changes).drop("valid_to")
        )
        incoming = changes.withColumnRenamed("updated_at", "valid_from")
        all_changes = existing.filter("valid_from IS NOT NULL").unionByName(incoming)
        payload = F.struct(
            "update_id", *(name for name in ORDERS.columns if name != _MERGE_KEY)
        )
        deduplicated = all_changes.groupBy(_MERGE_KEY, "valid_from").agg(
            F.max(payload).alias("winner")
        )
        change_versions = with_running_aggregate(
            deduplicated.select(_MERGE_KEY, "valid_from", "winner.*"),
            [_MERGE_KEY],
            "valid_from",
            F.min,
            F.col("valid_from"),
            "valid_to",
            backwards=True,
        )
        first_changes = all_changes.groupBy(_MERGE_KEY).agg(
            F.min("valid_from").alias("valid_to")
        )
        initial_versions = skew_join(
            existing.filter("valid_from IS NULL"), first_changes, _MERGE_KEY
        )
        warehouse.analytics.merge(
            HISTORY_TABLE,
            [_MERGE_KEY],
            initial_versions.unionByName(change_versions),
            keys=changes,
        )
    return warehouse.read(HISTORY_TABLE)


def get_orders_as_of(history: DataFrame, timestamp: Column) -> DataFrame:
    """Return the order versions that were valid at ``timestamp``."""
    has_started = F.coalesce(F.col("valid_from") <= timestamp, F.lit(True))
    has_ended = F.coalesce(F.col("valid_to") <= timestamp, F.lit(False))
    return history.filter(has_started & ~has_ended).select(*ORDERS.columns)
