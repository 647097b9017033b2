"""Incrementally apply a CDC feed of order changes to the stored orders and fact tables.

The feed may contain duplicate and out-of-order rows. Changes to an order are ranked by
``updated_at``, then ``update_id``, and any change takes precedence over the export. Applying a feed
is idempotent, and the result does not depend on how it is batched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.jobs.refresh import FACT_PARENTS, refresh_dimensions, refresh_fact
from waybill.model.exports import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDER_UPDATES,
    ORDERS,
    UPDATE_SEQUENCE_COLUMNS,
)
from waybill.model.tables import FACT_ORDER_ITEMS
from waybill.operators.constraints import conform_to_schema, rejected_rows, valid_rows
from waybill.operators.joins import filter_by_selection
from waybill.operators.sieve import bloom_filter_by_key
from waybill.plans.fact import fact_order_items, order_facts, build_validated_fact
from waybill.plans.star import Star
from waybill.sources.scratch import materialize, temporary_tables
from waybill.warehouse import Warehouse

_MERGE_KEYS = ["order_id"]
_CHANGE_COLUMNS = ("update_id", "updated_at")


def overwrite_staged_orders(warehouse: Warehouse, orders: DataFrame) -> None:
    """Overwrite the staged orders, adding null change-tracking columns."""
    null_columns = {
        name: F.lit(None).cast(ORDER_UPDATES.columns[name]) for name in _CHANGE_COLUMNS
    }
    warehouse.staging.replace(ORDERS.staging_name, orders.withColumns(null_columns))


def load_merge_tables(warehouse: Warehouse, star: Star) -> None:
    """Load the tables a validated merge needs: staged orders, parent dimensions and the fact."""
    overwrite_staged_orders(warehouse, star.staged(ORDERS))
    refresh_dimensions(warehouse, star, FACT_PARENTS)
    refresh_fact(warehouse, star)


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per order. Hot keys are partially aggregated before the shuffle."""
    value_columns = (
        name
        for name in changes.columns
        if name not in (*_MERGE_KEYS, *UPDATE_SEQUENCE_COLUMNS)
    )
    latest = changes.groupBy(*_MERGE_KEYS).agg(
        F.max(F.struct(*UPDATE_SEQUENCE_COLUMNS, *value_columns)).alias("winner")
    )
    return latest.select(*_MERGE_KEYS, "winner.*")


def merge_orders(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Upsert staged changes into the stored orders and return the updated table.

    The latest change replaces all rows of its order or inserts a new order, unless a newer change
    has already been applied.
    """
    existing = warehouse.read(ORDERS.staging_name)
    if "update_id" not in existing.columns:
        overwrite_staged_orders(warehouse, existing)
        existing = warehouse.read(ORDERS.staging_name)
    applied = _filter_changed_orders(existing).select(
        *_MERGE_KEYS, F.struct(*UPDATE_SEQUENCE_COLUMNS).alias("applied")
    )
    upserts = (
        get_latest_changes(changes)
        .join(applied, _MERGE_KEYS, "left")
        .filter(
            F.col("applied").isNull()
            | (F.struct(*UPDATE_SEQUENCE_COLUMNS) > F.col("applied"))
        )
    )
    warehouse.staging.merge(
        ORDERS.staging_name, _MERGE_KEYS, upserts.select(*existing.columns)
    )
    return warehouse.read(ORDERS.staging_name)


def merge_fact(
    warehouse: Warehouse, star: Star, changes: DataFrame, *, checked: bool = False
) -> DataFrame:
    """Upsert staged changes into the stored orders, then rebuild those orders' fact rows.

    Items and customers come from ``star``. With ``checked``, rebuilt rows that violate a constraint
    are quarantined as in a full refresh; otherwise all are kept. Every order in the feed is rebuilt
    from its stored state, not only those that just changed, so a rerun recovers from a failure
    between table writes. Returns the stored fact table.
    """
    fact = FACT_ORDER_ITEMS
    orders = merge_orders(warehouse, changes)
    with temporary_tables(warehouse.spark):
        # Materialize the two small join sides so the planner knows their size and can broadcast.
        # If they are too large for that, only the changed orders' customers and items are shuffled.
        affected_orders = materialize(
            filter_by_selection(_filter_changed_orders(orders), changes, _MERGE_KEYS)
        )
        customers = bloom_filter_by_key(
            star.staged(CUSTOMERS), affected_orders, ["customer_id"]
        )
        order_level_facts = materialize(order_facts(affected_orders, customers))
        items = bloom_filter_by_key(
            star.staged(ORDER_ITEMS), order_level_facts, _MERGE_KEYS
        )
        if checked:
            validated = build_validated_fact(
                items, order_level_facts, warehouse.analytics.read
            )
            warehouse.rejected.merge(
                fact.name, _MERGE_KEYS, rejected_rows(validated), keys=affected_orders
            )
            fact_rows = valid_rows(validated)
        else:
            fact_rows = conform_to_schema(
                fact_order_items(items, order_level_facts), fact
            )
        warehouse.analytics.merge(
            fact.name, _MERGE_KEYS, fact_rows, keys=affected_orders
        )
    return warehouse.read(fact.name)


def _filter_changed_orders(orders: DataFrame) -> DataFrame:
    """Return the rows written by a change, one per order. File statistics skip exported rows."""
    return orders.filter(F.col("update_id").isNotNull())
