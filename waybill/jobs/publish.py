"""Publish the report views for SQL and dashboard users."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions import measures
from waybill.model.tables import FACT_ORDER_ITEMS
from waybill.model.views import EXECUTIVE_OVERVIEW, REPORT_VIEWS, View
from waybill.operators.reshape import union_with_label
from waybill.plans.views import view_sql
from waybill.session import run_in_parallel
from waybill.sources.tables import Namespace
from waybill.warehouse import Warehouse

# The stored tables that the views read.
VIEW_TABLES = tuple(
    dict.fromkeys(table for view in REPORT_VIEWS for table in view.tables)
)


def publish_views(warehouse: Warehouse, views: Sequence[View] = REPORT_VIEWS) -> None:
    """Create or replace the views in the ``analytics`` database.

    They reference tables by name and are not materialized, so they reflect every later refresh or
    merge. A filter on the executive view's date key, date, year or quarter prunes the fact scan to
    the matching months.
    """

    def publish_view(view: View) -> None:
        query = view_sql(view, warehouse.catalog_name, by_month=True)
        warehouse.analytics.define_view(view.name, query)

    run_in_parallel(warehouse.spark, publish_view, views)


def publish_live_views(warehouse: Warehouse) -> None:
    """Publish the views over the streamed fact in the ``live`` database, if their tables exist.

    They are kept separate from those in ``analytics`` because these items are not yet validated.
    """

    def get_namespace(table: str) -> Namespace:
        return (
            warehouse.live
            if table == FACT_ORDER_ITEMS.name
            else warehouse.home_of(table)
        )

    for view in REPORT_VIEWS:
        if all(get_namespace(table).exists(table) for table in view.tables):
            query = view_sql(
                view, lambda table: get_namespace(table).catalog_name(table)
            )
            warehouse.live.define_view(view.name, query)


def alias_views(warehouse: Warehouse) -> None:
    """Create temporary views so this session can query the published views by unqualified name."""

    def create_alias(view: View) -> None:
        query = f"SELECT * FROM {warehouse.catalog_name(view.name)}"
        warehouse.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view.name} AS {query}")

    run_in_parallel(warehouse.spark, create_alias, REPORT_VIEWS)


def publish_views_if_ready(warehouse: Warehouse) -> None:
    """Publish the views if all of their source tables exist."""
    if all(warehouse.home_of(table).exists(table) for table in VIEW_TABLES):
        publish_views(warehouse)


def attach(warehouse: Warehouse) -> None:
    """Register a stored warehouse's tables and views in a session with no persistent metastore."""
    run_in_parallel(warehouse.spark, Namespace.attach, warehouse.namespaces)
    publish_views_if_ready(warehouse)


def read_published_views(warehouse: Warehouse) -> list[DataFrame]:
    """Read the executive, logistics and sentiment views from the catalog."""
    names = [warehouse.catalog_name(view.name) for view in REPORT_VIEWS]
    return run_in_parallel(warehouse.spark, warehouse.spark.table, names)


def describe_views(warehouse: Warehouse) -> DataFrame:
    """Return each published view's columns and counts of rows, distinct orders and late rows."""
    summaries = {
        view.name: df.agg(
            F.lit(",".join(df.columns)).alias("column_names"),
            F.count("*").alias("row_count"),
            measures.orders(),
            F.count_if(F.col("is_late") == 1).alias("late_rows"),
        )
        for view, df in zip(REPORT_VIEWS, read_published_views(warehouse), strict=True)
    }
    return union_with_label("view_name", summaries)


def build_period_report(warehouse: Warehouse, periods: Mapping[str, str]) -> DataFrame:
    """Return the executive view's items, orders, revenue and on-time rate per named filter."""
    overview = warehouse.spark.table(warehouse.catalog_name(EXECUTIVE_OVERVIEW.name))
    kpis = (
        measures.items(),
        measures.orders(),
        measures.revenue(),
        measures.on_time_rate(),
    )
    by_period = {
        name: overview.filter(condition).agg(*kpis)
        for name, condition in periods.items()
    }
    return union_with_label("period", by_period)
