"""Refresh the result tables behind the three dashboard pages."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.measures import sum_or_zero
from waybill.model.tables import CATEGORY_COLUMN, DURATION_COLUMNS
from waybill.model.views import REVIEW_STATS_COLUMNS
from waybill.operators.joins import union_all
from waybill.plans.views import DashboardPages, build_dashboard_pages
from waybill.reports import executive, logistics, sentiment
from waybill.session import run_in_parallel
from waybill.sources.scratch import materialize
from waybill.warehouse import Warehouse


@dataclass(frozen=True)
class Tile:
    """A result table with its page, its report and the column summed for its control total."""

    table: str
    page: int
    report: Callable[[DataFrame], DataFrame]
    control_column: str


TILES = (
    Tile("executive_kpis", 1, executive.executive_kpis, "items"),
    Tile("revenue_sparkline_paths", 1, executive.revenue_sparkline_paths, "days"),
    Tile("fulfillment_waterfall", 2, logistics.fulfillment_waterfall, "measured_items"),
    Tile("phase_vs_target", 2, logistics.phase_vs_target, "measured_items"),
    Tile("volume_vs_delivery", 2, logistics.volume_vs_delivery, "items"),
    Tile("negative_review_rate", 3, sentiment.negative_review_rate, "negative_rows"),
    Tile("late_star_penalty", 3, sentiment.late_star_penalty, "late_rows"),
    Tile("score_by_variance", 3, sentiment.score_by_variance, "scored_rows"),
    Tile("seller_risk_matrix", 3, sentiment.seller_risk_matrix, "orders"),
)

# The view columns that each page's tiles read.
PAGE_COLUMNS = (
    ("order_id", "date", "customer_state", "total_item_value", "is_late"),
    (
        CATEGORY_COLUMN,
        "product_weight_g",
        "product_volume_cm3",
        "seller_state",
        *DURATION_COLUMNS,
    ),
    (
        CATEGORY_COLUMN,
        "order_id",
        "seller_id",
        "seller_state",
        "delivery_variance_days",
        "is_late",
    )
    + REVIEW_STATS_COLUMNS,
)


def refresh_dashboard(
    warehouse: Warehouse, pages: DashboardPages | None = None
) -> DataFrame:
    """Overwrite every tile's table and return each one's stored row count and control total.

    ``pages`` defaults to views over a snapshot of the warehouse's tables, so a concurrent load
    can't make the pages inconsistent. Each page's view is materialized once for all of its tiles.
    """
    views = zip(
        pages or build_dashboard_pages(warehouse.read), PAGE_COLUMNS, strict=True
    )
    materialized = run_in_parallel(
        warehouse.spark, materialize, [df.select(*columns) for df, columns in views]
    )

    def refresh_tile(tile: Tile) -> DataFrame:
        warehouse.dashboard.replace(
            tile.table, tile.report(materialized[tile.page - 1])
        )
        return warehouse.dashboard.read(tile.table).agg(
            F.lit(tile.table).alias("table_name"),
            F.lit(tile.page).alias("page"),
            F.count("*").alias("row_count"),
            sum_or_zero(tile.control_column).alias("control_total"),
        )

    return union_all(run_in_parallel(warehouse.spark, refresh_tile, TILES))
