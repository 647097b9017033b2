"""Sales and delivery reports. ``overview`` is the executive view, optionally filtered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions import measures
from waybill.functions.times import month_start
from waybill.model.exports import PURCHASED_AT
from waybill.operators import daily
from waybill.operators.reshape import (
    Scopes,
    aggregate_scopes,
    explode_records,
    scope_keys,
)
from waybill.reports.scopes import BY_CUSTOMER_STATE, BY_MONTH_AND_STATE, OVERALL

# 2^14 registers: a sketch takes at most 16 KB and has a standard error under 1%.
SKETCH_PRECISION = 14


def _with_month(overview: DataFrame) -> DataFrame:
    return overview.withColumn("purchase_month", month_start(F.col("date")))


def executive_kpis(
    overview: DataFrame, scopes: Scopes = BY_MONTH_AND_STATE
) -> DataFrame:
    """Aggregate items, orders, revenue and on-time rate, with subtotals and the grand total."""
    grouped = _with_month(overview).groupBy("order_id", *scope_keys(scopes))
    on_time = F.count_if(F.col("is_late") == 0).alias("on_time")
    return _aggregate_cells(
        grouped.agg(measures.items(), measures.revenue(), on_time), scopes
    )


def executive_kpis_by_order(
    orders: DataFrame, baskets: DataFrame, scopes: Scopes = BY_MONTH_AND_STATE
) -> DataFrame:
    """Compute ``executive_kpis`` from the star schema's ``overview_orders`` and ``baskets``.

    This avoids building the view. Both sides are pre-aggregated to prevent join skew, and each
    side's single shuffle on ``order_id`` is reused for the distinct order count.
    """
    grouped = _with_month(orders).groupBy("order_id", *scope_keys(scopes))
    counts = grouped.agg(
        F.count("*").alias("n"), F.count_if(F.col("is_late") == 0).alias("kept")
    )
    item_count, row_count = F.col("items"), F.col("n")
    order_totals = counts.join(baskets, "order_id").withColumns(
        {
            "on_time": item_count * F.col("kept"),
            "items": item_count * row_count,
            "revenue": (F.col("revenue") * row_count).cast(measures.MONEY_TOTAL_TYPE),
        }
    )
    return _aggregate_cells(order_totals, scopes)


def _aggregate_cells(order_totals: DataFrame, scopes: Scopes) -> DataFrame:
    """Roll up partial aggregates, given one row per order and combination of grouping keys.

    A plain distinct count would shuffle every order once per scope. Most orders belong to a single
    group and can be counted directly, so only orders spanning groups need a distinct count.
    """
    spans_groups = F.count("*").over(Window.partitionBy("order_id")) > 1
    return aggregate_scopes(
        order_totals.withColumn("scattered", F.when(spans_groups, F.col("order_id"))),
        scopes,
        F.sum("items").alias("items"),
        (F.count_if(F.isnull("scattered")) + F.count_distinct("scattered")).alias(
            "orders"
        ),
        measures.sum_money("revenue").alias("revenue"),
        (F.sum("on_time") / F.sum("items")).alias("on_time_rate"),
    )


def revenue_sparkline_points(overview: DataFrame) -> DataFrame:
    """Return daily revenue with its sparkline coordinates."""
    sparkline = daily.sparkline_points(overview, measures.revenue(), OVERALL)
    return sparkline.select(F.inline("points")).withColumnRenamed("value", "revenue")


def revenue_sparkline_paths(
    overview: DataFrame, scopes: Scopes = BY_CUSTOMER_STATE
) -> DataFrame:
    """Return the revenue sparkline's point list and end marker."""
    return daily.sparkline_paths(overview, measures.revenue(), scopes)


def kpi_sparkline_paths(overview: DataFrame) -> DataFrame:
    """Return a sparkline for each KPI card: ``revenue``, ``orders`` and ``on_time_rate``."""
    on_time = F.count_if(F.col("is_late") == 0).alias("on_time")
    aggregates = measures.revenue(), measures.orders(), measures.items(), on_time
    ratios = {
        "revenue": (F.col("revenue") * 100, F.lit(100)),
        "orders": (F.col("orders"), F.lit(1)),
        "on_time_rate": (F.col("on_time"), F.col("items")),
    }
    kpi_records = (
        {
            "kpi": kpi,
            "part": numerator.cast("decimal(22,0)"),
            "whole": denominator.cast("bigint"),
        }
        for kpi, (numerator, denominator) in ratios.items()
    )
    series = (
        overview.groupBy("date")
        .agg(*aggregates)
        .select("date", explode_records(*kpi_records))
    )
    paths = daily.sparkline_paths(
        series, F.max("part"), {"kpi": ("kpi",)}, per=F.max("whole")
    )
    return paths.drop("scope")


def headline_figures(
    overview: DataFrame, bottlenecks: DataFrame, rated_items: DataFrame
) -> DataFrame:
    """Return the KPIs for all three dashboard pages as a single row."""
    sales = overview.agg(
        measures.items(), measures.orders(), measures.revenue(), measures.on_time_rate()
    )
    logistics = bottlenecks.agg(
        measures.mean_processing_days(), measures.mean_transit_days()
    )
    sentiment = rated_items.agg(
        measures.negative_review_rate(),
        measures.star_penalty().alias("late_star_penalty"),
    )
    kpis = sales.unionByName(logistics, True).unionByName(sentiment, True)
    return kpis.agg(*(F.max(name).alias(name) for name in kpis.columns))


def calendar_coverage(calendar: DataFrame, orders: DataFrame) -> DataFrame:
    """Add a daily ``order_count`` to the date dimension."""
    volume = daily.daily_volume(orders, F.col(PURCHASED_AT))
    order_count = F.coalesce("row_count", F.lit(0)).alias("order_count")
    return calendar.join(volume, "date", "left").select(*calendar.columns, order_count)


def buyer_sketches(overview: DataFrame) -> DataFrame:
    """Return item counts and HyperLogLog sketches of buyers and orders per month and state.

    ``overview`` must also have ``customer_unique_id``.
    """
    return (
        _with_month(overview)
        .groupBy("purchase_month", "customer_state")
        .agg(
            measures.items(),
            F.hll_sketch_agg("customer_unique_id", SKETCH_PRECISION).alias("buyers"),
            F.hll_sketch_agg("order_id", SKETCH_PRECISION).alias("orders"),
        )
    )


def distinct_buyers(
    sketches: DataFrame, scopes: Scopes = BY_MONTH_AND_STATE
) -> DataFrame:
    """Estimate distinct buyers and orders for each scope by merging ``buyer_sketches``."""
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("buyers", "orders")
    )
    return aggregate_scopes(sketches, scopes, F.sum("items").alias("items"), *estimates)
