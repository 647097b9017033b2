"""Delivery reliability reports covering anomalous orders, open orders and overloaded routes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.logistics import CANCELED_WITH_ARRIVAL, DELIVERED_WITHOUT_ARRIVAL
from waybill.functions.measures import MONEY_TOTAL_TYPE, sum_or_zero
from waybill.functions.times import month_start
from waybill.model.exports import DELIVERED_AT, SHIPPED_AT, PURCHASED_AT
from waybill.operators.correlation import clamp_coefficient
from waybill.operators.joins import skew_join
from waybill.operators.reshape import (
    Scopes,
    aggregate_scopes,
    explode_records,
    scope_keys,
)
from waybill.operators.running import with_running_aggregate
from waybill.reports.scopes import BY_CUSTOMER_STATE, BY_MONTH
from waybill.sources.scratch import materialize

OPEN_STATUSES = ("created", "processing", "shipped")


def delivery_without_anomalies(fact: DataFrame, scopes: Scopes = BY_MONTH) -> DataFrame:
    """Compute delivery metrics for all items, items without status anomalies, and delivered items.

    Each group has one row per population, and the shift columns hold the difference from the
    ``all_orders`` baseline. All three populations share a single order-level aggregation.
    """
    status = F.col("clean_order_status")
    is_anomaly = status.isin(DELIVERED_WITHOUT_ARRIVAL, CANCELED_WITH_ARRIVAL)
    populations = {
        "all_orders": F.lit(True),
        "no_anomalies": status.isNull() | ~is_anomaly,
        "delivered_only": status == "delivered",
    }
    metrics = {
        "on_time_rate": 1 - F.col("is_late"),
        "mean_processing_days": F.col("seller_processing_days"),
        "mean_transit_days": F.col("carrier_transit_days"),
    }
    partial_aggs = (
        agg_func(F.when(condition, value)).alias(f"{population}_{metric}_{suffix}")
        for population, condition in populations.items()
        for metric, value in metrics.items()
        for suffix, agg_func in (("sum", F.sum), ("count", F.count))
    )
    fact_with_month = fact.withColumn(
        "purchase_month", month_start(F.col(PURCHASED_AT))
    )
    orders = aggregate_scopes(
        fact_with_month, scopes, *partial_aggs, within=["order_id"]
    )

    def compute_mean(population: str, metric: str) -> Column:
        prefix = f"{population}_{metric}"
        return F.try_divide(F.sum(f"{prefix}_sum"), F.sum(f"{prefix}_count"))

    def diff_from_baseline(population: str, metric: str) -> Column:
        return compute_mean(population, metric) - compute_mean("all_orders", metric)

    def build_record(population: str) -> dict[str, object]:
        item_count = F.col(f"{population}_on_time_rate_count")
        return {
            "population": population,
            "items": sum_or_zero(item_count),
            "orders": F.count_if(item_count > 0),
            **{metric: compute_mean(population, metric) for metric in metrics},
            "on_time_shift": diff_from_baseline(population, "on_time_rate"),
            "transit_shift": diff_from_baseline(population, "mean_transit_days"),
        }

    return orders.groupBy("scope", *scope_keys(scopes)).agg(
        explode_records(*map(build_record, populations))
    )


def delivery_survival(
    overview: DataFrame, cutoff_date: date, scopes: Scopes = BY_CUSTOMER_STATE
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of orders delivered by each elapsed day.

    Open orders are right-censored at ``cutoff_date``. Other undelivered orders and negative
    durations are excluded. Orders are aggregated to one row per duration before windowing.
    """
    delivery_days = F.col("actual_delivery_days")
    status = F.col("clean_order_status")
    days_open = F.when(
        status.isin(*OPEN_STATUSES), F.datediff(F.lit(cutoff_date), "date")
    )
    keys = scope_keys(scopes)
    orders = overview.select(
        "order_id", *keys, "date", status, delivery_days
    ).distinct()
    counts = aggregate_scopes(
        orders.withColumn("wait_days", F.coalesce(delivery_days, days_open)).filter(
            "wait_days >= 0"
        ),
        scopes,
        F.count(delivery_days).alias("arrived"),
        F.count_if(delivery_days.isNull()).alias("still_open"),
        within=["wait_days"],
    )
    window = Window.partitionBy("scope", *keys)
    at_risk = F.sum(F.col("arrived") + F.col("still_open")).over(
        window.orderBy(F.desc("wait_days"))
    )
    survival = F.product(1 - F.col("arrived") / F.col("at_risk")).over(
        window.orderBy("wait_days")
    )
    risk_table = counts.select(
        "scope", *keys, "wait_days", at_risk.alias("at_risk"), "arrived", "still_open"
    )
    return risk_table.withColumn("delivered_share", 1 - survival)


def route_capacity_strain(parcels: DataFrame) -> DataFrame:
    """Compute each route's peak load and the correlation between load and transit time.

    ``parcels`` is the ``ROUTE_PARCELS`` view. Load is the total volume in transit, and an item is
    in transit from shipment (inclusive) to delivery (exclusive). Its transit time is correlated
    with the existing load: items shipped earlier and still in transit. Load is a running sum over
    shipment and delivery events, which avoids a self-join.
    """
    item_count = F.col("items")
    existing_load = F.col("met")
    route = F.col("route")
    shipment_loads = materialize(_route_load_at_shipment(parcels))
    sum_days, sum_sq_days = (
        F.sum(name).cast("decimal(38,0)") for name in ("days", "squared_days")
    )
    route_stats = shipment_loads.groupBy(route).agg(
        F.min(F.struct((-F.col("load")).alias("depth"), "at")).alias("peak"),
        (F.sum(existing_load * item_count).cast("double") / F.sum(item_count)).alias(
            "mean_load_cm3"
        ),
        (F.sum("days") / F.sum(item_count)).alias("mean_days"),
        (F.sum(item_count) * sum_sq_days - sum_days * sum_days)
        .cast("double")
        .alias("days_spread"),
        (F.min(existing_load) < F.max(existing_load)).alias("load_varies"),
    )
    centered_load = existing_load.cast("double") - F.col("mean_load_cm3")
    covariance = F.sum(
        centered_load * (F.col("days") - item_count * F.col("mean_days"))
    )
    scale = F.sqrt(
        F.sum(item_count * centered_load * centered_load)
        * F.col("days_spread")
        / F.sum(item_count)
    )
    coefficient = F.when(F.col("load_varies"), F.try_divide(covariance, scale))
    by_route = skew_join(shipment_loads, route_stats, "route").groupBy(
        *route_stats.columns
    )
    return by_route.agg(
        F.sum(item_count).alias("items"), coefficient.alias("correlation")
    ).select(
        "route.*",
        "items",
        (-F.col("peak.depth")).alias("peak_load_cm3"),
        F.col("peak.at").alias("peak_at"),
        "mean_load_cm3",
        clamp_coefficient(F.col("correlation")).alias("correlation"),
    )


def _route_load_at_shipment(parcels: DataFrame) -> DataFrame:
    """Aggregate item counts, transit days and load by route and shipment time.

    ``load`` includes the items shipped at that time, and ``met`` excludes them.
    """
    transit_days = F.col("carrier_transit_days").cast("bigint")
    volume = F.zeroifnull(
        F.when(F.col(DELIVERED_AT) > F.col(SHIPPED_AT), F.col("product_volume_cm3"))
    )
    events = parcels.filter(transit_days.isNotNull()).select(
        F.struct("seller_state", "customer_state").alias("route"),
        explode_records(
            {"at": F.col(SHIPPED_AT), "change": volume, "days": transit_days},
            {
                "at": F.col(DELIVERED_AT),
                "change": -volume,
                "days": F.lit(None).cast("bigint"),
            },
        ),
    )
    event_totals = events.groupBy("route", "at").agg(
        F.count("days").alias("items"),
        F.sum("days").alias("days"),
        F.sum(F.col("days") * F.col("days")).alias("squared_days"),
        F.sum("change").alias("change"),
        F.sum(F.when(F.col("days").isNotNull(), F.col("change"))).alias("added"),
    )
    running_totals = with_running_aggregate(
        event_totals, ["route"], "at", F.sum, F.col("change"), "before"
    )
    load = (F.zeroifnull("before") + F.col("change")).cast(MONEY_TOTAL_TYPE)
    load_columns = {"load": load, "met": (load - F.col("added")).cast(MONEY_TOTAL_TYPE)}
    return (
        running_totals.filter("items > 0")
        .withColumns(load_columns)
        .drop("before", "change", "added")
    )
