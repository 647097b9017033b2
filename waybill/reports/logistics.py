"""Delivery bottleneck reports. ``bottlenecks`` is the logistics view, optionally filtered.

Means are computed at item grain, so each order is weighted by its item count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions import measures
from waybill.functions.logistics import CARRIER_PHASE, PHASES, SELLER_PHASE, distance_km
from waybill.functions.times import month_start
from waybill.model.exports import (
    APPROVED_AT,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    SHIPPED_AT,
    PURCHASED_AT,
)
from waybill.model.tables import DEFAULT_CALENDAR, Calendar
from waybill.operators.daily import count_open_intervals
from waybill.operators.joins import skew_join
from waybill.operators.quantiles import quantiles_of_counts
from waybill.operators.reshape import (
    Scopes,
    aggregate_scopes,
    explode_records,
    scope_keys,
)
from waybill.reports.scopes import BY_CATEGORY, BY_SELLER_STATE, with_category

DISTANCE_BAND_KM = 250
SCORECARD_DAYS = 90

# Terminal statuses for orders that will never be fulfilled.
ABANDONED_STATUSES = ("canceled", "unavailable")


def _phase_means(bottlenecks: DataFrame, scopes: Scopes) -> DataFrame:
    """Return step, target, measured item count, mean and cumulative days per group and phase."""
    phase_stats = aggregate_scopes(
        with_category(bottlenecks),
        scopes,
        *(F.count(phase.column).alias(f"items_{phase.name}") for phase in PHASES),
        *(F.avg(phase.column).alias(phase.name) for phase in PHASES),
    )
    steps, cumulative = [], F.lit(None).cast("double")
    for step, phase in enumerate(PHASES, start=1):
        mean = F.col(phase.name)
        cumulative = F.coalesce(cumulative + mean, cumulative, mean)
        steps.append(
            {
                "step": step,
                "phase": phase.name,
                "target_days": phase.target_days,
                "measured_items": F.col(f"items_{phase.name}"),
                "mean_days": mean,
                "cumulative_days": cumulative,
            }
        )
    return phase_stats.select("scope", *scope_keys(scopes), explode_records(*steps))


def fulfillment_waterfall(
    bottlenecks: DataFrame, scopes: Scopes = BY_SELLER_STATE
) -> DataFrame:
    """Return mean seller processing and carrier transit days as a cumulative waterfall."""
    return _phase_means(bottlenecks, scopes).drop("target_days")


def phase_vs_target(bottlenecks: DataFrame, scopes: Scopes = BY_CATEGORY) -> DataFrame:
    """Return each phase's mean duration and whether it is strictly below the target."""
    means = _phase_means(bottlenecks, scopes).drop("step", "cumulative_days")
    return means.withColumn("met", F.col("mean_days") < F.col("target_days"))


def volume_vs_delivery(bottlenecks: DataFrame) -> DataFrame:
    """Return mean package volume, weight and delivery days per category, for a scatter plot."""
    return (
        with_category(bottlenecks)
        .groupBy("category")
        .agg(
            measures.items(),
            measures.exact_mean("product_volume_cm3").alias("mean_volume_cm3"),
            measures.exact_mean("product_weight_g").alias("mean_weight_g"),
            F.avg("actual_delivery_days").alias("mean_delivery_days"),
        )
    )


def duration_percentiles(
    bottlenecks: DataFrame, scopes: Scopes = BY_SELLER_STATE
) -> DataFrame:
    """Return the p50, p90 and p99 of processing, transit and delivery days.

    Durations are whole days, so a histogram is as compact as a quantile sketch and is exact.
    """
    durations = (*(phase.column for phase in PHASES), "actual_delivery_days")
    keys = scope_keys(scopes)
    long_form = explode_records(
        *({"duration": name, "days": F.col(name)} for name in durations)
    )
    unpivoted = bottlenecks.select(*keys, long_form).dropna(subset="days")
    histogram = unpivoted.groupBy(*unpivoted.columns).count()
    counts = aggregate_scopes(
        histogram, scopes, F.sum("count").alias("n"), within=["duration", "days"]
    )
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return quantiles_of_counts(
        counts, ["scope", *keys, "duration"], "days", "n", percentiles
    )


def route_risk(routes: DataFrame) -> DataFrame:
    """Return volume, late rate and transit time per seller state and customer state."""
    return routes.groupBy("seller_state", "customer_state").agg(
        measures.items(),
        measures.orders(),
        measures.late_rate(),
        measures.mean_transit_days(),
    )


def transit_by_distance(
    fact: DataFrame,
    staged_sellers: DataFrame,
    geography: DataFrame,
    band_km: int = DISTANCE_BAND_KM,
) -> DataFrame:
    """Return transit time, freight and late rate by seller-to-customer distance band.

    A seller's origin is its minimum zip prefix. Items missing coordinates fall in the null band.
    """

    def join_coordinates(df: DataFrame, zip_column: str, prefix: str) -> DataFrame:
        coordinates = geography.select("zip_code_prefix", "latitude", "longitude")
        lookup = coordinates.toDF(zip_column, f"{prefix}_lat", f"{prefix}_lng")
        return skew_join(df, lookup, zip_column, "left")

    origins = staged_sellers.groupBy("seller_id").agg(
        F.min("seller_zip_code_prefix").alias("depot")
    )
    geocoded = skew_join(
        join_coordinates(fact, "customer_zip_code_prefix", "to"),
        join_coordinates(origins, "depot", "from").drop("depot"),
        "seller_id",
        "left",
    )
    distance = distance_km(*map(F.col, ("from_lat", "from_lng", "to_lat", "to_lng")))
    return geocoded.groupBy(
        (F.floor(distance / band_km) * band_km).cast("int").alias("band_km")
    ).agg(
        measures.items(),
        measures.mean_transit_days(),
        measures.exact_mean("freight_value").alias("mean_freight"),
        measures.late_rate(),
    )


def late_order_blame(fact: DataFrame) -> DataFrame:
    """Aggregate late items by month and missed target: seller, carrier, both, neither or unknown."""
    seller_missed, carrier_missed = (
        F.col(p.column) >= p.target_days for p in (SELLER_PHASE, CARRIER_PHASE)
    )
    cause = (
        F.when(seller_missed.isNull() | carrier_missed.isNull(), "unknown")
        .when(seller_missed & carrier_missed, "both")
        .when(seller_missed, "seller")
        .when(carrier_missed, "carrier")
        .otherwise("neither")
    )
    missed_deadline = F.col(SHIPPED_AT) > F.col("shipping_limit_date")
    return (
        fact.filter("is_late = 1")
        .groupBy(
            month_start(F.col(PURCHASED_AT)).alias("purchase_month"),
            cause.alias("cause"),
        )
        .agg(
            measures.items(),
            measures.orders(),
            measures.revenue(),
            F.count_if(missed_deadline).alias("missed_deadline_items"),
            F.avg("delivery_variance_days").alias("mean_days_late"),
        )
    )


def seller_rolling_scorecard(
    fact: DataFrame, window_days: int = SCORECARD_DAYS
) -> DataFrame:
    """Return rolling volume, late rate and processing time per seller and purchase date.

    The window runs over daily totals, so even the largest seller's partition has one row per day.
    """
    daily_totals = (
        fact.groupBy(
            "seller_id", F.col(PURCHASED_AT).cast("date").alias("purchase_date")
        )
        .agg(
            measures.items(),
            F.sum("is_late").alias("late"),
            F.sum(SELLER_PHASE.column).alias("processing"),
            F.count(SELLER_PHASE.column).alias("measured"),
        )
        .filter("seller_id IS NOT NULL AND purchase_date IS NOT NULL")
    )
    seller_window = Window.partitionBy("seller_id").orderBy(
        F.unix_date("purchase_date")
    )
    rolling_window = seller_window.rangeBetween(1 - window_days, 0)

    def rolling_sum(column: str) -> Column:
        return F.sum(column).over(rolling_window)

    return daily_totals.select(
        "seller_id",
        "purchase_date",
        rolling_sum("items").alias("items"),
        (rolling_sum("late") / rolling_sum("items")).alias("late_rate"),
        F.try_divide(rolling_sum("processing"), rolling_sum("measured")).alias(
            "mean_processing_days"
        ),
    ).withColumn("target_met", F.col("mean_processing_days") < SELLER_PHASE.target_days)


def daily_order_backlog(
    orders: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return end-of-day counts of staged orders awaiting shipment, in transit and overdue."""
    approved_date, shipped_date, delivered_date, estimated_date = (
        F.col(milestone).cast("date")
        for milestone in (APPROVED_AT, SHIPPED_AT, DELIVERED_AT, ESTIMATED_DELIVERY_AT)
    )
    status = F.col("order_status")
    intervals = {
        "with_seller": (approved_date, F.least(shipped_date, delivered_date)),
        "with_carrier": (shipped_date, delivered_date),
        "overdue": (F.date_add(estimated_date, 1), delivered_date),
    }
    fulfillable_orders = orders.filter(
        status.isNull() | ~status.isin(*ABANDONED_STATUSES)
    )
    return count_open_intervals(fulfillable_orders, intervals, calendar)
