"""Column expressions for delivery durations, lateness and status anomalies of staged orders."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.functions.times import whole_days_between
from waybill.model.exports import (
    APPROVED_AT,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    SHIPPED_AT,
    PURCHASED_AT,
)

# Labels that replace an order status when it conflicts with the delivery timestamp.
DELIVERED_WITHOUT_ARRIVAL = "Status Mismatch (Anomalous Delivery)"
CANCELED_WITH_ARRIVAL = "Canceled but Delivered (Anomalous Flow)"

EARTH_RADIUS_KM = 6371.0


@dataclass(frozen=True)
class Phase:
    """A fulfillment phase, which meets its SLA if it takes fewer than ``target_days``."""

    name: str
    column: str
    target_days: int


# Marketplace SLA targets.
SELLER_PHASE = Phase("seller_processing", "seller_processing_days", 3)
CARRIER_PHASE = Phase("carrier_transit", "carrier_transit_days", 7)
PHASES = (SELLER_PHASE, CARRIER_PHASE)


def status_anomaly() -> Column:
    """Return an anomaly label if the status conflicts with the delivery timestamp, else null."""
    status = F.col("order_status")
    delivered_at = F.col(DELIVERED_AT)
    return F.when(
        (status == "delivered") & delivered_at.isNull(), DELIVERED_WITHOUT_ARRIVAL
    ).when((status == "canceled") & delivered_at.isNotNull(), CANCELED_WITH_ARRIVAL)


def clean_order_status() -> Column:
    """Return the anomaly label if there is one, otherwise the order status."""
    return status_anomaly().otherwise(F.col("order_status"))


def _days_between_if_ordered(start_col: str, end_col: str) -> Column:
    return F.when(
        F.col(end_col) >= F.col(start_col),
        whole_days_between(F.col(start_col), F.col(end_col)),
    )


def seller_processing_days() -> Column:
    """Return days from approval to shipment, or null if either is missing or out of order."""
    return _days_between_if_ordered(APPROVED_AT, SHIPPED_AT)


def carrier_transit_days() -> Column:
    """Return days from shipment to delivery, or null if either is missing or out of order."""
    return _days_between_if_ordered(SHIPPED_AT, DELIVERED_AT)


def actual_delivery_days() -> Column:
    """Return signed days from purchase to delivery, for delivered orders only."""
    return F.when(
        F.col("order_status") == "delivered",
        whole_days_between(F.col(PURCHASED_AT), F.col(DELIVERED_AT)),
    )


def delivery_variance_days() -> Column:
    """Return signed days from estimated to actual delivery; negative means early."""
    return whole_days_between(F.col(ESTIMATED_DELIVERY_AT), F.col(DELIVERED_AT))


def is_late(variance_days: Column) -> Column:
    """Return 1 if delivered 24 hours or more after the estimate, else 0 (including undelivered)."""
    return F.when(variance_days > 0, 1).otherwise(0)


def package_volume(length: Column, height: Column, width: Column) -> Column:
    """Return the volume; 0 if any dimension is 0, even if the product of the others overflows."""
    return F.nanvl(length * height * width, F.lit(0.0))


def distance_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Return the great-circle distance between two points given in degrees; null if either is missing."""

    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    cos_lat_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    hav_angle = haversine(lat_b - lat_a) + cos_lat_product * haversine(lng_b - lng_a)
    clamped = F.when(hav_angle > 1, 1.0).when(hav_angle < 0, 0.0).otherwise(hav_angle)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamped))
