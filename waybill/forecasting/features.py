"""Order-level feature engineering for the forecasting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.logistics import distance_km
from waybill.functions.measures import NEGATIVE_SCORES
from waybill.functions.times import whole_days_between
from waybill.model.exports import ESTIMATED_DELIVERY_AT, GEOLOCATION
from waybill.operators.joins import skew_join
from waybill.plans.star import Star

# Approximate pickup and drop-off overhead, expressed as an equivalent travel distance.
HANDLING_KM = 400

# Features available at purchase time.
PURCHASE_FEATURES = (
    "log_promise",
    "log_distance",
    "log_volume",
    "log_value",
    "several_sellers",
    "same_state",
)

# Features available only once the delivery outcome is known.
DELIVERY_FEATURES = (
    "is_late",
    "log_days_late",
    "log_processing",
    "log_transit",
    "never_arrived",
    "not_delivered",
)


def build_star_features(star: Star) -> DataFrame:
    """Apply ``add_order_features`` to every order in the star schema."""
    return add_order_features(star.order_details(), star.staged(GEOLOCATION))


def add_order_features(
    order_details_df: DataFrame, geolocation_df: DataFrame
) -> DataFrame:
    """Add the feature, ``route`` and label columns to ``order_details_df``.

    A feature is null if it can't be derived from the order. Durations and sizes have multiplicative
    effects, so they are log-transformed.
    """
    # Medians are robust to outlier coordinates, unlike the means in the geography dimension.
    zip_centers_df = geolocation_df.groupBy("geolocation_zip_code_prefix").agg(
        *(
            F.percentile_approx(coord_col, 0.5, 100)
            for coord_col in ("geolocation_lat", "geolocation_lng")
        )
    )
    orders_df, coord_cols = order_details_df, []
    for party in ("seller", "customer"):
        join_key = f"{party}_zip_code_prefix"
        party_coord_cols = [f"{party}_lat", f"{party}_lng"]
        orders_df = skew_join(
            orders_df,
            zip_centers_df.toDF(join_key, *party_coord_cols),
            join_key,
            "left",
        )
        coord_cols += party_coord_cols
    distance = distance_km(*map(F.col, coord_cols))
    has_arrived = F.col("delivery_variance_days").isNotNull()
    return orders_df.withColumns(
        {
            "route": F.concat("seller_state", F.lit(" to "), "customer_state"),
            "is_negative": F.col("min_score").isin(*NEGATIVE_SCORES).cast("int"),
            "arrived_late": F.when(has_arrived, F.col("is_late")),
            "log_promise": F.ln(
                whole_days_between(F.col("purchased_at"), F.col(ESTIMATED_DELIVERY_AT))
            ),
            "log_distance": F.ln(distance + HANDLING_KM),
            "log_volume": F.ln("largest_volume_cm3"),
            "log_value": F.ln(F.col("order_value") / F.col("items")),
            "several_sellers": (F.col("sellers") > 1).cast("int"),
            "same_state": (F.col("seller_state") == F.col("customer_state")).cast(
                "int"
            ),
            "log_delivery": _log_days("actual_delivery_days"),
            "log_days_late": F.zeroifnull(_log_days("delivery_variance_days")),
            "log_processing": _log_days("seller_processing_days"),
            "log_transit": _log_days("carrier_transit_days"),
            "never_arrived": (~has_arrived).cast("int"),
            "not_delivered": (F.lower("order_status") != "delivered").cast("int"),
        }
    ).drop(*coord_cols)


def _log_days(days_col: str) -> Column:
    return F.when(F.col(days_col) < 0, 0.0).otherwise(F.log1p(days_col))
