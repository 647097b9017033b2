"""The six dimensions, built from staging tables. Numbers are not yet cast to their declared types."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.logistics import package_volume
from waybill.functions.ordering import nulls_last_sort_key
from waybill.functions.times import date_key
from waybill.model.exports import PURCHASED_AT
from waybill.model.tables import (
    CATEGORY_COLUMN,
    DEFAULT_CALENDAR,
    DIM_PAYMENTS,
    DIM_SELLERS,
    Calendar,
)
from waybill.operators.daily import date_series
from waybill.plans.staging import UNKNOWN_CATEGORY

# Month and day names are padded to the length of the longest one.
NAME_WIDTH = 9


def dim_customers(customers: DataFrame) -> DataFrame:
    """Deduplicate by ``customer_unique_id``, keeping the address with the smallest ``customer_id``.

    Ties are broken by the smallest city, then state, with nulls last. City and state always come
    from the same row. Unlike a window function, ``min`` is partially aggregated before the shuffle.
    """
    sort_key = nulls_last_sort_key(
        F.col("customer_id"), F.col("customer_city"), F.col("customer_state")
    )
    deduplicated_df = customers.groupBy("customer_unique_id").agg(
        F.min(sort_key).alias("address")
    )
    return deduplicated_df.select(
        "customer_unique_id", "address.customer_city", "address.customer_state"
    )


def dim_products(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Return every product row with its English category, weight and package volume."""
    size_columns = (
        F.col(f"product_{side}_cm") for side in ("length", "height", "width")
    )
    return products.join(translations, "product_category_name", "left").select(
        "product_id",
        F.coalesce(CATEGORY_COLUMN, F.lit(UNKNOWN_CATEGORY)).alias(CATEGORY_COLUMN),
        "product_weight_g",
        package_volume(*size_columns).alias("product_volume_cm3"),
    )


def dim_sellers(sellers: DataFrame) -> DataFrame:
    """Return distinct seller addresses. Conflicting ones are kept for the primary key check to report."""
    return sellers.select(*DIM_SELLERS.columns).distinct()


def dim_geography(geolocation: DataFrame) -> DataFrame:
    """Return the mean coordinates and the maximum state and city for each zip code prefix."""
    return geolocation.groupBy(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")
    ).agg(
        F.avg("geolocation_lat").alias("latitude"),
        F.avg("geolocation_lng").alias("longitude"),
        F.max("geolocation_state").alias("state"),
        F.max("geolocation_city").alias("city"),
    )


def dim_payments(payments: DataFrame) -> DataFrame:
    """Select the payment dimension's columns, keeping every row."""
    return payments.select(*DIM_PAYMENTS.columns)


def calendar_from_orders(orders: DataFrame) -> Calendar:
    """Return a calendar of full years spanning all purchases, or the default if there are none."""
    first_year, last_year = orders.agg(
        F.year(F.min(PURCHASED_AT)), F.year(F.max(PURCHASED_AT))
    ).first()
    return (
        Calendar(date(first_year, 1, 1), date(last_year, 12, 31))
        if first_year
        else DEFAULT_CALENDAR
    )


def dim_date(
    spark: SparkSession,
    calendar: Calendar = DEFAULT_CALENDAR,
    *,
    pad_names: bool = True,
) -> DataFrame:
    """Build the date dimension with English month and day names."""
    day = F.col("date")

    def format_name(pattern: str) -> Column:
        text = F.date_format(day, pattern)
        return F.rpad(text, NAME_WIDTH, " ") if pad_names else text

    return date_series(spark, calendar).select(
        date_key(day).alias("date_key"),
        day,
        F.year(day).alias("year"),
        F.concat(F.lit("Q"), F.quarter(day).cast("string")).alias("quarter"),
        format_name("MMMM").alias("month_name"),
        F.month(day).alias("month_number"),
        format_name("EEEE").alias("day_of_week"),
        (F.weekday(day) >= 5).cast("int").alias("is_weekend"),
    )
