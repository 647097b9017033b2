"""Facts and reviews aggregated to one row per order."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.measures import MONEY_TOTAL_TYPE
from waybill.functions.ordering import nulls_last_sort_key
from waybill.model.exports import ESTIMATED_DELIVERY_AT, PURCHASED_AT
from waybill.model.tables import CATEGORY_COLUMN, DURATION_COLUMNS
from waybill.operators.joins import skew_join
from waybill.plans.fact import item_facts


def order_summary(
    items: DataFrame,
    order_facts_df: DataFrame,
    reviews: DataFrame,
    of_items: Mapping[str, Column] | None = None,
    of_versions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per order in the fact table, for analysis that isn't weighted by basket size.

    Conflicting versions of an order resolve to the earliest purchase and the maximum durations.
    ``items`` and ``order_value`` reconcile with the fact table, where items repeat for each order
    version. ``of_items`` and ``of_versions`` add named aggregates over items and order versions.

    The fact table itself is never built. Item facts, order facts and reviews are each aggregated
    by order and then joined one-to-one, which needs no extra shuffle and is unaffected by skew.
    """
    of_items, of_versions = of_items or {}, of_versions or {}
    metric_columns = (*DURATION_COLUMNS, "is_late")
    item_stats_df = (
        item_facts(items, narrowed=True)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("units"),
            F.count_distinct("seller_id").alias("sellers"),
            F.sum("total_item_value").alias("value"),
            *(aggregate.alias(name) for name, aggregate in of_items.items()),
        )
    )
    order_stats_df = order_facts_df.groupBy("order_id").agg(
        F.count("*").alias("versions"),
        F.min("customer_unique_id").alias("customer_unique_id"),
        F.min(PURCHASED_AT).alias("purchased_at"),
        *(F.max(name).alias(name) for name in metric_columns),
        *(aggregate.alias(name) for name, aggregate in of_versions.items()),
    )
    review_stats_df = reviews.groupBy("order_id").agg(
        F.count("review_score").alias("reviews"),
        F.min("review_score").alias("min_score"),
        F.avg("review_score").alias("mean_score"),
    )
    return (
        item_stats_df.join(order_stats_df, "order_id")
        .join(review_stats_df, "order_id", "left")
        .select(
            "order_id",
            "customer_unique_id",
            "purchased_at",
            (F.col("units") * F.col("versions")).alias("items"),
            "sellers",
            (F.col("value") * F.col("versions"))
            .cast(MONEY_TOTAL_TYPE)
            .alias("order_value"),
            *metric_columns,
            F.coalesce("reviews", F.lit(0)).alias("reviews"),
            "min_score",
            "mean_score",
            *of_items,
            *of_versions,
        )
    )


def order_details(
    items: DataFrame,
    order_facts_df: DataFrame,
    reviews: DataFrame,
    products: DataFrame,
    staged_sellers: DataFrame,
) -> DataFrame:
    """Enrich ``order_summary`` with status, estimated delivery, destination, volume and lead seller.

    The lead seller and ``category`` come from the order's first item. The row count is preserved:
    missing product or seller attributes are null.
    """
    product_lookup_df = products.groupBy("product_id").agg(
        F.min(CATEGORY_COLUMN).alias("category"),
        F.max("product_volume_cm3").alias("volume"),
    )
    seller_lookup_df = staged_sellers.groupBy("seller_id").agg(
        *(
            F.min(name).alias(name)
            for name in ("seller_zip_code_prefix", "seller_state")
        )
    )
    summary_df = order_summary(
        skew_join(items, product_lookup_df, "product_id", "left"),
        order_facts_df,
        reviews,
        of_items={
            "lead": F.min(
                nulls_last_sort_key(
                    *map(F.col, ("order_item_id", "seller_id", "category"))
                )
            ),
            "largest_volume_cm3": F.max("volume"),
        },
        of_versions={
            name: F.min(name)
            for name in (
                "order_status",
                ESTIMATED_DELIVERY_AT,
                "customer_zip_code_prefix",
                "customer_state",
            )
        },
    )
    flattened_df = summary_df.select("*", "lead.seller_id", "lead.category").drop(
        "lead"
    )
    return skew_join(flattened_df, seller_lookup_df, "seller_id", "left")
