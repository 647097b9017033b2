"""Streaming metrics over staged records.

The results don't depend on duplicates, arrival order or micro-batch boundaries, so each
transformation gives the same output in streaming and batch mode.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions import logistics, measures
from waybill.model.exports import UPDATE_SEQUENCE_COLUMNS, PURCHASED_AT
from waybill.model.views import REVIEW_STATS_COLUMNS
from waybill.operators.joins import skew_join
from waybill.plans.fact import with_delivery_metrics
from waybill.plans.views import aggregate_reviews_by_order

# A review raises an alert only if it is answered within this many days of the purchase.
ALERT_DAYS = 90
ALERT_SALT_BUCKETS = 8


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Drop duplicate rows, emitting each distinct row on first arrival.

    On a stream, ``dropDuplicates`` sends every copy of a row to the same task. To limit skew, each
    Arrow batch is deduplicated locally before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema.toNullable()).dropDuplicates()


def daily_order_volume(orders: DataFrame) -> DataFrame:
    """Compute the distinct order count and latest purchase time for each purchase date.

    Streaming doesn't support distinct counts, so orders are deduplicated per date before counting.
    Timestamps bypass deduplication because a later version of an order may have a later timestamp.
    """
    purchases = orders.select(
        "order_id",
        F.col(PURCHASED_AT).cast("date").alias("purchase_date"),
        PURCHASED_AT,
    ).dropna(subset=PURCHASED_AT)
    return (
        deduplicate_stream(purchases.drop(PURCHASED_AT))
        .unionByName(purchases.drop("order_id"), allowMissingColumns=True)
        .groupBy("purchase_date")
        .agg(
            F.count("order_id").alias("orders"),
            F.max(PURCHASED_AT).alias("last_purchase"),
        )
    )


def order_state(changes: DataFrame) -> DataFrame:
    """Return each order's latest status and lateness, change count, and whether it was ever late."""
    state_cols = ("clean_order_status", "delivery_variance_days", "is_late")
    return (
        deduplicate_stream(
            with_delivery_metrics(changes).select(
                "order_id", *UPDATE_SEQUENCE_COLUMNS, *state_cols
            )
        )
        .groupBy("order_id")
        .agg(
            F.max(F.struct(*UPDATE_SEQUENCE_COLUMNS, *state_cols)).alias("latest"),
            F.count("*").alias("changes"),
            F.max("is_late").alias("ever_late"),
        )
        .select(
            "order_id",
            *(f"latest.{name}" for name in ("update_id", "updated_at", *state_cols)),
            "changes",
            "ever_late",
        )
    )


def get_distinct_order_sellers(fact: DataFrame) -> DataFrame:
    """Return the distinct, non-null (order, seller) pairs."""
    return fact.select("order_id", "seller_id").dropna().distinct()


def deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews on review ID, order ID and score, dropping rows where any is null."""
    return deduplicate_stream(
        reviews.select("review_id", "order_id", "review_score").dropna()
    )


def aggregate_seller_reviews(reviews: DataFrame, order_sellers: DataFrame) -> DataFrame:
    """Aggregate a batch of reviews by seller. A review counts once for each seller on its order.

    Reviews are pre-aggregated by order so that a hot key can't skew the join.
    """
    review_stats = skew_join(
        order_sellers, aggregate_reviews_by_order(reviews), "order_id"
    )
    return review_stats.groupBy("seller_id").agg(
        *(F.sum(name).alias(name) for name in REVIEW_STATS_COLUMNS)
    )


def seller_sentiment(tallies: DataFrame) -> DataFrame:
    """Roll up ``aggregate_seller_reviews`` output into seller metrics, retaining the raw totals."""
    return tallies.groupBy("seller_id").agg(
        measures.sum_or_zero("scores").alias("reviews"),
        measures.sum_or_zero("negatives").alias("negative_reviews"),
        measures.negative_review_rate(),
        measures.mean_score(),
        *(F.sum(name).alias(name) for name in REVIEW_STATS_COLUMNS),
    )


def late_review_alerts(
    orders: DataFrame, reviews: DataFrame, salt_buckets: int = ALERT_SALT_BUCKETS
) -> DataFrame:
    """Emit an alert for each late delivery and negative review pair, regardless of arrival order.

    Both sides are filtered and deduplicated before the join, so its state holds only late orders
    and negative reviews. Reviews are salted across ``salt_buckets`` buckets, and each order is
    replicated to every bucket. The bucket count must not change once a checkpoint exists.
    """
    answered_at = F.col("review_answer_timestamp")
    purchased_at = F.col(PURCHASED_AT)
    days_late = logistics.delivery_variance_days().alias("days_late")
    late_orders = orders.select("order_id", purchased_at, days_late).filter(
        "days_late > 0"
    )
    negative_reviews = reviews.select(
        "order_id", "review_id", "review_score", answered_at
    ).filter(F.col("review_score").isin(*measures.NEGATIVE_SCORES))
    review_salt = F.pmod(F.hash("review_id", answered_at), salt_buckets)
    exploded_salts = F.explode(F.lit(list(range(salt_buckets))))
    return (
        deduplicate_stream(negative_reviews)
        .withColumn("salt", review_salt)
        .join(
            deduplicate_stream(late_orders).withColumn("salt", exploded_salts),
            ["order_id", "salt"],
        )
        .filter(
            answered_at.between(
                purchased_at, purchased_at + F.make_dt_interval(F.lit(ALERT_DAYS))
            )
        )
        .drop("salt", PURCHASED_AT)
        .dropDuplicates()
    )
