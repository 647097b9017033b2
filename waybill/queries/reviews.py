"""Queries for review scores and their drivers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from waybill.model.exports import ORDER_REVIEWS
from waybill.model.views import LOGISTICS_AND_SENTIMENT, CUSTOMER_SENTIMENT
from waybill.operators.joins import skew_join
from waybill.plans.star import Star
from waybill.queries.star_schema import order_summary
from waybill.reports import sentiment

BULKY_AND_SLOW = "product_volume_cm3 >= 20000 AND carrier_transit_days >= 7"


def _rated_items(spark: SparkSession, folder: str) -> DataFrame:
    return Star.from_exports(spark, folder).rated_items()


def negative_review_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of one- and two-star reviews, overall and per category."""
    return sentiment.negative_review_rate(_rated_items(spark, folder))


def late_star_penalty(spark: SparkSession, folder: str) -> DataFrame:
    """Return the review score penalty for late delivery, overall and per category."""
    return sentiment.late_star_penalty(_rated_items(spark, folder))


def late_penalty_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Return the late-delivery penalty with its standard error and 95% confidence interval."""
    return sentiment.late_penalty_interval(_rated_items(spark, folder))


def score_by_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean review score by number of days early or late."""
    return sentiment.score_by_variance(_rated_items(spark, folder))


def seller_risk_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return lateness and review scores per seller, ranking those who lower satisfaction."""
    return sentiment.seller_risk_matrix(_rated_items(spark, folder))


def seller_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Group established sellers into four segments by lateness, review score and size."""
    return sentiment.seller_segments(_rated_items(spark, folder))


def seller_adjusted_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each seller's effect on review scores, controlling for category and lateness."""
    return sentiment.seller_adjusted_scores(_rated_items(spark, folder))


def review_score_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the review score effect of a processing day, a transit day and a late delivery."""
    return sentiment.review_score_drivers(order_summary(spark, folder))


def delivery_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate package volume with delivery days, and delivery days with review score."""
    return sentiment.delivery_correlation(
        Star.from_exports(spark, folder).view(LOGISTICS_AND_SENTIMENT)
    )


def cross_view_filter(
    spark: SparkSession, folder: str, selection: Column | str = BULKY_AND_SLOW
) -> DataFrame:
    """Return sentiment view rows for orders matching ``selection`` in the logistics view."""
    star = Star.from_exports(spark, folder)
    scores = star.staged(ORDER_REVIEWS).select("order_id", "review_score")
    items_with_scores = skew_join(star.rated_items(selection), scores, "order_id")
    return items_with_scores.select(*CUSTOMER_SENTIMENT.columns)


def sentiment_under_selection(
    spark: SparkSession, folder: str, selection: Column | str = BULKY_AND_SLOW
) -> DataFrame:
    """Build the sentiment page for orders matching ``selection`` in the logistics view."""
    return sentiment.sentiment_page(
        Star.from_exports(spark, folder).rated_items(selection)
    )
