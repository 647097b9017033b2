"""Business measures as aggregate expressions.

Each works with any filter and grouping, so it supports any dashboard selection::

    overview.where("year = 2018").groupBy("customer_state").agg(revenue(), on_time_rate())

Review measures read pre-aggregated counts and sums instead of individual scores. One row can then
represent all reviews of an order, which avoids a fan-out join between items and reviews.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(20,2)"

# The star ratings that count as negative.
NEGATIVE_SCORES = (1, 2)

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def fraction_where(condition: Column) -> Column:
    """Return the fraction of rows that match the condition, or null for empty input."""
    return F.try_divide(F.count_if(condition), F.count("*"))


def items() -> Column:
    """Count item rows."""
    return F.count("*").alias("items")


def orders() -> Column:
    """Count distinct orders."""
    return F.count_distinct("order_id").alias("orders")


def revenue() -> Column:
    """Sum price plus freight over all items, regardless of status."""
    return sum_money("total_item_value").alias("revenue")


def on_time_rate() -> Column:
    """Return the fraction of items that are not late. Filter first to exclude undelivered items."""
    return fraction_where(F.col("is_late") == 0).alias("on_time_rate")


def late_rate() -> Column:
    """Return the fraction of items that are late."""
    return fraction_where(F.col("is_late") == 1).alias("late_rate")


def mean_processing_days() -> Column:
    """Return the mean days from approval to shipment across items."""
    return F.avg("seller_processing_days").alias("mean_processing_days")


def mean_transit_days() -> Column:
    """Return the mean days from shipment to delivery across items."""
    return F.avg("carrier_transit_days").alias("mean_transit_days")


def exact_mean(amount_col: str) -> Column:
    """Return the mean of a decimal column as a double. ``F.avg`` would round it to six places."""
    return F.try_divide(F.sum(amount_col).cast("double"), F.count(amount_col))


def review_count_columns(score: Column) -> dict[str, Column]:
    """Return additive statistics for a single review, which can be summed across reviews."""
    stars = F.coalesce(score, F.lit(0)).cast("bigint")
    return {
        "answers": F.lit(1),
        "scores": score.isNotNull().cast("int"),
        "stars": stars,
        "squared_stars": stars * stars,
        "negatives": F.when(score.isin(*NEGATIVE_SCORES), 1).otherwise(0),
    }


def sum_or_zero(count_col: Column | str) -> Column:
    """Sum a count column, returning 0 for empty input."""
    return F.coalesce(F.sum(count_col), F.lit(0))


def sum_by_lateness(stat_col: str, is_late: int) -> Column:
    """Sum a review statistic over late (1) or non-late (0) rows."""
    return sum_or_zero(F.when(F.col("is_late") == is_late, F.col(stat_col)))


def mean_score() -> Column:
    """Return the mean review score, or null if there are no scores."""
    return F.try_divide(F.sum("stars"), F.sum("scores")).alias("mean_score")


def mean_score_by_lateness(is_late: int) -> Column:
    """Return the mean review score of late (1) or non-late (0) rows."""
    return F.try_divide(
        sum_by_lateness("stars", is_late), sum_by_lateness("scores", is_late)
    )


def negative_review_rate() -> Column:
    """Return the fraction of scores that count as negative, or 0 if there are no scores."""
    rate = F.try_divide(F.sum("negatives"), F.sum("scores"))
    return F.coalesce(rate, F.lit(0.0)).alias("negative_review_rate")


def star_penalty() -> Column:
    """Return the late minus non-late mean score; negative when late rows score lower."""
    return (mean_score_by_lateness(1) - mean_score_by_lateness(0)).alias("star_penalty")
