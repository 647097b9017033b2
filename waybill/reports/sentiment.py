"""Reports on how delivery performance affects review scores.

``rated`` is the sentiment view with review statistics: ``Star.rated_items()``, or
``with_review_stats`` applied to the view or a subset of it. A review is counted once per item in
its order.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions import measures
from waybill.functions.logistics import PHASES
from waybill.operators.additive_effects import fit_additive_effects
from waybill.operators.clustering import segment
from waybill.operators.correlation import correlations
from waybill.operators.least_squares import fit_least_squares
from waybill.operators.ranking import with_row_number
from waybill.operators.reshape import (
    Scopes,
    aggregate_scopes,
    explode_records,
    scope_keys,
)
from waybill.reports.scopes import BY_CATEGORY, with_category
from waybill.sources.scratch import create_local_dataframe

# Sellers with fewer orders are listed, but not ranked or segmented.
MIN_SELLER_ORDERS = 5
SELLER_SEGMENTS = 4

# Confidence intervals are unreliable if either group (late or other) has fewer orders than this.
MIN_ORDERS_PER_SIDE = 30

_EXACT_DECIMAL = "decimal(38,0)"


def negative_review_rate(rated: DataFrame, scopes: Scopes = BY_CATEGORY) -> DataFrame:
    """Compute the share of one- and two-star scores. Empty input still yields a grand total row."""
    sums = [measures.sum_or_zero(name).alias(name) for name in ("scores", "negatives")]
    total_scopes = [(name,) for name, keys in scopes.items() if not keys]
    empty_totals = create_local_dataframe(
        rated.sparkSession, total_scopes, "scope string"
    )
    return (
        aggregate_scopes(with_category(rated), scopes, *sums)
        .unionByName(empty_totals, allowMissingColumns=True)
        .groupBy("scope", *scope_keys(scopes))
        .agg(
            measures.sum_or_zero("scores").alias("scored_rows"),
            measures.sum_or_zero("negatives").alias("negative_rows"),
            measures.negative_review_rate(),
        )
    )


def late_star_penalty(rated: DataFrame, scopes: Scopes = BY_CATEGORY) -> DataFrame:
    """Compute the star penalty: the mean score of late rows minus that of all other rows."""
    return aggregate_scopes(
        with_category(rated.filter("scores > 0")),
        scopes,
        measures.sum_by_lateness("scores", 1).alias("late_rows"),
        measures.sum_by_lateness("scores", 0).alias("other_rows"),
        measures.mean_score_by_lateness(1).alias("late_mean_score"),
        measures.mean_score_by_lateness(0).alias("other_mean_score"),
        measures.star_penalty(),
    )


def late_penalty_interval(rated: DataFrame, scopes: Scopes = BY_CATEGORY) -> DataFrame:
    """Compute the star penalty with its standard error and 95% confidence interval.

    The items of an order share its reviews, so each order is one observation. The penalty is a
    difference of two ratios of sums, and the delta method gives its variance from the order-level
    second moments. The interval is null unless the late and other groups each have at least
    ``MIN_ORDERS_PER_SIDE`` orders.
    """
    sums = {
        f"{group}_{name}": measures.sum_by_lateness(name, is_late)
        for group, is_late in (("late", 1), ("other", 0))
        for name in ("scores", "stars")
    }
    orders = aggregate_scopes(
        with_category(rated.filter("scores > 0")),
        scopes,
        *(column.alias(name) for name, column in sums.items()),
        within=["order_id"],
    )
    means, gradient = {}, {}
    for group, sign in (("late", 1), ("other", -1)):
        score_count = F.sum(f"{group}_scores")
        means[group] = F.try_divide(F.sum(f"{group}_stars"), score_count)
        gradient[f"{group}_stars"] = F.try_divide(F.lit(sign), score_count)
        gradient[f"{group}_scores"] = F.try_divide(-sign * means[group], score_count)
    variance = sum(
        (1 if a == b else 2)
        * gradient[a]
        * gradient[b]
        * F.sum(F.col(a).cast(_EXACT_DECIMAL) * F.col(b))
        for a, b in combinations_with_replacement(sums, 2)
    )
    order_counts = (F.count_if(F.col(f"{group}_scores") > 0) for group in means)
    std_error = F.when(
        F.least(*order_counts) >= MIN_ORDERS_PER_SIDE,
        F.sqrt(F.greatest(variance, F.lit(0.0))),
    )
    margin = measures.Z_95 * F.col("std_error")
    return (
        orders.groupBy("scope", *scope_keys(scopes))
        .agg(
            F.count("*").alias("orders"),
            (means["late"] - means["other"]).alias("star_penalty"),
            std_error.alias("std_error"),
        )
        .withColumns(
            {
                "ci_low": F.col("star_penalty") - margin,
                "ci_high": F.col("star_penalty") + margin,
            }
        )
    )


def score_by_variance(rated: DataFrame) -> DataFrame:
    """Compute the mean score by number of days early or late."""
    return rated.groupBy("delivery_variance_days").agg(
        measures.sum_or_zero("scores").alias("scored_rows"), measures.mean_score()
    )


def delivery_correlation(items: DataFrame, scopes: Scopes = BY_CATEGORY) -> DataFrame:
    """Compute the Pearson correlation of delivery days with package volume and with review score.

    ``items`` is the ``LOGISTICS_AND_SENTIMENT`` view, so both are computed in a single pass.
    """
    volume = (F.col("product_volume_cm3") * 100).cast("decimal(10,0)")
    pairs = {
        "volume_delivery": (volume.isNotNull(), volume, volume * volume),
        "delivery_score": map(F.col, ("scores", "stars", "squared_stars")),
    }
    pair_records = (
        {
            "pair": pair,
            "n": n.cast("bigint"),
            "y": y.cast(_EXACT_DECIMAL),
            "yy": yy.cast(_EXACT_DECIMAL),
        }
        for pair, (n, y, yy) in pairs.items()
    )
    correlations_df = correlations(
        with_category(items).select("*", explode_records(*pair_records)),
        {name: ("pair", *keys) for name, keys in scopes.items()},
        *map(F.col, ("actual_delivery_days", "n", "y", "yy")),
    )
    return correlations_df.select("pair", *correlations_df.drop("pair").columns)


def _rating_measures() -> list[Column]:
    late_rate = (measures.sum_by_lateness("answers", 1) / F.sum("answers")).alias(
        "late_rate"
    )
    return [late_rate, measures.mean_score(), measures.negative_review_rate()]


def seller_ratings(rated: DataFrame) -> DataFrame:
    """Compute each seller's order count, late rate, mean score and negative review rate."""
    return rated.groupBy("seller_id", "seller_state").agg(
        measures.orders(), *_rating_measures()
    )


def _is_established(min_orders: int) -> Column:
    return (F.col("orders") >= min_orders) & F.col("mean_score").isNotNull()


def _with_risk_rank(df: DataFrame, is_eligible: Column) -> DataFrame:
    tiebreakers = [F.desc("orders"), "seller_id", F.asc_nulls_last("seller_state")]
    ranked_df = with_row_number(
        df, [~is_eligible, "mean_score", *tiebreakers], "risk_rank"
    )
    return ranked_df.withColumn("risk_rank", F.when(is_eligible, F.col("risk_rank")))


def seller_risk_matrix(
    rated: DataFrame, min_orders: int = MIN_SELLER_ORDERS
) -> DataFrame:
    """Return ``seller_ratings`` with ``risk_rank`` for established sellers, lowest score first."""
    return _with_risk_rank(seller_ratings(rated), _is_established(min_orders))


def sentiment_page(rated: DataFrame, min_orders: int = MIN_SELLER_ORDERS) -> DataFrame:
    """Compute all sentiment page metrics in one pass: overall, by delivery variance and by seller.

    Empty input still yields a grand total row. Ranks are relative to the sellers in ``rated``.
    """
    scopes = {
        "all": (),
        "variance": ("delivery_variance_days",),
        "seller": ("seller_id", "seller_state"),
    }
    placeholder_df = create_local_dataframe(
        rated.sparkSession, [(None,)], "order_id string"
    )
    metrics_df = aggregate_scopes(
        rated.unionByName(placeholder_df, allowMissingColumns=True),
        scopes,
        measures.orders(),
        measures.sum_or_zero("scores").alias("scored_rows"),
        *_rating_measures(),
        measures.star_penalty(),
    )
    is_eligible = (F.col("scope") == "seller") & _is_established(min_orders)
    return _with_risk_rank(
        metrics_df.filter("orders > 0 OR scope = 'all'"), is_eligible
    )


def seller_segments(
    rated: DataFrame,
    num_segments: int = SELLER_SEGMENTS,
    min_orders: int = MIN_SELLER_ORDERS,
) -> DataFrame:
    """Cluster established sellers by late rate, score and order count; segment 1 scores lowest."""
    sellers = (
        seller_ratings(rated)
        .filter(_is_established(min_orders))
        .drop("negative_review_rate")
    )
    features = [F.col("late_rate"), F.col("mean_score"), F.ln("orders")]
    return segment(sellers, features, num_segments, order_by="mean_score")


def seller_adjusted_scores(rated: DataFrame) -> DataFrame:
    """Estimate seller, category and lateness effects on scores, each controlling for the others."""
    df = with_category(rated).withColumnsRenamed(
        {"seller_id": "seller", "is_late": "late"}
    )
    factors = ["seller", "category", "late"]
    effects = fit_additive_effects(
        df, factors, weight=F.col("scores"), outcome=F.col("stars")
    )
    return effects.withColumnRenamed("weight", "scored_rows")


def review_score_drivers(order_summary: DataFrame) -> DataFrame:
    """Regress order-level review scores on processing days, transit days and lateness."""
    predictors = [*(phase.column for phase in PHASES), "is_late"]
    fit = fit_least_squares(order_summary, "mean_score", predictors)
    return fit.withColumnRenamed("observations", "orders")
