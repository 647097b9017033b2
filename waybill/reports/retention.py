"""Customer retention reports: repeat purchase rates and lost revenue after late deliveries."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.measures import Z_95
from waybill.functions.times import month_start
from waybill.model.exports import ESTIMATED_DELIVERY_AT
from waybill.operators.additive_effects import SHRINKAGE_ROWS, compute_residuals
from waybill.operators.joins import skew_join
from waybill.sources.scratch import materialize

REPEAT_PURCHASE_DAYS = 180

_CUSTOMER_KEY = "customer_unique_id"


def repeat_purchase_after_late(
    order_summary: DataFrame, days: int = REPEAT_PURCHASE_DAYS
) -> DataFrame:
    """Count customers and those who reorder within ``days``, by first-order month and lateness.

    First orders are found with an aggregation and joined back, so a customer's orders never have
    to be shuffled to a single task.
    """
    valid_orders = order_summary.select(
        _CUSTOMER_KEY, "purchased_at", "order_id", "is_late"
    ).dropna()
    orders = materialize(valid_orders)
    first_orders = orders.groupBy(_CUSTOMER_KEY).agg(
        F.min(F.struct("purchased_at", "order_id", "is_late")).alias("first")
    )
    purchased_at = F.col("purchased_at")
    first_at = F.col("first.purchased_at")
    is_repeat = (purchased_at > first_at) & (
        purchased_at <= first_at + F.make_dt_interval(F.lit(days))
    )
    cohort_keys = month_start(first_at).alias("cohort_month"), F.col(
        "first.is_late"
    ).alias("first_is_late")
    return (
        skew_join(orders, first_orders, _CUSTOMER_KEY)
        .groupBy(_CUSTOMER_KEY, *cohort_keys)
        .agg(F.bool_or(is_repeat).alias("returned"))
        .groupBy("cohort_month", "first_is_late")
        .agg(F.count("*").alias("people"), F.count_if("returned").alias("returned"))
        .withColumn("return_rate", F.col("returned") / F.col("people"))
    )


def lateness_revenue_loss(
    order_details: DataFrame, days: int = REPEAT_PURCHASE_DAYS
) -> DataFrame:
    """Estimate the repeat revenue lost to late deliveries, per primary seller and route.

    A delivered order has a repeat purchase if its customer orders again within ``days`` after the
    estimated delivery date, which is unaffected by lateness. ``return_rate_drop`` is how much lower
    the repeat purchase rate is for late orders than for on-time orders *from the same seller*,
    controlling for category, destination, month, order value and prior purchases. It is a single
    estimate for all sellers and routes, fitted on orders with a complete follow-up period.
    ``next_purchase_value`` is the mean spend of that seller and route's repeat customers on their
    next purchase date, shrunk toward the global mean. ``lost_revenue`` is the late order count
    times both values, with a 95% confidence interval based on the drop. A negative loss means that
    customers reordered more often after late deliveries. The estimates are null if there are no
    comparable late and on-time orders.
    """
    orders = materialize(
        order_details.select(
            _CUSTOMER_KEY,
            F.col("purchased_at").cast("date").alias("bought"),
            F.col(ESTIMATED_DELIVERY_AT).cast("date").alias("promised"),
            F.when(F.col("delivery_variance_days").isNotNull(), F.col("is_late")).alias(
                "late"
            ),
            *("order_value", "category", "seller_id", "seller_state", "customer_state"),
        )
    )
    observed_orders = _with_purchase_history(orders, days)
    rate_drop, std_error, global_mean = (
        F.lit(x).cast("double") for x in _estimate_repeat_rate_drop(observed_orders)
    )
    smoothed_spend = F.zeroifnull(F.sum("next_value")) + SHRINKAGE_ROWS * global_mean
    revenue_at_risk = F.col("late_orders") * F.col("next_purchase_value")
    return (
        orders.dropna(subset="late")
        .unionByName(observed_orders.drop("late"), allowMissingColumns=True)
        .groupBy("seller_id", "seller_state", "customer_state")
        .agg(
            F.count("late").alias("arrived_orders"),
            F.sum("late").alias("late_orders"),
            rate_drop.alias("return_rate_drop"),
            (smoothed_spend / (F.count("next_value") + SHRINKAGE_ROWS)).alias(
                "next_purchase_value"
            ),
        )
        .withColumns(
            {
                "lost_revenue": revenue_at_risk * rate_drop,
                "lost_revenue_low": revenue_at_risk * (rate_drop - Z_95 * std_error),
                "lost_revenue_high": revenue_at_risk * (rate_drop + Z_95 * std_error),
            }
        )
    )


def _with_purchase_history(orders: DataFrame, days: int) -> DataFrame:
    """Return the orders with a complete follow-up period, adding ``earlier`` and ``next_value``.

    ``earlier`` counts the customer's prior purchase dates, and ``next_value`` is their spend on the
    first purchase date in the follow-up period. Windows run over each customer's dates rather than
    their individual orders.
    """
    valid_orders = orders.dropna(subset=[_CUSTOMER_KEY, "bought"])
    join_keys = [_CUSTOMER_KEY, "bought", "promised"]
    # Each customer's timeline combines daily spend totals with follow-up period start dates.
    daily_spend = valid_orders.groupBy(_CUSTOMER_KEY, "bought").agg(
        F.sum("order_value").alias("value")
    )
    period_starts = (
        valid_orders.select(*join_keys).distinct().withColumn("is_start", F.lit(True))
    )
    timeline = (
        daily_spend.withColumn("is_start", F.lit(False))
        .unionByName(period_starts, allowMissingColumns=True)
        .withColumn("day", F.greatest("bought", "promised"))
    )
    customer_window = Window.partitionBy(_CUSTOMER_KEY)
    descending_window = customer_window.orderBy(F.desc("day"), F.desc("is_start"))
    purchase = F.when(
        ~F.col("is_start"), F.struct("day", F.zeroifnull("value").alias("value"))
    )
    history = timeline.withColumns(
        {
            "earlier": F.dense_rank().over(customer_window.orderBy("bought")) - 1,
            "next": F.min(purchase).over(descending_window),
        }
    ).filter("is_start")
    next_value = F.when(F.datediff("next.day", "promised") <= days, F.col("next.value"))
    (cutoff_date,) = valid_orders.agg(F.max("bought")).first()
    observed_orders = valid_orders.filter(
        F.col("late").isNotNull() & (F.date_add("promised", days) <= cutoff_date)
    )
    outcomes = history.select(
        *join_keys, "earlier", next_value.cast("double").alias("next_value")
    )
    return materialize(skew_join(observed_orders, outcomes, join_keys))


def _estimate_repeat_rate_drop(
    observed_orders: DataFrame,
) -> tuple[float | None, float | None, float | None]:
    """Return the adjusted repeat rate drop, its standard error and the mean next purchase value.

    Lateness and repeat purchase are both residualized on the control factors, then the repeat
    purchase residuals are regressed on the lateness residuals. A customer's orders are not
    independent, so the standard error is clustered by customer.
    """
    factors = {
        "seller": F.col("seller_id"),
        "category": F.col("category"),
        "destination": F.col("customer_state"),
        "month": F.trunc("bought", "month"),
        "value_band": F.floor(F.log2("order_value")),
        "history_band": F.floor(F.log2(F.col("earlier") + 1)),
    }
    levels = (
        F.coalesce(level.cast("string"), F.lit("")).alias(name)
        for name, level in factors.items()
    )
    has_repeat = F.col("next_value").isNotNull().cast("int").alias("followed")
    features_df = observed_orders.select(
        _CUSTOMER_KEY, "late", has_repeat, "next_value", *levels
    )
    num_params_expr = sum(F.count_distinct(factor) - 1 for factor in factors) + 2
    num_orders, num_params, mean_next_value = features_df.agg(
        F.count("*"), num_params_expr, F.avg("next_value")
    ).first()

    x, y, xx, xy = map(F.col, ("late", "followed", "xx", "xy"))
    by_customer = compute_residuals(
        features_df, list(factors), ["late", "followed"]
    ).groupBy(_CUSTOMER_KEY)
    moments = by_customer.agg(F.sum(x * x).alias("xx"), F.sum(x * y).alias("xy"))
    slope = F.try_divide(F.sum(xy), F.sum(xx))
    score_variance_expr = (
        F.sum(xy * xy) - 2 * slope * F.sum(xy * xx) + slope * slope * F.sum(xx * xx)
    )
    sum_xx, coefficient, score_variance = moments.agg(
        F.sum(xx), slope, score_variance_expr
    ).first()
    # For scale, one late and one on-time order with identical factors would give sum_xx = 0.5.
    if (sum_xx or 0) < 0.01:
        return None, None, mean_next_value
    dof_correction = num_orders / max(num_orders - num_params, 1)
    return (
        -coefficient,
        math.sqrt(max(score_variance, 0) * dof_correction) / sum_xx,
        mean_next_value,
    )
