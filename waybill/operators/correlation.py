"""Pearson correlation of integer values, computed from exact sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.operators.reshape import Scopes, aggregate_scopes, scope_keys

# Coefficients below this magnitude are reported as 0.
ZERO_TOLERANCE = 1e-9

_EXACT_DECIMAL = "decimal(38,0)"


def correlations(
    df: DataFrame,
    scopes: Scopes,
    x: Column,
    count: Column,
    y_sum: Column,
    y_sum_squares: Column,
) -> DataFrame:
    """Return each group's pair count (``row_count``) and ``correlation``.

    The correlation is null if either variable is constant. Rows with a null ``x`` are skipped.

    Each input row represents ``count`` pairs with the same ``x``, pre-aggregated to the sum and the
    sum of squares of their y values. ``F.corr`` doesn't accept pre-aggregated rows, and raises on a
    constant column. ``x`` should have low cardinality: rows are first aggregated per value, and
    products are computed only on those aggregates.
    """
    sums_by_x = (
        df.groupBy(*scope_keys(scopes), x.alias("x"))
        .agg(
            F.sum(F.when(x.isNotNull(), count)).alias("n"),
            F.sum(y_sum.cast(_EXACT_DECIMAL)).alias("y"),
            F.sum(y_sum_squares.cast(_EXACT_DECIMAL)).alias("yy"),
        )
        .filter("n > 0")
    )
    x_value, n, y, yy = (
        F.col(name).cast(_EXACT_DECIMAL) for name in ("x", "n", "y", "yy")
    )
    pair_count = F.sum(n)
    sum_x = F.sum(n * x_value)
    sum_y = F.sum(y)

    def scaled_covariance(sum_products: Column, sum_a: Column, sum_b: Column) -> Column:
        """Compute ``pair_count * sum_products - sum_a * sum_b``, exactly up to 38 digits."""
        exact = F.try_subtract(
            F.try_multiply(pair_count, sum_products), F.try_multiply(sum_a, sum_b)
        )
        approximate = (
            pair_count.cast("double") * sum_products - sum_a.cast("double") * sum_b
        )
        return F.coalesce(exact.cast("double"), approximate)

    scaled_var_x = scaled_covariance(F.sum(n * x_value * x_value), sum_x, sum_x)
    scaled_var_y = scaled_covariance(F.sum(yy), sum_y, sum_y)
    coefficient = F.when(
        (scaled_var_x > 0) & (scaled_var_y > 0),
        scaled_covariance(F.sum(x_value * y), sum_x, sum_y)
        / F.sqrt(scaled_var_x * scaled_var_y),
    )
    return aggregate_scopes(
        sums_by_x,
        scopes,
        F.sum("n").alias("row_count"),
        coefficient.alias("correlation"),
    ).withColumn("correlation", clamp_coefficient(F.col("correlation")))


def clamp_coefficient(raw: Column) -> Column:
    """Remove floating-point error by rounding near-zero values to 0 and clamping to [-1, 1]."""
    return (
        F.when(F.abs(raw) < ZERO_TOLERANCE, 0.0)
        .when(F.abs(raw) > 1, F.signum(raw))
        .otherwise(raw)
    )
