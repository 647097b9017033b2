"""Ordinary least squares on a few integer predictors, computed from a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.sources.scratch import create_local_dataframe


def fit_least_squares(
    df: DataFrame, outcome: str, predictors: Sequence[str]
) -> DataFrame:
    """Regress ``outcome`` on the predictors and an intercept, skipping rows with missing values.

    The result has one row per ``term``, with ``coefficient``, ``observations`` and ``r_squared``.
    The Gram matrix is computed exactly, so a singular system is always detected and yields null
    coefficients.
    """
    terms = [F.lit(1), *map(F.col, predictors)]
    y = F.col(outcome).cast("double")
    gram_rows = (
        F.array(*(F.sum((a.cast("bigint") * b).cast("decimal(28,0)")) for b in terms))
        for a in terms
    )
    stats = (
        df.dropna(subset=[outcome, *predictors])
        .agg(
            F.count("*").alias("size"),
            F.array(*gram_rows).alias("products"),
            F.array(*(F.sum(term * y) for term in terms)).alias("targets"),
            F.when(F.min(y) < F.max(y), F.var_pop(y)).alias("variance"),
        )
        .first()
    )
    solution = (
        _solve_normal_equations(stats.products, stats.targets) if stats.size else None
    )
    coefficients, r_squared = [None] * len(terms), None
    if solution:
        coefficients = [float(value) for value in solution]
        if stats.variance:
            targets = [Fraction(target) for target in stats.targets]
            fitted_sum_squares = sum(
                b * target for b, target in zip(solution, targets, strict=True)
            )
            explained_sum_squares = float(
                fitted_sum_squares - targets[0] ** 2 / stats.size
            )
            r_squared = min(explained_sum_squares / (stats.variance * stats.size), 1.0)
    return create_local_dataframe(
        df.sparkSession,
        (
            (term, coefficient, stats.size, r_squared)
            for term, coefficient in zip(
                ["intercept", *predictors], coefficients, strict=True
            )
        ),
        "term string, coefficient double, observations bigint, r_squared double",
    )


def _solve_normal_equations(
    gram: Sequence[Sequence], targets: Sequence[float]
) -> list[Fraction] | None:
    """Solve by exact Gauss-Jordan elimination. Return None on a zero pivot (collinear columns)."""
    system = [
        [*map(Fraction, row), Fraction(t)] for row, t in zip(gram, targets, strict=True)
    ]
    for index in range(len(system)):
        if not (pivot := system[index][index]):
            return None
        pivot_row = [value / pivot for value in system[index]]
        system = [
            [a - row[index] * b for a, b in zip(row, pivot_row, strict=True)]
            for row in system
        ]
        system[index] = pivot_row
    return [row[-1] for row in system]
