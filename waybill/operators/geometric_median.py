"""Geometric median per group: the position that minimizes the mean distance to its points.

The solver is a Newton method damped toward Weiszfeld's step, on distances smoothed just enough to
be differentiable at the points. It needs only a few means per group at each trial position. For
small groups, NumPy computes them within a single task. For large groups, Spark computes them as a
distributed aggregation, so their points are never collected into one task.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from itertools import islice
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from waybill.operators.joins import skew_join, union_all
from waybill.sources.scratch import materialize, create_local_dataframe

# Pickle this module's functions by value so the package needn't be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_POINTS_PER_TASK = 100_000
LARGE_GROUP_BATCH_SIZE = 50_000
MAX_STEPS = 500

# Takes group indices and a trial position for each. Returns eight rows with a column per group:
# the means of r, s, u, v, 1/s, (1 - uu)/s, (1 - vv)/s and uv/s, where r is a point's distance,
# s its smoothed distance and (u, v) its offset divided by s.
Measure = Callable[[np.ndarray, np.ndarray], np.ndarray]
Values = TypeVar("Values", np.ndarray, Column)


def geometric_medians(
    rows: DataFrame,
    key: str,
    x: str,
    y: str,
    tolerance: float = 1e-3,
    max_points_per_task: int = MAX_POINTS_PER_TASK,
) -> DataFrame:
    """Return the ``points`` count, median (``x``, ``y``) and ``mean_distance`` per non-null key.

    The mean distance is within ``tolerance`` of the optimum. Rows with a missing coordinate are
    skipped, and duplicate points are weighted by their count. The input is scanned once and reduced
    to weighted distinct points. Fails if the solver doesn't converge in ``MAX_STEPS`` iterations.
    """
    coordinates = rows.select(key, x, y).toDF("key", "x", "y").dropna()
    points = materialize(
        coordinates.groupBy("key", "x", "y").agg(F.count("*").alias("times"))
    )
    schema = f"key {dict(points.dtypes)['key']}, points bigint, x double, y double, distance double"
    group_stats = points.groupBy("key").agg(
        F.count("*").alias("places"),
        F.sum("times").alias("points"),
        *(_weighted_mean(F.col(axis)).alias(axis) for axis in "xy"),
    )
    large_groups = materialize(
        group_stats.filter(F.col("places") > max_points_per_task)
    )

    def solve_small_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_solve_in_task(batch, tolerance) for batch in batches)

    small_group_points = skew_join(points, large_groups, "key", "left_anti")
    point_list = F.collect_list(F.struct("x", "y", "times")).alias("points")
    small_groups = small_group_points.groupBy("key").agg(point_list)
    results = [small_groups.mapInArrow(solve_small_groups, schema)]
    large_group_iter = large_groups.toLocalIterator()
    while groups := list(islice(large_group_iter, LARGE_GROUP_BATCH_SIZE)):
        medians = _solve_across_tasks(points, groups, tolerance)
        results.append(
            materialize(create_local_dataframe(rows.sparkSession, medians, schema))
        )
    return union_all(results).toDF(key, "points", x, y, "mean_distance")


def _weighted_mean(term: Column) -> Column:
    return F.sum(term * F.col("times")) / F.sum("times")


def _smoothing(tolerance: float) -> float:
    return tolerance / 4


def _iterate_to_medians(
    start: np.ndarray, compute_means: Measure, tolerance: float
) -> list[np.ndarray]:
    """Iterate from ``start`` until every group converges; return x, y and the mean distance."""
    position = start.copy()
    active = np.arange(position.shape[1])
    means = compute_means(active, position)
    damping = np.ones(len(active))
    for _ in range(MAX_STEPS):
        # The median lies within twice the mean distance, so by convexity the mean distance can
        # decrease by at most that radius times the gradient norm.
        grad_norm = np.hypot(*means[2:4, active])
        active = active[
            (2 * means[1, active] * grad_norm > tolerance / 2) & (grad_norm > 1e-12)
        ]
        if not len(active):
            return [*position, means[0]]
        _, objective, u, v, inv_distance, hessian_xx, hessian_yy, cross_term = means[
            :, active
        ]
        weight = damping[active]
        a, b = (
            (1 - weight) * curvature / inv_distance + weight
            for curvature in (hessian_xx, hessian_yy)
        )
        c = (1 - weight) * cross_term / inv_distance
        step = np.array([b * u + c * v, a * v + c * u]) / (
            (a * b - c * c) * inv_distance
        )
        trial = position[:, active] + step
        trial_means = compute_means(active, trial)
        accepted = trial_means[1] <= objective * (1 + 1e-13)
        position[:, active[accepted]] = trial[:, accepted]
        means[:, active[accepted]] = trial_means[:, accepted]
        damping[active] = np.clip(np.where(accepted, weight / 4, weight * 8), 1e-12, 1)
    raise ArithmeticError(
        f"{len(active)} medians haven't converged in {MAX_STEPS} steps"
    )


def _solve_in_task(batch: pa.RecordBatch, tolerance: float) -> pa.RecordBatch:
    point_lists = batch.column("points")
    sizes = point_lists.value_lengths().to_numpy().astype(np.int64)
    *coordinates, weights = (
        field.to_numpy() for field in point_lists.flatten().flatten()
    )
    points = np.array(coordinates)
    group_starts = np.cumsum(sizes) - sizes
    total_weights = np.add.reduceat(weights, group_starts)

    def compute_means(group_indices: np.ndarray, positions: np.ndarray) -> np.ndarray:
        counts = sizes[group_indices]
        starts = np.cumsum(counts) - counts
        point_indices = np.arange(counts.sum()) + np.repeat(
            group_starts[group_indices] - starts, counts
        )
        offset = points[:, point_indices] - np.repeat(positions, counts, axis=1)
        r = np.hypot(*offset)
        s = np.hypot(r, _smoothing(tolerance))
        sums = [
            np.add.reduceat(term * weights[point_indices], starts)
            for term in _terms(r, s, *offset)
        ]
        return np.array(sums) / total_weights[group_indices]

    centroids = np.add.reduceat(points * weights, group_starts, axis=1) / total_weights
    columns = [
        batch.column("key"),
        total_weights,
        *_iterate_to_medians(centroids, compute_means, tolerance),
    ]
    return pa.record_batch(columns, names=["key", "points", "x", "y", "distance"])


def _solve_across_tasks(
    points: DataFrame, groups: list[Row], tolerance: float
) -> list[tuple]:
    schema = (
        f"key {dict(points.dtypes)['key']}, number bigint, at_x double, at_y double"
    )
    dx = F.col("x") - F.col("at_x")
    dy = F.col("y") - F.col("at_y")
    r = F.hypot(dx, dy)
    terms = _terms(r, F.hypot(r, F.lit(_smoothing(tolerance))), dx, dy)

    def compute_means(group_indices: np.ndarray, positions: np.ndarray) -> np.ndarray:
        trials = zip(
            (groups[i].key for i in group_indices),
            group_indices,
            *positions,
            strict=True,
        )
        joined = points.join(
            F.broadcast(create_local_dataframe(points.sparkSession, trials, schema)),
            "key",
        )
        means = joined.groupBy("number").agg(*map(_weighted_mean, terms))
        return np.array(sorted(means.collect()), dtype=float).T[1:]

    centroids = np.array([(group.x, group.y) for group in groups]).T
    results = zip(
        groups, *_iterate_to_medians(centroids, compute_means, tolerance), strict=True
    )
    return [(group.key, group.points, *median) for group, *median in results]


def _terms(r: Values, s: Values, dx: Values, dy: Values) -> list[Values]:
    """Compute the per-point terms of a ``Measure`` from NumPy arrays or Spark columns."""
    u, v = dx / s, dy / s
    return [r, s, u, v, 1 / s, (1 - u * u) / s, (1 - v * v) / s, u * v / s]
