"""Distributed exact quantiles that avoid collecting a column's values into a single task."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.text import finite
from waybill.operators.reshape import explode_records
from waybill.sources.scratch import materialize, create_local_dataframe

BUCKETS = 16_384


class ValueRange(NamedTuple):
    """A range of ``size`` values in a series from ``low`` to ``high``, starting at rank ``first``."""

    series: str
    low: float
    high: float
    size: int
    first: int = 0


def unpivot_to_series(
    df: DataFrame, columns: Mapping[str, Column], *id_columns: str
) -> DataFrame:
    """Unpivot to rows of ``id_columns``, ``series`` and ``value``, keeping only finite values."""
    records = (
        {"series": name, "value": column.cast("double")}
        for name, column in columns.items()
    )
    return df.select(*id_columns, explode_records(*records)).filter(
        finite(F.col("value")).isNotNull()
    )


class Distribution:
    """Exact statistics for a small number of numeric series, computed from one source scan.

    ``F.percentile`` holds every distinct value in one task. This class instead materializes the
    value counts and locates each rank iteratively: each pass splits the range containing the rank
    into ``BUCKETS`` buckets and keeps the matching one, until a single value remains. This takes
    two to four passes, shared by all ranks, and each pass collects at most one row per rank.
    """

    def __init__(self, series: DataFrame) -> None:
        self._counts = materialize(
            series.groupBy("series", "value").agg(F.count("*").alias("n"))
        )
        mean_expr = F.sum(F.col("value") * F.col("n")) / F.sum("n")
        range_exprs = F.min("value"), F.max("value"), F.sum("n")
        stats_df = self._counts.groupBy("series").agg(*range_exprs, mean_expr)
        self.spans: dict[str, ValueRange] = {}
        self.means: dict[str, float] = {}
        for name, low, high, size, mean in stats_df.collect():
            self.spans[name] = ValueRange(name, low, high, size)
            self.means[name] = min(max(mean, low), high)

    def quantiles(self, probabilities: Sequence[float]) -> dict[str, list[float]]:
        """Return quantiles per series, interpolated at sorted position ``probability * (size - 1)``."""
        positions = {
            name: [p * (r.size - 1) for p in probabilities]
            for name, r in self.spans.items()
        }
        ranks = {
            name: [
                rank for pos in targets for rank in (math.floor(pos), math.ceil(pos))
            ]
            for name, targets in positions.items()
        }
        ranges = list(self.spans.values())
        while unresolved := [r for r in ranges if r.low < r.high]:
            ranges = [r for r in ranges if r.low == r.high] + self._narrow(
                unresolved, ranks
            )

        def get_value_at(name: str, rank: int) -> float:
            return next(
                r.low
                for r in ranges
                if r.series == name and 0 <= rank - r.first < r.size
            )

        def interpolate(name: str, position: float) -> float:
            lower = get_value_at(name, math.floor(position))
            upper = get_value_at(name, math.ceil(position))
            return lower + (upper / 2 - lower / 2) * (position % 1 * 2)

        return {
            name: [interpolate(name, pos) for pos in targets]
            for name, targets in positions.items()
        }

    def deviations(self) -> dict[str, float]:
        """Return the sample standard deviation of each series that has at least two values."""
        sum_of_squares = F.sum(F.pow(F.col("value") - F.col("mean"), 2) * F.col("n"))
        with_mean_df = _with_parameters(self._counts, self.means.items(), "mean double")
        sums_df = with_mean_df.groupBy("series").agg(sum_of_squares)
        return {
            name: math.sqrt(total / (self.spans[name].size - 1))
            for name, total in sums_df.collect()
            if self.spans[name].size > 1
        }

    def count_outside(
        self, bounds: Mapping[str, tuple[float, float]]
    ) -> dict[str, int]:
        """Count the values strictly outside the lower and upper bounds of each series."""
        bound_rows = ((name, *pair) for name, pair in bounds.items())
        with_bounds_df = _with_parameters(
            self._counts, bound_rows, "low double, high double"
        )
        outlier_counts_df = (
            with_bounds_df.filter("value < low OR value > high")
            .groupBy("series")
            .sum("n")
        )
        return dict.fromkeys(bounds, 0) | dict(outlier_counts_df.collect())

    def _narrow(
        self, ranges: Sequence[ValueRange], ranks: Mapping[str, list[int]]
    ) -> list[ValueRange]:
        """Split the ranges into buckets and return those containing a target rank of their series."""
        value = F.col("value")
        low = F.col("low")
        high = F.col("high")
        # Halve before subtracting to avoid overflow on very wide ranges.
        fraction = F.coalesce(
            F.try_divide(value / 2 - low / 2, high / 2 - low / 2), F.lit(0.0)
        )
        bucket = F.when(value == high, BUCKETS).otherwise(F.floor(fraction * BUCKETS))
        range_rows = ((r.series, r.low, r.high, r.first) for r in ranges)
        buckets_df = (
            _with_parameters(
                self._counts, range_rows, "low double, high double, start bigint"
            )
            .filter(value.between(low, high))
            .groupBy("series", "start", bucket)
            .agg(
                F.min(value).alias("low"),
                F.max(value).alias("high"),
                F.sum("n").alias("size"),
            )
        )
        cumulative_count = F.sum("size").over(
            Window.partitionBy("series", "start").orderBy("low")
        )
        ranked_df = buckets_df.withColumn(
            "first", F.col("start") + cumulative_count - F.col("size")
        )
        with_targets_df = _with_parameters(
            ranked_df, ranks.items(), "ranks array<bigint>"
        )
        matched_df = with_targets_df.filter(
            "exists(ranks, rank -> rank >= first AND rank < first + size)"
        )
        return [
            ValueRange(*row) for row in matched_df.select(*ValueRange._fields).collect()
        ]


def _with_parameters(
    df: DataFrame, parameters: Iterable[Sequence], schema: str
) -> DataFrame:
    """Broadcast-join per-series parameters. The caller names each series, which bounds the size."""
    parameters_df = create_local_dataframe(
        df.sparkSession, parameters, f"series string, {schema}"
    )
    return df.join(F.broadcast(parameters_df), "series")


def quantiles_of_counts(
    counts_df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    count_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return ``value_count`` and the named discrete quantiles for each group.

    Each quantile is the smallest value whose cumulative share reaches the given probability.
    ``counts_df`` has one row per group and value. This suits low-cardinality values, such as whole
    days: the window holds only a group's distinct values, regardless of the underlying row count.
    """
    window = Window.partitionBy(*group_by)
    cumulative_df = counts_df.withColumns(
        {
            "_reached": F.sum(count_col).over(window.orderBy(value_col)),
            "_all": F.sum(count_col).over(window),
        }
    )
    return cumulative_df.groupBy(*group_by).agg(
        F.sum(count_col).alias("value_count"),
        *(
            F.min(
                F.when(
                    F.col("_reached") >= F.col("_all") * probability, F.col(value_col)
                )
            )
            .cast("double")
            .alias(name)
            for name, probability in probabilities.items()
        ),
    )
