"""Outlier detection using interquartile range (IQR) fences."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.operators.quantiles import Distribution, unpivot_to_series
from waybill.operators.reshape import aggregate_records
from waybill.sources.scratch import create_local_dataframe

# Tukey's fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 1.5
QUARTILES = (0.25, 0.75)

# Approximate quartiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2000


def _fences(q1: float, q3: float, multiplier: float) -> tuple[float, float]:
    margin = multiplier * (q3 - q1)
    return q1 - margin, q3 + margin


def fence_limits(
    df: DataFrame, columns: Mapping[str, Column], multiplier: float = IQR_MULTIPLIER
) -> dict[str, tuple[float, float]]:
    """Return the lower and upper fence for each column that has finite values."""
    quartiles = Distribution(unpivot_to_series(df, columns)).quantiles(QUARTILES)
    return {name: _fences(*pair, multiplier) for name, pair in quartiles.items()}


def iqr_fences(
    df: DataFrame, columns: Mapping[str, Column], multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return the exact quartiles, fences and outlier count for each column."""
    distribution = Distribution(unpivot_to_series(df, columns))
    quartiles = distribution.quantiles(QUARTILES)
    fences = {name: _fences(*pair, multiplier) for name, pair in quartiles.items()}
    outlier_counts = distribution.count_outside(fences)
    return create_local_dataframe(
        df.sparkSession,
        (
            (
                (
                    name,
                    distribution.spans[name].size,
                    *quartiles[name],
                    *fences[name],
                    outlier_counts[name],
                )
                if name in fences
                else (name, 0, None, None, None, None, 0)
            )
            for name in columns
        ),
        "column_name string, value_count bigint, q1 double, q3 double,"
        " lower_fence double, upper_fence double, outliers bigint",
    )


def iqr_outliers(
    df: DataFrame,
    columns: Mapping[str, Column],
    keep: Sequence[str],
    multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Return one row per value strictly outside its fences, retaining the ``keep`` columns."""
    fences_df = create_local_dataframe(
        df.sparkSession,
        (
            (name, *bounds)
            for name, bounds in fence_limits(df, columns, multiplier).items()
        ),
        "series string, lower_fence double, upper_fence double",
    )
    value = F.col("value")
    side = F.when(value < F.col("lower_fence"), "low").when(
        value > F.col("upper_fence"), "high"
    )
    joined_df = unpivot_to_series(df, columns, *keep).join(
        F.broadcast(fences_df), "series"
    )
    return joined_df.filter(side.isNotNull()).select(
        *keep,
        F.col("series").alias("column_name"),
        value.alias("measured"),
        side.alias("side"),
    )


def estimated_iqr_fences(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate ``iqr_fences`` for decimal columns using two scans and no shuffle.

    The quartiles are approximate. The fences and outlier counts are exact for those quartiles.
    """
    approx_quartiles = df.agg(
        *(
            F.percentile_approx(name, QUARTILES, SKETCH_ACCURACY).alias(name)
            for name in columns
        )
    ).first()

    def build_measures(name: str) -> dict[str, object]:
        data_type = df.schema[name].dataType
        q1, q3 = (
            F.lit(quartile).cast(data_type)
            for quartile in approx_quartiles[name] or (None, None)
        )
        margin = (q3 - q1) * F.lit(Decimal(str(IQR_MULTIPLIER)))
        fence_type = f"decimal({data_type.precision + 3},{data_type.scale + 1})"
        lower = (q1 - margin).cast(fence_type)
        upper = (q3 + margin).cast(fence_type)
        return {
            "column_name": name,
            "value_count": F.count(name),
            "q1": q1,
            "q3": q3,
            "lower_fence": lower,
            "upper_fence": upper,
            "outliers": F.count_if(~F.col(name).between(lower, upper)),
        }

    return aggregate_records(df, map(build_measures, columns))
