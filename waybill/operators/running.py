"""Running aggregates over time that avoid processing a large group in a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from waybill.sources.scratch import materialize


def with_running_aggregate(
    df: DataFrame,
    group_by: Sequence[str],
    time_col: str,
    agg_func: Callable[[str], Column],
    value: Column,
    output_col: str,
    *,
    backwards: bool = False,
) -> DataFrame:
    """Add ``output_col`` with the sum, minimum or maximum of ``value`` over the group's earlier rows.

    Set ``backwards`` to aggregate later rows instead. Timestamps must be unique within a group.
    One window runs over the group's daily aggregates. A second runs within each day, seeded with
    the aggregate of the preceding days. The input is materialized eagerly.
    """
    sort_order = F.desc if backwards else F.asc

    def aggregate_preceding(window: WindowSpec) -> Column:
        return agg_func("_value").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    dated_df = materialize(df).withColumns(
        {"_day": F.col(time_col).cast("date"), "_value": value, "_is_own": F.lit(True)}
    )
    daily_df = dated_df.groupBy(*group_by, "_day").agg(
        agg_func("_value").alias("_value")
    )
    daily_window = Window.partitionBy(*group_by).orderBy(sort_order("_day"))
    seed_df = daily_df.withColumns(
        {"_value": aggregate_preceding(daily_window), "_is_own": F.lit(False)}
    )
    intraday_window = Window.partitionBy(*group_by, "_day").orderBy(
        "_is_own", sort_order(time_col)
    )
    combined_df = dated_df.unionByName(seed_df, allowMissingColumns=True)
    return (
        combined_df.withColumn(output_col, aggregate_preceding(intraday_window))
        .filter("_is_own")
        .select(*df.columns, output_col)
    )
