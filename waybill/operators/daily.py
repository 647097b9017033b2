"""Daily time series: volumes, gaps, open intervals and sparklines.

Rows are aggregated to daily grain before any step that sorts by date, so the cost of those steps
is bounded by the number of days rather than the input size.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.model.tables import Calendar
from waybill.operators.reshape import (
    Scopes,
    aggregate_scopes,
    explode_records,
    scope_keys,
)

# Dimensions of a sparkline's bounding box.
SPARKLINE_WIDTH = 150
SPARKLINE_HEIGHT = 50


def date_series(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Return one ``date`` row for each day of the calendar."""
    first_date, _ = _ends(calendar)
    day = F.date_add(first_date, F.col("id").cast("int"))
    return spark.range(0, calendar.days, numPartitions=1).select(day.alias("date"))


def _ends(calendar: Calendar) -> list[Column]:
    return [
        F.lit(day.isoformat()).cast("date") for day in (calendar.first, calendar.last)
    ]


def daily_volume(df: DataFrame, timestamp: Column) -> DataFrame:
    """Return the ``row_count`` of each ``date`` in the data, ignoring null timestamps."""
    dates = df.select(timestamp.cast("date").alias("date"))
    # Filter out the null date by its count; a pushed-down null check would reparse the timestamp.
    return (
        dates.groupBy("date")
        .agg(F.count("date").alias("row_count"))
        .filter("row_count > 0")
    )


def date_gaps(df: DataFrame, timestamp: Column) -> DataFrame:
    """Return each ``missing_date`` in the data's date range, with its gap's start and length."""
    dates = daily_volume(df, timestamp).agg(
        F.array_sort(F.collect_list("date")).alias("days")
    )
    candidate_gaps = F.transform(
        "days",
        lambda day, index: F.struct(
            F.date_add(day, 1).alias("gap_start"),
            (F.datediff(F.get("days", index + 1), day) - 1).alias("gap_days"),
        ),
    )
    gaps = dates.select(F.inline(candidate_gaps)).filter("gap_days > 0")
    offsets = gaps.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("gap_days") - 1))
    )
    return offsets.select(
        F.date_add("gap_start", "offset").alias("missing_date"), "gap_start", "gap_days"
    )


def count_open_intervals(
    df: DataFrame, intervals: Mapping[str, tuple[Column, Column]], calendar: Calendar
) -> DataFrame:
    """Count the open intervals on each calendar day, with one column per named interval.

    An interval includes its start date and excludes its end date; a null end is open-ended.
    Each interval emits +1 at its start and -1 at its end, and a running sum gives the counts, so
    the cost doesn't depend on interval length.
    """
    first_date, last_date = _ends(calendar)
    intervals_df = df.select(
        explode_records(
            *(
                {"kind": kind, "start": a, "end": b}
                for kind, (a, b) in intervals.items()
            )
        )
    ).filter("start IS NOT NULL AND (end IS NULL OR start < end)")
    deltas = (
        intervals_df.select(
            "kind",
            explode_records(
                {"date": F.col("start"), "change": 1},
                {"date": F.col("end"), "change": -1},
            ),
        )
        .filter(F.col("date") <= last_date)
        .withColumn("date", F.greatest("date", first_date))
    )
    date_spine = date_series(df.sparkSession, calendar).select(
        "date", explode_records(*({"kind": kind, "change": 0} for kind in intervals))
    )
    net_delta = F.sum("change").alias("net")
    daily_deltas = deltas.unionByName(date_spine).groupBy("kind", "date").agg(net_delta)
    open_count = F.sum("net").over(Window.partitionBy("kind").orderBy("date"))
    return (
        daily_deltas.withColumn("level", open_count)
        .groupBy("date")
        .agg(
            *(
                F.max(F.when(F.col("kind") == k, F.col("level"))).alias(k)
                for k in intervals
            )
        )
    )


def _scale_offset(offset: Column, extent: Column, size: int) -> Column:
    """Floor ``size * offset / extent`` without floating-point error; return 0 for a zero extent."""
    quotient = F.call_function("div", offset * size, extent)
    return F.when(extent == 0, 0).otherwise(quotient).cast("int")


def sparkline_points(
    df: DataFrame, measure: Column, scopes: Scopes, per: Column | None = None
) -> DataFrame:
    """Evaluate a measure per ``date`` and scale each group's series to the sparkline dimensions.

    The result has one row per group, with a ``points`` array of ``date``, ``value``, ``x`` and
    ``y``, sorted by date. A null measure is treated as 0, and missing dates are not filled in. To
    plot a rate, pass its numerator and denominator counts as ``measure`` and ``per``: it is then
    scaled as an exact fraction, without intermediate rounding.
    """
    value = F.coalesce(measure, F.lit(0)).alias("value")
    denominator = (F.max(F.lit(1)) if per is None else per).alias("per")
    keys = ["scope", *scope_keys(scopes)]

    def scaled_diff(low: Column, high: Column, other: Column | None = None) -> Column:
        """Return ``high - low``, multiplied by the denominators of all the given days."""
        if per is None:
            return (high["value"] - low["value"]).cast("decimal(33,12)")
        a, b = (day["value"].cast("decimal(38,0)") for day in (high, low))
        return (a * low["per"] - b * high["per"]) * (
            1 if other is None else other["per"]
        )

    def find_extremum(sign: int) -> Column:
        def update_extremum(acc: Column, day: Column) -> Column:
            return F.when(F.signum(scaled_diff(acc, day)) == sign, day).otherwise(acc)

        return F.aggregate("days", F.get("days", 0), update_extremum)

    series = (
        aggregate_scopes(df, scopes, value, denominator, within=["date"])
        .groupBy(*keys)
        .agg(
            F.array_sort(F.collect_list(F.struct("date", "value", "per"))).alias(
                "days"
            ),
            F.min("date").alias("first"),
            F.datediff(F.max("date"), F.min("date")).alias("length"),
        )
        .withColumns({"lowest": find_extremum(-1), "highest": find_extremum(1)})
    )

    def to_point(day: Column) -> Column:
        lowest = F.col("lowest")
        highest = F.col("highest")
        x = _scale_offset(
            F.datediff(day["date"], "first"), F.col("length"), SPARKLINE_WIDTH
        )
        y = _scale_offset(
            scaled_diff(lowest, day, highest),
            scaled_diff(lowest, highest, day),
            SPARKLINE_HEIGHT,
        )
        return day.dropFields("per").withField("x", x).withField("y", y)

    return series.select(*keys, F.transform("days", to_point).alias("points"))


def sparkline_paths(
    df: DataFrame, measure: Column, scopes: Scopes, per: Column | None = None
) -> DataFrame:
    """Return each group's SVG polyline ``points`` (y axis pointing down) and its last point."""
    points = F.col("points")
    coordinates = F.transform(
        points,
        lambda point: F.format_string(
            "%s,%s", point["x"], SPARKLINE_HEIGHT - point["y"]
        ),
    )
    last_point = F.element_at(points, -1)
    return sparkline_points(df, measure, scopes, per).select(
        "scope",
        *scope_keys(scopes),
        F.size(points).cast("bigint").alias("days"),
        F.array_join(coordinates, " ").alias("points"),
        last_point["x"].alias("last_x"),
        last_point["y"].alias("last_y"),
    )
