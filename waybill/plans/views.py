"""Report views as DataFrames and SQL. The ``read_table`` callback returns a table by name."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.measures import review_count_columns
from waybill.model.tables import FACT_ORDER_ITEMS
from waybill.model.views import (
    BOTTLENECK_ANALYSIS,
    EXECUTIVE_OVERVIEW,
    MONTH_KEY,
    RATED_ITEMS,
    REVIEW_STATS_COLUMNS,
    Lookup,
    View,
)
from waybill.operators.joins import skew_join

TableReader = Callable[[str], DataFrame]


class DashboardPages(NamedTuple):
    """DataFrames for the three dashboard pages, all built from the same snapshot of the tables."""

    overview: DataFrame
    bottlenecks: DataFrame
    rated: DataFrame


PAGE_VIEWS = (EXECUTIVE_OVERVIEW, BOTTLENECK_ANALYSIS, RATED_ITEMS)


def join_lookups(
    df: DataFrame, lookups: Iterable[Lookup], read_table: TableReader
) -> DataFrame:
    """Join lookup tables to ``df``. Multiple matches fan out, and null join keys never match."""
    for lookup in lookups:
        lookup_df = read_table(lookup.table)
        join_keys = [lookup.fact_column]
        if lookup.tallied:
            lookup_df = aggregate_reviews_by_order(lookup_df)
        if lookup.month and MONTH_KEY in df.columns:
            lookup_df = lookup_df.withColumn(MONTH_KEY, F.expr(lookup.month))
            join_keys = [*join_keys, MONTH_KEY]
        lookup_df = lookup_df.withColumnRenamed(lookup.table_column, lookup.fact_column)
        df = skew_join(df, lookup_df, join_keys, "left" if lookup.optional else "inner")
    return df


def build_view(view: View, read_table: TableReader) -> DataFrame:
    """Build a view from an existing fact table."""
    return join_lookups(
        read_table(FACT_ORDER_ITEMS.name), view.lookups, read_table
    ).select(*view.columns)


def build_dashboard_pages(read_table: TableReader) -> DashboardPages:
    """Build the dashboard views from an existing fact table, opening each table only once."""
    cached_reader = cache(read_table)
    return DashboardPages(*(build_view(view, cached_reader) for view in PAGE_VIEWS))


def view_sql(
    view: View,
    resolve_table: Callable[[str], str],
    *,
    by_month: bool = False,
    quote: str = "`",
) -> str:
    """Generate the SQL query for a view. Set ``by_month`` if the fact table is partitioned by month."""

    def quote_column(prefix: str, name: str) -> str:
        return f"{prefix}{quote}{name}{quote}"

    fact_columns = FACT_ORDER_ITEMS.columns
    columns = (
        quote_column("f." if name in fact_columns else "", name)
        for name in view.columns
    )
    query = f"SELECT {', '.join(columns)} FROM {resolve_table(FACT_ORDER_ITEMS.name)} f"
    for index, lookup in enumerate(view.lookups):
        join_condition = f"{quote_column('f.', lookup.fact_column)} = {quote_column(f't{index}.', lookup.table_column)}"
        query += f" JOIN {resolve_table(lookup.table)} t{index} ON {join_condition}"
        if by_month and lookup.month:
            query += f" AND f.{MONTH_KEY} = {lookup.month}"
    return query


def with_review_stats(reviews: DataFrame) -> DataFrame:
    """Replace ``review_score`` with the additive columns used by the review measures."""
    return reviews.withColumns(review_count_columns(F.col("review_score"))).drop(
        "review_score"
    )


def aggregate_reviews_by_order(reviews: DataFrame) -> DataFrame:
    """Return one row per reviewed order with its summed review statistics."""
    return (
        with_review_stats(reviews)
        .groupBy("order_id")
        .agg(*(F.sum(name).alias(name) for name in REVIEW_STATS_COLUMNS))
    )
