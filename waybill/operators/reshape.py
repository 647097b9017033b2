"""Subtotals and long-format results, each computed in a single pass over the input."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.operators.joins import union_all

# Maps each aggregation level of a report to its grouping columns. No columns means the grand total.
Scopes = Mapping[str, Sequence[str]]


def explode_records(*records: Mapping[str, object]) -> Column:
    """Build a generator expression that emits one row per mapping of names to columns or literals."""
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    )
    return F.inline(F.array(*structs))


def aggregate_records(
    df: DataFrame, measures: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Aggregate the whole table in one pass, returning one row per mapping of aggregates."""
    return df.select(explode_records(*measures))


def union_with_label(label_col: str, dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, recording each one's name in a leading ``label_col`` column."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs_by_name.items()
    )


def scope_keys(scopes: Scopes) -> list[str]:
    """Return the distinct grouping columns of all scopes, in order of first use."""
    return list(dict.fromkeys(key for keys in scopes.values() for key in keys))


def aggregate_scopes(
    df: DataFrame, scopes: Scopes, *measures: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate over one grouping set per scope, including ``within`` in every set.

    The result contains ``within``, ``scope``, the grouping keys and the measures. Keys outside a
    row's grouping set are null; use ``scope`` to distinguish these from null keys in the data.
    """
    keys = scope_keys(scopes)
    if not keys:
        (name,) = scopes
        labelled_df = df.withColumn("scope", F.lit(name))
        return labelled_df.groupBy(*within, "scope").agg(*measures)

    def get_grouping_id(group_keys: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in group_keys
        )

    grouping_sets = [[*within, *group_keys] for group_keys in scopes.values()]
    grouped_df = df.groupingSets(grouping_sets, *within, *keys).agg(
        F.grouping_id().alias("scope"), *measures
    )
    label = F.coalesce(
        *(
            F.when(F.col("scope") == get_grouping_id(group_keys), name)
            for name, group_keys in scopes.items()
        )
    )
    return grouped_df.select(
        *within, label.alias("scope"), *keys, *grouped_df.columns[-len(measures) :]
    )
