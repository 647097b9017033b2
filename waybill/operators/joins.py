"""Joins that keep tasks balanced when the join keys are skewed."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

_KEY_HASH_COLUMN = "_key_hash"

# Broadcast threshold for ``lookup_join``, in terms of in-memory size.
BROADCAST_BYTES = 16 * 2**20
_ROW_OVERHEAD_BYTES = 24


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join like ``left.join(right, on, how)``, ensuring Spark can split skewed partitions.

    Adaptive query execution (AQE) splits a skewed join partition into many tasks, but only if both
    sides come directly from a shuffle and no downstream step relies on the join's partitioning. It
    silently skips this when an input was just grouped or joined by the same key, or when the output
    is. That is typical in a star schema: the customer dimension is grouped by its join key.

    Adding the key's hash to the join keys gives the join its own partitioning, so both conditions
    always hold. Filters are still pushed down to the scans, and a side that Spark measures as small
    is still broadcast. If the key is unique on both sides, use a plain join to save the shuffle.
    """
    keys = [on] if isinstance(on, str) else list(on)
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if mismatched := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"join keys must have the same type on both sides: {mismatched}"
        )
    key_hash = F.xxhash64(*keys)
    joined = left.withColumn(_KEY_HASH_COLUMN, key_hash).join(
        right.withColumn(_KEY_HASH_COLUMN, key_hash), [_KEY_HASH_COLUMN, *keys], how
    )
    return joined.drop(_KEY_HASH_COLUMN)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join wide rows to a narrow, file-backed lookup table, avoiding a shuffle when it is safe.

    The table is broadcast only if both its file size and estimated in-memory size are within
    ``BROADCAST_BYTES``; otherwise this falls back to ``skew_join``. File size alone is unreliable,
    since Parquet can compress rows by a factor of 100.
    """
    file_bytes = lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    memory_bytes = F.sum(
        _estimate_bytes(F.struct("*"), lookup.schema) + _ROW_OVERHEAD_BYTES
    )
    if (
        file_bytes <= BROADCAST_BYTES
        and (lookup.agg(memory_bytes).first()[0] or 0) <= BROADCAST_BYTES
    ):
        return rows.join(
            F.broadcast(lookup), on if isinstance(on, str) else list(on), how
        )
    return skew_join(rows, lookup, on, how)


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size in bytes of a value in a Spark row."""
    slot_bytes = F.lit(8).cast("long")
    if isinstance(kind, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            slot_bytes,
        )
    if isinstance(kind, ArrayType):
        array_bytes = F.aggregate(
            value, slot_bytes, lambda acc, x: acc + _estimate_bytes(x, kind.elementType)
        )
        return slot_bytes + F.zeroifnull(array_bytes)
    if isinstance(kind, StringType | BinaryType):
        return slot_bytes + F.zeroifnull(F.octet_length(value))
    if isinstance(kind, AtomicType):
        return slot_bytes
    raise TypeError(f"can't measure a column of type {kind.simpleString()}")


def mark_matches(rows: DataFrame, keys: DataFrame, flag: str) -> DataFrame:
    """Add a boolean ``flag`` column marking the rows that match ``keys``. Nulls never match."""
    flagged_keys = keys.distinct().withColumn(flag, F.lit(True))
    return skew_join(rows, flagged_keys, keys.columns, "left").withColumn(
        flag, F.col(flag).isNotNull()
    )


def filter_by_selection(
    target: DataFrame, selection: DataFrame, keys: Sequence[str] = ("order_id",)
) -> DataFrame:
    """Keep the ``target`` rows whose key appears in ``selection`` (a left semi join)."""
    selected_keys = selection.select(*keys).distinct()
    return skew_join(target, selected_keys, keys, "left_semi").select(*target.columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)
