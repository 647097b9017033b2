"""Bounded, deterministic sampling for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators.joins import lookup_join
from waybill.sources.scratch import materialize


def bounded_sample(
    df: DataFrame, key: str, limit: int, balance: str | None = None
) -> DataFrame:
    """Sample at most ``limit`` rows by a hash of ``key``; keep all rows if within the limit.

    With ``balance``, the sample is stratified equally across that column's values, subject to the
    rows available. Each row's rank is estimated from its hash, so only candidate rows are sorted.
    """
    if balance is None:
        with_counts = df.withColumn("_rows", F.lit(df.count()))
    else:
        group_sizes = materialize(df.groupBy(balance).agg(F.count("*").alias("_rows")))
        with_counts = lookup_join(df, group_sizes, balance)
    rank = F.shiftrightunsigned(F.xxhash64(key), 12) / 2**52 * F.col("_rows")
    return (
        with_counts.filter(rank < limit).orderBy(rank, key).limit(limit).drop("_rows")
    )
