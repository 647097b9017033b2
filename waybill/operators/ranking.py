"""Global row numbering without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.sources.scratch import materialize, create_local_dataframe


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers in the given order, starting at 1.

    An unpartitioned ``row_number`` sorts the whole table in a single task. This uses a distributed
    sort, numbers the rows within each partition, and offsets them by the preceding partitions' row
    counts. The sorted rows are materialized first because a retry could change partition boundaries.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    # One row per sort partition, which bounds the size of both the collect and the broadcast.
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min(output_col), F.count("*")).collect()
    )
    starts = accumulate((row_count for _, _, row_count in partition_stats), initial=1)
    offsets_df = create_local_dataframe(
        df.sparkSession,
        [
            (index, start - min_id)
            for (index, min_id, _), start in zip(partition_stats, starts, strict=False)
        ],
        "_range int, _shift bigint",
    )
    joined_df = sorted_df.join(F.broadcast(offsets_df), "_range")
    return joined_df.withColumn(output_col, F.col(output_col) + F.col("_shift")).drop(
        "_range", "_shift"
    )
