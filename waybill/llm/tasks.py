"""Helpers for running this package's Python code on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waybill.sources.shipping import distribute_library

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 4 * 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Distribute the library and reduce the Arrow batch size unless the session already sets it.

    By default, a batch of long texts uses 64 MB off-heap and another 64 MB in the Python worker.
    """
    distribute_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string such as ``name type, name type`` to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def text_slices(
    batches: Batches, column: str, target_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches into slices of at most ``target_bytes`` of ``column``, plus one more value."""
    for batch in batches:
        lengths = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        )
        starts = np.unique(
            (lengths.cumsum() - lengths) // target_bytes, return_index=True
        )[1]
        for start, count in zip(
            starts, np.diff(starts, append=len(batch)), strict=True
        ):
            yield batch.slice(start, count)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence[Any]]], output_ddl: str
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield each batch as a sequence of columns."""
    prepare_workers(df.sparkSession)
    schema = arrow_schema(output_ddl)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=schema)
            # Arrow's memory pool would otherwise retain freed memory for the worker's lifetime.
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, output_ddl)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Sequence[Any]],
    output_ddl: str,
) -> DataFrame:
    """Apply ``func``, which returns columns, to each group. The caller must bound group sizes."""
    prepare_workers(df.sparkSession)
    schema = arrow_schema(output_ddl)
    # An explicit count stops Spark from coalescing partitions that are small but compute-heavy.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = df.repartition(num_partitions, *keys).groupBy(*keys)
    return groups.applyInArrow(
        lambda group: pa.table(list(func(group)), schema=schema), output_ddl
    )


def map_texts(
    df: DataFrame, column: str, func: Callable[[Any], Sequence[Any]], output_ddl: str
) -> DataFrame:
    """Replace a text column with the ``output_ddl`` columns that ``func`` returns per value."""
    prepare_workers(df.sparkSession)
    new_schema = arrow_schema(output_ddl)

    def process_partition(batches: Batches) -> Batches:
        for batch in text_slices(batches, column):
            results = zip(*map(func, batch[column].to_pylist()), strict=True)
            base = batch.drop_columns(column)
            arrays = [
                pa.array(values, field.type)
                for field, values in zip(new_schema, results)
            ]
            yield pa.record_batch(
                [*base.columns, *arrays], names=base.schema.names + new_schema.names
            )

    schema = StructType([*df.drop(column).schema, *StructType.fromDDL(output_ddl)])
    return df.mapInArrow(process_partition, schema)


def numpy_rows(column: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert each row of a list column to a NumPy array. The column must not contain nulls."""
    return [row.values.to_numpy() for row in column]
