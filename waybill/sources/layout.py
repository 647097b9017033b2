"""Parquet table layouts that enable partition pruning and data skipping."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.sources.files import TABLE_CODEC, StoragePath


@dataclass(frozen=True)
class Partitioning:
    """A derived partition column ``name``, computed as ``derive(source)``."""

    name: str
    source: str
    derive: Callable[[Column], Column]


@dataclass(frozen=True)
class TableLayout:
    """A table's partitioning, sort order within files, and Bloom filter columns."""

    partitioning: Partitioning | None = None
    sort_by: tuple[str, ...] = ()
    bloom_filters: tuple[str, ...] = ()

    def extend(self, rows: DataFrame) -> DataFrame:
        """Add the partition column, if there is one."""
        spec = self.partitioning
        return (
            rows.withColumn(spec.name, spec.derive(F.col(spec.source)))
            if spec
            else rows
        )

    def write(self, rows: DataFrame, path: str) -> None:
        """Write the output of ``extend``. Rebalancing splits skewed keys into normal-sized files."""
        partition_cols = [self.partitioning.name] if self.partitioning else []
        if sort_cols := [*partition_cols, *self.sort_by]:
            rows = rows.hint("rebalance", sort_cols[0]).sortWithinPartitions(*sort_cols)
        options = {
            f"parquet.bloom.filter.enabled#{name}": True for name in self.bloom_filters
        }
        options["parquet.bloom.filter.adaptive.enabled"] = True
        rows.write.options(**options, compression=TABLE_CODEC).partitionBy(
            *partition_cols
        ).parquet(path)
        if partition_cols and not StoragePath(rows.sparkSession, path).entries():
            # An empty partitioned write has no files, but the catalog view needs one for its schema.
            rows.limit(0).write.mode("append").parquet(path)

    def matches(self, column: str, value: object) -> Column:
        """Build a ``column == value`` predicate, adding a partition filter where possible."""
        condition = F.col(column) == value
        spec = self.partitioning
        if spec and spec.source == column:
            return condition & (F.col(spec.name) == spec.derive(F.lit(value)))
        return condition
