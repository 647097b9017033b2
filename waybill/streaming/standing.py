"""Bucketed lookups for joining each micro-batch against a large static table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from waybill.sources.scratch import allocate_scratch_folder


class BucketedLookupTable:
    """A static table, written once and bucketed by join key so lookups shuffle only the batch."""

    def __init__(self, rows: DataFrame, key: str) -> None:
        spark = rows.sparkSession
        table_name = f"waybill_standing_{uuid.uuid4().hex}"
        shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
        self._key = key
        self._buckets = int(shuffle_partitions or spark.sparkContext.defaultParallelism)
        writer = rows.hint("rebalance", self._buckets, key).write.bucketBy(
            self._buckets, key
        )
        writer.saveAsTable(
            table_name,
            format="parquet",
            path=allocate_scratch_folder(spark, "standing"),
        )
        self._rows = spark.table(table_name)
        # Bucketing requires a catalog entry. It is safe to drop now because the DataFrame retains
        # the bucket spec and the external table's files are not deleted.
        spark.sql(f"DROP TABLE {table_name}")

    def matching(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the batch, without shuffling or sorting the lookup table."""
        keys_df = (
            batch_df.select(self._key).distinct().repartition(self._buckets, self._key)
        )
        return self._rows.join(keys_df.hint("shuffle_hash"), self._key, "left_semi")
