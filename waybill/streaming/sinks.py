"""Exactly-once streaming sinks for warehouse tables.

Offsets and state are checkpointed under the warehouse root, so a restarted query resumes where it
stopped. ``every`` sets a processing-time trigger interval, such as ``"5 minutes"``. If it is
omitted, the query processes all available data and then terminates.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from waybill.sources.scratch import held, create_local_dataframe
from waybill.sources.tables import Namespace
from waybill.warehouse import Warehouse

# Late data is never dropped, so there is no watermark and state grows with the number of distinct
# keys. RocksDB keeps state off-heap, and changelog checkpointing uploads only each batch's changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_query_start_lock = threading.Lock()


def start_append_sink(
    stream_df: DataFrame,
    warehouse: Warehouse,
    namespace: Namespace,
    table: str,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    every: str | None = None,
) -> StreamingQuery:
    """Transform and append each micro-batch. The table tracks the last batch ID to skip replays."""
    if not namespace.exists(table):
        namespace.replace(
            table,
            transform(
                create_local_dataframe(warehouse.spark, [], stream_df.schema.toDDL())
            ),
        )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with held(batch_df):
            namespace.append(table, transform(batch_df), f"{query_id}/{batch_id}")
        namespace.tidy(table)

    return start(
        stream_df.writeStream.foreachBatch(append_batch), warehouse, table, every
    )


def start_upsert_sink(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    key: Sequence[str],
    every: str | None = None,
) -> StreamingQuery:
    """Sync a table with a streaming aggregate by upserting the groups updated in each micro-batch.

    The rows contain totals rather than increments, so replaying a batch is idempotent.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        warehouse.live.merge(table, key, batch_df)
        warehouse.live.tidy(table)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return start(writer, warehouse, table, every)


def start_incremental_aggregate_sink(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    key: Sequence[str],
    increments: Callable[[DataFrame], DataFrame],
    add_up: Callable[[DataFrame], DataFrame],
    every: str | None = None,
) -> StreamingQuery:
    """Add each micro-batch's ``increments`` to a table's running totals.

    ``add_up`` receives the increments unioned with the stored rows for the same keys and returns
    one row per key. Each row records the ``last_batch`` that updated it, so a replayed batch isn't
    double-counted.
    """

    def union_stored_totals(increments_df: DataFrame, batch_id: int) -> DataFrame:
        if not warehouse.live.exists(table):
            return increments_df
        stored_df = warehouse.live.read(table).join(
            increments_df, list(key), "left_semi"
        )
        pending_df = increments_df.join(
            stored_df.filter(F.col("last_batch") == batch_id), list(key), "left_anti"
        )
        return pending_df.unionByName(stored_df.select(*increments_df.columns))

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        with held(batch_df), held(increments(batch_df)) as increments_df:
            totals_df = add_up(union_stored_totals(increments_df, batch_id))
            upserts_df = totals_df.withColumn(
                "last_batch", F.lit(batch_id).cast("bigint")
            )
            warehouse.live.merge(table, key, upserts_df)
        warehouse.live.tidy(table)

    return start(
        stream_df.writeStream.foreachBatch(update_totals), warehouse, table, every
    )


def start(
    writer: DataStreamWriter, warehouse: Warehouse, table: str, every: str | None
) -> StreamingQuery:
    """Start a query, using ``STATE_STORE_SETTINGS`` as defaults for any unset session configs."""
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    writer = writer.option(
        "checkpointLocation", f"{warehouse.root}/checkpoints/{table}"
    )
    conf = warehouse.spark.conf
    sc = warehouse.spark.sparkContext
    defaults = dict(STATE_STORE_SETTINGS)
    if sc.master.startswith("local"):
        # Spark's default would open 200 state stores per stateful operator on a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    with _query_start_lock:
        unset_keys = [name for name in defaults if conf.get(name, None) is None]
        try:
            for name in unset_keys:
                conf.set(name, defaults[name])
            # The query copies the session config on start, so the defaults can be unset afterwards.
            return writer.queryName(f"{warehouse.live.name}.{table}").start()
        finally:
            for name in unset_keys:
                conf.unset(name)
