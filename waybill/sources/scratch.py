"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waybill.sources.files import StoragePath, escape_glob_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_roots: dict[tuple[str, str | None], str] = {}
_scratch_roots_lock = threading.Lock()
_temporary_tables: ContextVar[list[str] | None] = ContextVar(
    "temporary_tables", default=None
)


def _resolve_shared_folder(spark: SparkSession, configured: str | None) -> str:
    if configured:
        return configured
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def allocate_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Name an unused folder under ``spark.checkpoint.dir``. It goes when the application ends."""
    sc = spark.sparkContext
    configured = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    cache_key = (sc.applicationId, configured)
    with _scratch_roots_lock:
        if cache_key not in _scratch_roots:
            shared_folder = StoragePath(
                spark, _resolve_shared_folder(spark, configured)
            )
            _scratch_roots[cache_key] = shared_folder.temporary_child("waybill")
    return f"{_scratch_roots[cache_key]}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(
    rows: DataFrame, *, lasting: bool = False, codec: str | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage like ``checkpoint()``, but also allows downstream column pruning and
    gives the planner an accurate size for broadcast decisions. With ``lasting``, the table outlives
    the enclosing ``temporary_tables`` block. ``codec`` defaults to the session's compression codec.
    """
    spark = rows.sparkSession
    path = allocate_scratch_folder(spark, "rows")
    writer = rows.write.option("compression", codec) if codec else rows.write
    writer.parquet(path)
    if not lasting and (temp_paths := _temporary_tables.get()) is not None:
        temp_paths.append(path)
    return spark.read.schema(rows.schema).parquet(escape_glob_path(path))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that this thread materialized inside the block."""
    temp_paths: list[str] = []
    token = _temporary_tables.set(temp_paths)
    try:
        yield
    finally:
        _temporary_tables.reset(token)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, temp_paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for reuse within the block, giving the planner an accurate size.

    Partitions on a lost executor are recomputed. The DataFrame is unpersisted on exit, so this is
    safe to use in every micro-batch of a long-running stream.
    """
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Convert a few Python rows to a local relation that can be read without Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
