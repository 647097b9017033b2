"""Versioned Parquet tables with atomic writes, exposed through catalog views.

Each write creates a new table version and then points the catalog view at it. Readers get snapshot
isolation: they never see a partial write, and a DataFrame stays pinned to the version it was
created from.
"""

from __future__ import annotations

import threading
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waybill.functions.text import quoted
from waybill.operators.sieve import bloom_split_by_key
from waybill.sources.files import StoragePath, escape_glob_path
from waybill.sources.layout import TableLayout
from waybill.sources.scratch import held
from waybill.sources.versions import TableVersion, TableVersionStore

# Compaction thresholds for ``tidy``: the change-to-base size ratio that triggers a full compaction,
# and the number of change folders at which they are consolidated into one.
COMPACT_AT = 0.25
MAX_CHANGE_FOLDERS = 32

# Change rows are ordered by the name of the folder they were first written to. Each merged key also
# gets a tombstone row, which deletes that key's rows from the base and from all earlier changes.
_WRITTEN, _HIDES_KEY = "_written", "_hides_key"


class Namespace:
    """A catalog database and the folder that stores its tables."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        root: str,
        layouts: Mapping[str, TableLayout] | None = None,
    ) -> None:
        self.spark = spark
        self.name = name
        self.root = StoragePath(spark, root).url
        self._layouts = layouts or {}
        self._creating = threading.Lock()

    def catalog_name(self, table: str) -> str:
        """Return the table's quoted, database-qualified name for use in SQL."""
        return f"{quoted(self.name)}.{quoted(table)}"

    def exists(self, table: str) -> bool:
        return self._versions(table).current() is not None

    def tables(self) -> list[str]:
        return list(
            filter(self.exists, StoragePath(self.spark, self.root).subfolders())
        )

    def location(self, table: str) -> str:
        """Return the folder path of the table's current version."""
        return self._versions(table).path(self._current(table).folder)

    def read(self, table: str) -> DataFrame:
        """Read a snapshot of the table. Later writes don't affect the returned DataFrame."""
        version = self._current(table)
        base_df = self._scan(table, [version.base], version.schema)
        if not version.changes:
            return base_df
        changes_df = self._changes(table, version)
        upserts_df = changes_df.filter(~F.col(_HIDES_KEY))
        if key := list(version.key):
            tombstones_df = (
                changes_df.filter(_HIDES_KEY)
                .groupBy(key)
                .agg(F.max(_WRITTEN).alias("_before"))
            )
            # Join only the rows that may match a tombstone to avoid shuffling the whole table.
            candidates_df, unchanged_df = bloom_split_by_key(
                base_df, changes_df.filter(_HIDES_KEY), key
            )
            base_df = unchanged_df.unionByName(
                candidates_df.join(tombstones_df, key, "left_anti")
            )
            is_superseded = F.coalesce(F.col(_WRITTEN) < F.col("_before"), F.lit(False))
            upserts_df = upserts_df.join(tombstones_df, key, "left").filter(
                ~is_superseded
            )
        return base_df.union(upserts_df.select(*map(quoted, base_df.columns)))

    def lookup(self, table: str, column: str, value: object) -> DataFrame:
        """Return the rows where ``column`` equals ``value``, using the layout for data skipping."""
        return self.read(table).filter(self._layout(table).matches(column, value))

    def replace(self, table: str, rows: DataFrame) -> None:
        """Overwrite a table's data and schema."""
        layout = self._layout(table)
        versions = self._versions(table)
        output_df = layout.extend(rows)
        folder = versions.next_folder()
        layout.write(output_df, versions.path(folder))
        previous = versions.current()
        self._publish(
            table,
            TableVersion(folder, output_df.schema, batch=previous and previous.batch),
        )

    def merge(
        self,
        table: str,
        key: Sequence[str],
        rows: DataFrame,
        keys: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows``, replacing all stored rows that match ``keys``. Keys must not be null.

        ``keys`` defaults to the keys in ``rows``; a key with no replacement rows is deleted. This
        is merge-on-read: only the new rows and tombstones are written, and ``read`` and the catalog
        view resolve each key to its latest rows. The operation is idempotent.
        """
        if not self.exists(table):
            self.replace(table, rows)
            return
        if self._current(table).key not in ((), tuple(key)):
            self.compact(table)
        with held(rows if keys is None else keys) as keys_df:
            self._add_changes(
                table, rows, keys_df.select(*key).distinct(), key=tuple(key)
            )

    def append(self, table: str, rows: DataFrame, batch: str) -> None:
        """Append a micro-batch, skipping the write if ``batch`` is the last committed batch ID."""
        if not self.exists(table):
            self.replace(table, rows.limit(0))
        if self._current(table).batch == batch:
            self.define_view(table, self._query(table, self._current(table)))
        else:
            self._add_changes(table, rows, None, batch=batch)

    def compact(self, table: str) -> None:
        """Rewrite the table with its changes applied so that reads need no join."""
        if self._current(table).changes:
            self.replace(table, self.read(table))

    def tidy(self, table: str) -> None:
        """Compact the table or its changes as needed to keep reads fast. Usually a no-op."""
        versions = self._versions(table)
        current = self._current(table)
        if len(current.changes) < 2:
            return
        if sum(map(versions.size, current.changes)) > COMPACT_AT * versions.size(
            current.base
        ):
            self.compact(table)
        elif len(current.changes) >= MAX_CHANGE_FOLDERS:
            folder = versions.next_folder()
            TableLayout().write(self._changes(table, current), versions.path(folder))
            self._publish(table, replace(current, changes=(folder,)))

    def superseded(self) -> list[str]:
        """List obsolete version folders. They are safe to delete once no reader is using them."""
        return [
            path
            for table in self.tables()
            for path in self._versions(table).superseded()
        ]

    def define_view(self, name: str, query: str) -> None:
        """Create or replace a view, creating the database if needed."""
        escaped_root = self.root.replace("\\", "\\\\").replace("'", "\\'")
        with self._creating:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quoted(self.name)} LOCATION '{escaped_root}'"
            )
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.catalog_name(name)} AS {query}")

    def attach(self) -> None:
        """Register all stored tables in the catalog. Required for sessions without a metastore."""
        for table in self.tables():
            self.define_view(table, self._query(table, self._current(table)))

    def _layout(self, table: str) -> TableLayout:
        return self._layouts.get(table, TableLayout())

    def _versions(self, table: str) -> TableVersionStore:
        return TableVersionStore(self.spark, f"{self.root}/{table}")

    def _current(self, table: str) -> TableVersion:
        version = self._versions(table).current()
        if version is None:
            raise FileNotFoundError(f"there is no table {table} in {self.root}")
        return version

    def _publish(self, table: str, version: TableVersion) -> None:
        self._versions(table).finish(version)
        self.define_view(table, self._query(table, version))

    def _add_changes(
        self,
        table: str,
        rows: DataFrame,
        tombstone_keys: DataFrame | None,
        **metadata: object,
    ) -> None:
        versions = self._versions(table)
        current = self._current(table)
        folder = versions.next_folder()
        upserts_df = self._layout(table).extend(rows).to(current.schema.toNullable())
        changes_df = upserts_df.withColumn(_HIDES_KEY, F.lit(False))
        if tombstone_keys is not None:
            tombstones_df = tombstone_keys.withColumn(_HIDES_KEY, F.lit(True))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        TableLayout().write(
            changes_df.withColumn(_WRITTEN, F.lit(folder)), versions.path(folder)
        )
        self._publish(
            table, replace(current, changes=(*current.changes, folder), **metadata)
        )

    def _files(self, table: str, folders: Sequence[str]) -> str:
        """Build a glob pattern that matches the given folders of a table."""
        folder_glob = folders[0] if len(folders) == 1 else f"{{{','.join(folders)}}}"
        return f"{escape_glob_path(f'{self.root}/{table}')}/{folder_glob}"

    def _scan(
        self, table: str, folders: Sequence[str], schema: StructType
    ) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._files(table, folders))

    def _changes(self, table: str, version: TableVersion) -> DataFrame:
        schema = (
            StructType(list(version.schema))
            .add(_HIDES_KEY, "boolean")
            .add(_WRITTEN, "string")
        )
        return self._scan(table, version.changes, schema)

    def _query(self, table: str, version: TableVersion) -> str:
        """Build the SQL equivalent of ``read`` for the catalog view."""
        columns = ", ".join(map(quoted, version.schema.names))
        base_sql = f"SELECT {columns} FROM parquet.{quoted(self._files(table, [version.base]))}"
        if not version.changes:
            return base_sql
        changes = f"parquet.{quoted(self._files(table, version.changes))}"
        if not version.key:
            return f"{base_sql} UNION ALL SELECT {columns} FROM {changes}"
        key = ", ".join(map(quoted, version.key))
        tombstones_sql = f"SELECT {key}, max({_WRITTEN}) AS _before FROM {changes} WHERE {_HIDES_KEY}"
        return f"""
            {base_sql} ANTI JOIN ({tombstones_sql} GROUP BY {key}) USING ({key})
            UNION ALL
            SELECT {columns} FROM {changes} LEFT JOIN ({tombstones_sql} GROUP BY {key}) USING ({key})
            WHERE NOT {_HIDES_KEY} AND ({_WRITTEN} < _before) IS NOT TRUE
        """
