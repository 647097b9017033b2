"""Folder-based table versioning, where the latest committed folder defines the current version.

``mode("overwrite")`` deletes a table before writing its replacement, so an interrupted write loses
data. Instead, each write goes to a new ``<number>-<token>`` folder and is committed by adding a
metadata file to it. Nothing is ever deleted. Only one writer per table is supported at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from waybill.sources.files import StoragePath

_METADATA_FILE = "_table.json"
_VERSION_FOLDER_PATTERN = re.compile(r"\d{10}-[0-9a-f]{8}")


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: the ``base`` folder plus later ``changes`` folders, merged on ``key``.

    ``batch`` is the ID of the last micro-batch appended by a stream.
    """

    base: str
    schema: StructType
    changes: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    batch: str | None = None

    @property
    def folder(self) -> str:
        """The version's latest folder, which contains its metadata file."""
        return (self.base, *self.changes)[-1]


class TableVersionStore:
    """Manages the version folders of a single table."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root

    def path(self, folder: str) -> str:
        return f"{self._root}/{folder}"

    def size(self, folder: str) -> int:
        return StoragePath(self._spark, self.path(folder)).size()

    def next_folder(self) -> str:
        """Generate a folder name that sorts after all existing ones, committed or not."""
        version_numbers = (int(folder.split("-")[0]) for folder in self._folders())
        return f"{max(version_numbers, default=0) + 1:010d}-{uuid.uuid4().hex[:8]}"

    def finish(self, version: TableVersion) -> None:
        """Commit ``version`` as the current version. Its data must already be written."""
        metadata = vars(version) | {"schema": version.schema.jsonValue()}
        self._marker(version.folder).create_text(json.dumps(metadata))

    def current(self) -> TableVersion | None:
        for folder in reversed(self._folders()):
            metadata_file = self._marker(folder)
            if metadata_file.exists():
                metadata = json.loads(metadata_file.read_text())
                schema = StructType.fromJson(metadata["schema"])
                changes = tuple(metadata["changes"])
                key = tuple(metadata["key"])
                return TableVersion(
                    metadata["base"], schema, changes, key, metadata["batch"]
                )
        return None

    def superseded(self) -> list[str]:
        """Return the paths of older folders that the current version doesn't reference."""
        current = self.current()
        older_folders = (
            folder for folder in self._folders() if current and folder < current.folder
        )
        return [
            self.path(folder)
            for folder in older_folders
            if folder not in (current.base, *current.changes)
        ]

    def _folders(self) -> list[str]:
        return list(
            filter(
                _VERSION_FOLDER_PATTERN.fullmatch,
                StoragePath(self._spark, self._root).subfolders(),
            )
        )

    def _marker(self, folder: str) -> StoragePath:
        return StoragePath(self._spark, f"{self.path(folder)}/{_METADATA_FILE}")
