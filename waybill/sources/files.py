"""File listing, file streaming and marker file utilities for Hadoop-compatible file systems."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# Approximate micro-batch size when processing a backlog. Limits the work lost on interruption.
BATCH_BYTES = 16 * 2**30

# Codec for warehouse tables. They mostly contain random string IDs, which Snappy can't compress.
TABLE_CODEC = "zstd"


def create_file_stream_reader(
    spark: SparkSession, schema: str, batch_bytes: int
) -> DataStreamReader:
    """Create a file stream reader with effectively no file age limit.

    By default, Spark skips files more than a week older than the newest file.
    """
    reader = spark.readStream.schema(schema)
    return reader.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


@dataclass(frozen=True)
class FileEntry:
    """A file or folder. ``size`` is in bytes and is undefined for folders."""

    path: str
    size: int
    is_folder: bool

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]


class StoragePath:
    """A path or URL with file system operations that DataFrame readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def url(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._system.getContentSummary(self._path).getLength()

    def entries(self) -> list[FileEntry]:
        """List the folder's entries (or the file itself), sorted by name and excluding hidden ones."""
        if not self.exists():
            raise FileNotFoundError(f"{self.url} doesn't exist")
        all_entries = (
            FileEntry(
                status.getPath().toString(), status.getLen(), status.isDirectory()
            )
            for status in self._system.listStatus(self._path)
        )
        visible_entries = (
            entry for entry in all_entries if not entry.name.startswith(("_", "."))
        )
        return sorted(visible_entries, key=lambda entry: entry.name)

    def subfolders(self) -> list[str]:
        """Return the sorted subfolder names, or an empty list if the path doesn't exist."""
        return (
            [entry.name for entry in self.entries() if entry.is_folder]
            if self.exists()
            else []
        )

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Atomically create a new file by writing a temporary file and renaming it."""
        if self.exists():
            raise FileExistsError(self.url)
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path):
            raise OSError(f"could not create {self.url}")

    def temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = self._path.suffix(f"/{prefix}-{uuid.uuid4().hex}")
        if not self._system.mkdirs(child):
            raise OSError(f"could not create a folder in {self.url}")
        self._system.deleteOnExit(child)
        return self._system.makeQualified(child).toString()
