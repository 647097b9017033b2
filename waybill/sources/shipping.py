"""Distribute the library to executors so that it doesn't have to be installed on them."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from waybill.sources.files import StoragePath
from waybill.sources.scratch import allocate_scratch_folder

_distributed_apps: set[str] = set()
_distribution_lock = threading.Lock()


def distribute_library(spark: SparkSession) -> None:
    """Make the library importable on all executors, including those added later."""
    sc = spark.sparkContext
    with _distribution_lock:
        if sc.applicationId in _distributed_apps:
            return
        package = Path(__file__).parents[1]
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w", strict_timestamps=False) as zip_file:
            for source in package.rglob("*.py"):
                zip_file.write(source, source.relative_to(package.parent))
        target = StoragePath(
            spark, f"{allocate_scratch_folder(spark, 'code')}/{package.name}-tasks.zip"
        )
        target.create(archive.getvalue())
        sc.addPyFile(target.url)
        _distributed_apps.add(sc.applicationId)
