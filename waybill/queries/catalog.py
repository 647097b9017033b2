"""Registry for looking up predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from waybill.queries import (
    checks,
    delivery,
    loads,
    predictions,
    profiles,
    reviews,
    sales,
    staging,
    star_schema,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    profiles,
    staging,
    star_schema,
    checks,
    sales,
    delivery,
    reviews,
    predictions,
    loads,
    streams,
)


def queries_of(module: ModuleType) -> dict[str, Query]:
    """Return the public query functions defined in a module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_queries() -> dict[str, Query]:
    """Return all predefined queries, keyed by name."""
    return {
        name: query for module in MODULES for name, query in queries_of(module).items()
    }
