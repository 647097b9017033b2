"""Sort keys for use inside aggregates, where a sort direction can't be specified."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last_sort_key(*columns: Column) -> Column:
    """Build a struct that sorts by each column in order, ascending with nulls last."""
    pairs = (
        (column.isNull().alias(f"_is_null_{n}"), column)
        for n, column in enumerate(columns)
    )
    return F.struct(*(field for pair in pairs for field in pair))
