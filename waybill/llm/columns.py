"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column_name), F.lit(""))


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost, non-overlapping matches of a regex pattern."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def word_count(column_name: str = "text") -> Column:
    """Count the words in a text column, returning 0 for null."""
    return F.size(matches(text_or_empty(column_name), WORD_PATTERN)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``.

    Spark does not eliminate common subexpressions inside a lambda, so an array indexed there would
    otherwise be recomputed for each of its elements.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indices(count: Column, step: int = 1) -> Column:
    """Return ``range(0, count, step)`` as an array, empty unless ``count`` is positive."""
    sequence = F.sequence(F.lit(0), count - 1, F.lit(step))
    return F.when(count > 0, sequence).otherwise(F.array().cast("array<int>"))


def is_held_out(num_folds: int = 5) -> Column:
    """Return whether a document is in the holdout fold. Documents with a null id always are."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == 0, F.lit(True)
    )


def get_unused_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate
