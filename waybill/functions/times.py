"""Helpers for timezone-naive timestamps. Results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)?\z"


def parse_time(text: Column) -> Column:
    """Parse trimmed ``YYYY-MM-DD``, with an optional ``HH:MM:SS`` after a space or ``T``.

    Other formats and invalid dates become null. The regex rejects values that a plain cast would
    accept, such as a year on its own or a time zone offset.
    """
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def whole_days_between(start: Column, end: Column) -> Column:
    """Count the whole 24-hour periods from ``start`` to ``end``, truncated toward zero.

    ``datediff`` counts date boundaries and ``timestampdiff`` is affected by DST, so neither works.
    """
    return F.extract(F.lit("DAY"), end - start)


def date_key(timestamp: Column) -> Column:
    """Return the date as a YYYYMMDD integer key."""
    return (
        F.year(timestamp) * 10000 + F.month(timestamp) * 100 + F.dayofmonth(timestamp)
    )


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(timestamp.cast("date"), "month")
