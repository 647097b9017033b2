"""String cleaning and numeric parsing."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

ZIP_WIDTH = 5

_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def quoted(name: str) -> str:
    """Quote an identifier so Spark treats its dots, spaces and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``F.trim`` removes only spaces.

    Nearly every value starts and ends with a printable ASCII character. A fast path for that case
    keeps the overhead negligible, whereas trimming every value would double the cost of a scan.
    """
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(b"!", b"~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def strip_zip_float_suffix(prefix: Column) -> Column:
    """Remove the ``.0`` suffix that float conversion adds to a zip prefix."""
    return F.substring_index(prefix, ".", 1)


def pad_zip(prefix: Column, width: int = ZIP_WIDTH) -> Column:
    """Left-pad a zip prefix with zeros. Longer values are never truncated."""
    digits = strip_zip_float_suffix(prefix)
    return F.when(F.length(digits) < width, F.lpad(digits, width, "0")).otherwise(
        digits
    )


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null.

    A number modulo infinity is itself if finite, and NaN otherwise. Unlike a ``when`` check, this
    references the expression once, which keeps the generated code for pushed-down filters small.
    """
    return F.nanvl(number % math.inf, F.lit(None).cast("double"))


def parse_number(text: Column) -> Column:
    """Parse trimmed text as a finite double; invalid values such as ``12,5`` become null.

    The regex rejects values that a plain cast would accept: ``nan``, ``inf``, ``1d`` and ``0x1p3``.
    """
    return F.when(text.rlike(_NUMBER_PATTERN), finite(text.try_cast("double")))


def parse_as(text: Column, data_type: str) -> Column:
    """Cast an untrimmed CSV field to the given SQL type; invalid values become null.

    Integers may be formatted as ``3.0``, which is how many tools export an integer column
    that contains nulls.
    """
    if data_type == "string":
        return text
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    if data_type in ("int", "bigint"):
        trimmed = F.regexp_replace(trimmed, r"\.0*\z", "")
    return F.coalesce(text.try_cast(data_type), trimmed.try_cast(data_type))
