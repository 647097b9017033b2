"""Read and write CSV exports: UTF-8, comma-delimited, with a header and quotes escaped by doubling.

A "file" may also be a directory of part files that each start with the same header.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.text import parse_as, quoted
from waybill.model.exports import Export
from waybill.session import run_in_parallel
from waybill.sources.csv_records import BLOCK_BYTES, read_records
from waybill.sources.files import (
    BATCH_BYTES,
    StoragePath,
    create_file_stream_reader,
    escape_glob_path,
)

# Values read as null, whether quoted or not, in addition to the empty string.
MISSING_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_QUOTED_TEXT_PATTERN = r'"((?:[^"]++|"")*+)"'
_FIELD_PATTERN = rf"\G((?:{_QUOTED_TEXT_PATTERN})?[^,]*+),"


def write_csv(df: DataFrame, path: str, codec: str | None = None) -> None:
    """Write a new directory of CSV part files, with values untrimmed and nulls as empty fields."""
    df.write.options(**_CSV_OPTIONS, header=True, lineSep="\n").csv(
        path, compression=codec
    )


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    missing_markers: Sequence[str] = MISSING_MARKERS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read one or more CSV files as string columns named by the header; missing values become null.

    Each task reads ``block_bytes``, which does not affect the result. Lines may end in LF or CRLF,
    and line breaks in quoted fields are preserved. A quote in the middle of a field is a literal.
    Rows with too few fields are padded with nulls. No data is dropped silently: a row with too many
    fields, an unclosed quote or a part file with a mismatched header raises an error.
    """
    paths = [path] if isinstance(path, str) else path
    entries = (
        entry
        for input_path in paths
        for entry in StoragePath(spark, input_path).entries()
    )
    part_files = [entry for entry in entries if entry.size and not entry.is_folder]
    if not part_files:
        raise ValueError(f"{path} has no header line")
    header = (
        spark.read.text(escape_glob_path(part_files[0].path), lineSep="\n")
        .first()
        .value
    )
    names = next(csv.reader([header]))

    record, fields = F.col("record"), F.col("fields")
    quoted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    split_fields = F.when(record.contains('"'), quoted_fields).otherwise(
        F.split(record, ",")
    )
    error_prefix = F.lit(f"a row of {paths[0]} has more than its {len(names)} fields: ")
    size_check = F.when(
        F.size(fields) > len(names), F.raise_error(F.concat(error_prefix, record))
    )
    # Using explode evaluates the split once per row, regardless of later filters or projections.
    fields_df = read_records(spark, part_files, header, block_bytes).select(
        "record", F.explode(F.array(split_fields)).alias("fields")
    )
    values = (
        _unquote(F.get(size_check.otherwise(fields), index))
        for index in range(len(names))
    )
    return _nullify_missing_values(
        fields_df.select(*values).toDF(*names), missing_markers
    )


def read_csv_export(
    spark: SparkSession, path: str | Sequence[str], export: Export
) -> DataFrame:
    """Read an export and cast it to its declared schema, matching columns by header name."""
    raw_df = read_csv(spark, path)
    if missing_columns := [
        column for column in export.columns if column not in raw_df.columns
    ]:
        raise ValueError(f"{path} lacks the columns {missing_columns}")
    return _cast_to_export_schema(raw_df, export)


def read_csv_folder(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read every ``*.csv`` in ``folder``, keyed by file name without the extension."""
    entries = StoragePath(spark, folder).entries()
    files = [entry for entry in entries if entry.name.lower().endswith(".csv")]
    if not files:
        raise FileNotFoundError(f"there is no CSV file in {folder}")
    tables = run_in_parallel(spark, lambda file: read_csv(spark, file.path), files)
    return {
        file.name[: -len(".csv")]: df for file, df in zip(files, tables, strict=True)
    }


def stream_csv_paths(
    spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the ``path`` of each non-empty ``*.csv`` file that arrives anywhere under ``folder``.

    Pass each micro-batch to ``read_csv_export`` to get the same rows as a batch load and to split
    large files across tasks.
    """
    schema = "path string, modificationTime timestamp, length long, content binary"
    reader = create_file_stream_reader(spark, schema, batch_bytes).format("binaryFile")
    reader = reader.options(recursiveFileLookup=True, pathGlobFilter="*.{csv,CSV}")
    return reader.load(escape_glob_path(folder)).filter("length > 0").select("path")


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(field, f"^{_QUOTED_TEXT_PATTERN}", "$1"),
        F.lit('""'),
        F.lit('"'),
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _nullify_missing_values(
    raw_df: DataFrame, missing_markers: Sequence[str]
) -> DataFrame:
    marker_literals = [F.lit(marker) for marker in ("", *missing_markers)]
    fields = {name: F.col(quoted(name)) for name in raw_df.columns}
    return raw_df.withColumns(
        {
            name: F.when(~field.isin(marker_literals), field)
            for name, field in fields.items()
        }
    )


def _cast_to_export_schema(raw_df: DataFrame, export: Export) -> DataFrame:
    return raw_df.select(
        *(
            parse_as(F.col(column), dtype).alias(column)
            for column, dtype in export.columns.items()
        )
    )
