"""Query-based validation of primary keys, foreign keys, required columns and type limits.

Parquet enforces none of these constraints. The checks take rows *before* ``conform_to_schema``
narrows their numeric types, so that an overflow can be distinguished from a missing value.
``read_parent`` returns a parent table's DataFrame by name.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.model.tables import Field, ForeignKey, Table
from waybill.operators.joins import mark_matches
from waybill.operators.reshape import aggregate_records, explode_records
from waybill.operators.sieve import bloom_split
from waybill.sources.files import TABLE_CODEC
from waybill.sources.scratch import materialize

ParentReader = Callable[[str], DataFrame]


class ValidationResult(NamedTuple):
    """Deduplicated ``rows`` with their violations; ``built`` is the count before deduplication."""

    rows: DataFrame
    built: int


def _cast_to_declared_type(field: Field) -> Column:
    column = F.col(field.name)
    return column.try_cast(field.type) if field.is_decimal else column.cast(field.type)


def conform_to_schema(
    rows: DataFrame, table: Table, *extra_columns: Column | str
) -> DataFrame:
    """Select the table's columns, cast to their declared types. Decimal overflows become null."""
    dtypes = dict(rows.dtypes)
    typed_columns = (
        (
            field.name
            if dtypes[field.name] == field.type
            else _cast_to_declared_type(field).alias(field.name)
        )
        for field in table.fields
    )
    return rows.select(*typed_columns, *extra_columns)


def _null_checks(table: Table) -> dict[Field, Column]:
    return {
        field: _cast_to_declared_type(field).isNull()
        for field in table.fields
        if field.required
    }


def _bound_checks(table: Table) -> dict[Field, Column]:
    checks = {}
    for field in table.fields:
        if field.max_length is not None:
            checks[field] = F.length(field.name) > field.max_length
        elif field.is_decimal:
            checks[field] = (
                F.col(field.name).isNotNull() & _cast_to_declared_type(field).isNull()
            )
    return checks


def _parent_flag_name(column: str) -> str:
    return f"_found_{column}"


def _parent_keys(foreign_key: ForeignKey, read_parent: ParentReader) -> DataFrame:
    parent = foreign_key.parent
    return read_parent(parent.name).select(*parent.key).toDF(foreign_key.column)


def mark_parent_matches(
    rows: DataFrame, table: Table, read_parent: ParentReader
) -> DataFrame:
    """Add a flag per foreign key indicating whether the value exists in the parent table."""
    for foreign_key in table.foreign_keys:
        rows = mark_matches(
            rows,
            _parent_keys(foreign_key, read_parent),
            _parent_flag_name(foreign_key.column),
        )
    return rows


def _orphan_checks(table: Table) -> dict[str, Column]:
    columns = (foreign_key.column for foreign_key in table.foreign_keys)
    return {
        column: F.col(column).isNotNull() & ~F.col(_parent_flag_name(column))
        for column in columns
    }


def key_violations(rows: DataFrame, table: Table) -> DataFrame:
    """Return the primary keys that are duplicated or contain a null, with their ``row_count``."""
    has_null = reduce(or_, (F.col(column).isNull() for column in table.key))
    counts = rows.groupBy(*table.key).agg(F.count("*").alias("row_count"))
    return counts.filter((F.col("row_count") > 1) | has_null)


def foreign_key_violations(
    rows: DataFrame, table: Table, read_parent: ParentReader
) -> DataFrame:
    """Return the primary key, ``column_name`` and ``missing_value`` per foreign key violation."""
    checks = _orphan_checks(table)
    violations = (
        {
            "column_name": column,
            "missing_value": F.when(check, F.col(column).cast("string")),
        }
        for column, check in checks.items()
    )
    orphans = mark_parent_matches(rows, table, read_parent).filter(
        reduce(or_, checks.values())
    )
    return orphans.select(*table.key, explode_records(*violations)).dropna(
        subset="missing_value"
    )


def null_violations(rows: DataFrame, table: Table) -> DataFrame:
    """Return the ``null_count`` of each required column."""
    return aggregate_records(
        rows,
        (
            {"column_name": field.name, "null_count": F.count_if(check)}
            for field, check in _null_checks(table).items()
        ),
    )


def bound_violations(rows: DataFrame, table: Table) -> DataFrame:
    """Count the values that exceed the length or precision of each string or decimal column."""
    return aggregate_records(
        rows,
        (
            {
                "column_name": field.name,
                "max_length": F.lit(field.max_length).cast("int"),
                "violations": F.count_if(check),
            }
            for field, check in _bound_checks(table).items()
        ),
    )


def _with_row_violations(rows: DataFrame, table: Table) -> DataFrame:
    """Conform the rows to the schema and add their row-level violations as ``reasons``."""
    checks = {
        f"null:{field.name}": check for field, check in _null_checks(table).items()
    }
    checks |= {
        f"too_large:{field.name}": check
        for field, check in _bound_checks(table).items()
    }
    reasons = F.concat_ws(" ", *(F.when(check, name) for name, check in checks.items()))
    return conform_to_schema(rows, table, reasons.alias("reasons"))


def _find_suspect_keys(
    rows: DataFrame, table: Table, read_parent: ParentReader
) -> DataFrame:
    """Return each duplicated primary key ``_hash``, and each orphaned foreign key with its hash."""
    counts = rows.groupBy(F.xxhash64(*table.key).alias("_hash")).count()
    suspect_keys = counts.filter(F.col("count") > 1).select("_hash")
    for foreign_key in table.foreign_keys:
        column = foreign_key.column
        child_keys = rows.select(column).filter(F.col(column).isNotNull()).distinct()
        parent_keys = (
            _parent_keys(foreign_key, read_parent)
            .distinct()
            .withColumn("_known", F.lit(True))
        )
        # Avoid an anti join: Spark may push it below the distinct and shuffle all of a hot key's rows.
        orphans = child_keys.join(parent_keys, column, "left").filter(
            F.col("_known").isNull()
        )
        hashed = orphans.select(column, F.xxhash64(column).alias("_hash"))
        suspect_keys = suspect_keys.unionByName(hashed, allowMissingColumns=True)
    return suspect_keys


def _validate_suspect_rows(
    suspect_rows: DataFrame, table: Table, suspect_keys: DataFrame
) -> DataFrame:
    """Deduplicate, then add cross-row violations. The input must include all rows of its keys."""

    def append_reason(rows: DataFrame, keys: DataFrame, reason: str) -> DataFrame:
        reasons = F.trim(F.concat_ws(" ", "reasons", F.when(F.col("_blamed"), reason)))
        return (
            mark_matches(rows, keys, "_blamed")
            .withColumn("reasons", reasons)
            .drop("_blamed")
        )

    deduplicated = suspect_rows.groupBy(*table.columns, "reasons").agg(
        F.count("*").alias("copies")
    )
    for column in (foreign_key.column for foreign_key in table.foreign_keys):
        deduplicated = append_reason(
            deduplicated, suspect_keys.select(column), f"no_parent:{column}"
        )
    # Wrap the key for a null-safe join: the struct is never null and its null fields compare equal.
    key = F.struct(*table.key).alias("_key")
    deduplicated = materialize(deduplicated, codec=TABLE_CODEC)
    duplicate_keys = (
        deduplicated.groupBy(*table.key)
        .agg(F.count("*").alias("_rows"))
        .filter("_rows > 1")
    )
    return append_reason(
        deduplicated.select("*", key), duplicate_keys.select(key), "shared_key"
    )


def validate_constraints(
    rows: DataFrame, table: Table, read_parent: ParentReader
) -> ValidationResult:
    """Validate each row against every constraint. The input is evaluated once, eagerly.

    The result contains the deduplicated, conformed rows with ``copies``, the occurrence count, and
    ``reasons``, a space-separated list of violations that is empty for a valid row:
    ``null:<column>``, ``too_large:<column>``, ``no_parent:<column>`` and ``shared_key``.

    Duplicate and orphaned keys are detected from the key columns alone. A Bloom filter selects the
    rows that may be affected, and only those are shuffled and compared in full, regardless of the
    parent tables' size. A window would shuffle every row and put all rows of a hot key in one task.
    """
    materialized = materialize(_with_row_violations(rows, table), codec=TABLE_CODEC)
    suspect_keys = materialize(_find_suspect_keys(materialized, table, read_parent))
    hashes = [
        F.xxhash64(*table.key),
        *(F.xxhash64(key.column) for key in table.foreign_keys),
    ]
    suspect_rows, other_rows = bloom_split(
        materialized, hashes, suspect_keys.select("_hash")
    )

    columns = [*table.columns, "copies", "reasons"]
    unique_rows = other_rows.withColumn("copies", F.lit(1)).select(columns)
    return ValidationResult(
        unique_rows.union(
            _validate_suspect_rows(suspect_rows, table, suspect_keys).select(columns)
        ),
        materialized.count(),
    )


def valid_rows(result: ValidationResult) -> DataFrame:
    """Return the rows that passed validation, with only the table's columns."""
    return result.rows.filter("reasons = ''").drop("copies", "reasons")


def rejected_rows(result: ValidationResult) -> DataFrame:
    """Return the rows that failed validation, with ``reasons`` as an array."""
    return result.rows.filter("reasons != ''").withColumn(
        "reasons", F.split("reasons", " ")
    )
