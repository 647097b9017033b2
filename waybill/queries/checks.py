"""Integrity checks for the star schema as built and for the relationships between exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.model.exports import ORDER_ITEMS, ORDER_PAYMENTS
from waybill.plans.star import Star
from waybill.reports import integrity


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate or null primary keys in the seven star-schema tables."""
    return integrity.primary_key_violations(Star.from_exports(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Report customer, product, seller and date keys in the fact table with no dimension row."""
    return integrity.foreign_key_violations(Star.from_exports(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Count the nulls in each required column."""
    return integrity.null_violations(Star.from_exports(spark, folder))


def check_type_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values that exceed their column's length or numeric range."""
    return integrity.bound_violations(Star.from_exports(spark, folder))


def source_link_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the rows that each join between exports would drop or leave unmatched."""
    return integrity.link_audit(Star.from_exports(spark, folder))


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders whose payment total differs from their total item price plus freight."""
    star = Star.from_exports(spark, folder)
    return integrity.payment_reconciliation(
        star.staged(ORDER_ITEMS), star.staged(ORDER_PAYMENTS)
    )
