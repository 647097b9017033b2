"""Audits for star schema constraint violations and rows that joins would silently drop."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions import measures
from waybill.model import exports
from waybill.model.exports import Export
from waybill.model.tables import FACT_ORDER_ITEMS, STAR_TABLES, Table
from waybill.operators import constraints
from waybill.operators.joins import union_all
from waybill.operators.reshape import aggregate_records, union_with_label
from waybill.plans.star import Star


def _check_all_tables(
    star: Star, check: Callable[[DataFrame, Table], DataFrame]
) -> DataFrame:
    return union_with_label(
        "table_name", {t.name: check(star.computed(t), t) for t in STAR_TABLES}
    )


def primary_key_violations(star: Star) -> DataFrame:
    """Return duplicate or null keys per table as ``key_text``, plus ``key_number`` if composite."""

    def find_violations(df: DataFrame, table: Table) -> DataFrame:
        first_key, *other_keys = map(F.col, table.key)
        return constraints.key_violations(df, table).select(
            first_key.cast("string").alias("key_text"),
            (other_keys[0] if other_keys else F.lit(None))
            .cast("bigint")
            .alias("key_number"),
            "row_count",
        )

    return _check_all_tables(star, find_violations)


def foreign_key_violations(star: Star) -> DataFrame:
    """Return the fact table's orphaned foreign keys, with affected row and order counts."""
    fact = star.computed(FACT_ORDER_ITEMS)
    return (
        constraints.foreign_key_violations(fact, FACT_ORDER_ITEMS, star.read)
        .groupBy("column_name", "missing_value")
        .agg(F.count("*").alias("row_count"), measures.orders())
    )


def null_violations(star: Star) -> DataFrame:
    """Count nulls in every required column."""
    return _check_all_tables(star, constraints.null_violations)


def bound_violations(star: Star) -> DataFrame:
    """Count values that exceed the length or range limit of each string or decimal column."""
    return _check_all_tables(star, constraints.bound_violations)


@dataclass(frozen=True)
class _SharedKey:
    """A join key's column name in each table, and the (source, target) links that use it."""

    columns: dict[Export, str]
    links: list[tuple[Export, Export]]

    @classmethod
    def one_way(cls, column: str, source: Export, target: Export) -> _SharedKey:
        return cls({source: column, target: column}, [(source, target)])


_ORDER_DETAILS = (exports.ORDER_ITEMS, exports.ORDER_PAYMENTS, exports.ORDER_REVIEWS)

_SHARED_KEYS = (
    _SharedKey(
        dict.fromkeys((exports.ORDERS, *_ORDER_DETAILS), "order_id"),
        [
            link
            for d in _ORDER_DETAILS
            for link in ((exports.ORDERS, d), (d, exports.ORDERS))
        ],
    ),
    _SharedKey.one_way("customer_id", exports.ORDERS, exports.CUSTOMERS),
    _SharedKey.one_way("product_id", exports.ORDER_ITEMS, exports.PRODUCTS),
    _SharedKey.one_way("seller_id", exports.ORDER_ITEMS, exports.SELLERS),
    _SharedKey.one_way(
        "product_category_name", exports.PRODUCTS, exports.CATEGORY_TRANSLATION
    ),
    _SharedKey(
        {
            exports.CUSTOMERS: "customer_zip_code_prefix",
            exports.SELLERS: "seller_zip_code_prefix",
            exports.GEOLOCATION: "geolocation_zip_code_prefix",
        },
        [
            (exports.CUSTOMERS, exports.GEOLOCATION),
            (exports.SELLERS, exports.GEOLOCATION),
        ],
    ),
)


def link_audit(star: Star) -> DataFrame:
    """Count rows with null or unmatched join keys for each relationship between staged tables.

    No join is needed: a single aggregation counts each table's rows per key value, which covers
    every relationship on that key.
    """

    def build_link_metrics(source: Export, target: Export) -> dict[str, object]:
        key = F.col("key")
        source_count = F.col(source.name)
        is_unmatched = key.isNotNull() & (source_count > 0) & (F.col(target.name) == 0)
        return {
            "from_table": source.name,
            "to_table": target.name,
            "row_count": measures.sum_or_zero(source_count),
            "null_keys": measures.sum_or_zero(F.when(key.isNull(), source_count)),
            "unmatched_rows": measures.sum_or_zero(F.when(is_unmatched, source_count)),
            "unmatched_keys": F.count_if(is_unmatched),
        }

    def audit_join_key(join_key: _SharedKey) -> DataFrame:
        keys_by_table = {
            export.name: star.staged(export).select(F.col(column).alias("key"))
            for export, column in join_key.columns.items()
        }
        count_exprs = (
            F.count_if(F.col("table") == name).alias(name) for name in keys_by_table
        )
        counts = (
            union_with_label("table", keys_by_table).groupBy("key").agg(*count_exprs)
        )
        return aggregate_records(
            counts, (build_link_metrics(*link) for link in join_key.links)
        )

    return union_all(map(audit_join_key, _SHARED_KEYS))


def payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Find orders that lack items or payments, or whose payments differ from price plus freight."""
    billed_amounts = items.select(
        "order_id",
        (F.zeroifnull("price") + F.zeroifnull("freight_value")).alias("billed"),
    )
    paid_amounts = payments.select(
        "order_id", F.zeroifnull("payment_value").alias("paid")
    )
    difference = (F.zeroifnull("paid") - F.zeroifnull("billed")).cast(
        measures.MONEY_TOTAL_TYPE
    )
    finding = (
        F.when(F.col("billed").isNull(), "no_items")
        .when(F.col("paid").isNull(), "no_payment")
        .when(difference > 0, "overpaid")
        .when(difference < 0, "underpaid")
    )
    return (
        billed_amounts.unionByName(paid_amounts, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            *(measures.sum_money(column).alias(column) for column in ("billed", "paid"))
        )
        .withColumn("difference", difference)
        .withColumn("finding", finding)
        .dropna(subset="finding")
    )
