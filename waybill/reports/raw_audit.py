"""Data quality audit of the raw exports, before any cleaning."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.logistics import (
    CANCELED_WITH_ARRIVAL,
    DELIVERED_WITHOUT_ARRIVAL,
    status_anomaly,
)
from waybill.functions.measures import sum_or_zero
from waybill.functions.text import ZIP_WIDTH, strip, strip_zip_float_suffix
from waybill.functions.times import parse_time
from waybill.model import exports
from waybill.operators import profiling
from waybill.operators.outliers import fence_limits
from waybill.operators.reshape import aggregate_records, union_with_label

# The expected unique key column, for the tables that have one.
ID_COLUMNS = {
    exports.CUSTOMERS: "customer_id",
    exports.ORDERS: "order_id",
    exports.PRODUCTS: "product_id",
    exports.SELLERS: "seller_id",
}

# Numeric columns, including those stored as strings.
NUMERIC_COLUMNS = {
    exports.CUSTOMERS: ("customer_zip_code_prefix",),
    exports.ORDER_ITEMS: ("order_item_id", "price", "freight_value"),
    exports.ORDER_PAYMENTS: (
        "payment_sequential",
        "payment_installments",
        "payment_value",
    ),
    exports.ORDER_REVIEWS: ("review_score",),
    exports.PRODUCTS: exports.LISTING_METRIC_COLUMNS + exports.PACKAGE_SIZE_COLUMNS,
    exports.GEOLOCATION: (
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
    ),
}

_CREATED = "review_creation_date"
_ANSWERED = "review_answer_timestamp"

AuditChecks = Callable[[DataFrame], dict[str, Column]]


def parse_raw_time(name: str) -> Column:
    """Trim a raw string column and parse it as a timestamp."""
    return parse_time(strip(F.col(name)))


def status_anomalies(orders: DataFrame) -> DataFrame:
    """Count rows and distinct orders delivered without a delivery date, or canceled with one."""
    anomalies = orders.select(status_anomaly().alias("label"), "order_id").dropna(
        subset="label"
    )
    return aggregate_records(
        anomalies.groupBy("label", "order_id").count(),
        (
            {
                "anomaly": label,
                "row_count": sum_or_zero(
                    F.when(F.col("label") == label, F.col("count"))
                ),
                "orders": F.count_if(F.col("label") == label),
            }
            for label in (DELIVERED_WITHOUT_ARRIVAL, CANCELED_WITH_ARRIVAL)
        ),
    )


def reviews_answered_early(reviews: DataFrame) -> DataFrame:
    """Return the reviews that were answered strictly before they were created."""
    parsed_df = reviews.select(
        "review_id", *(parse_raw_time(c).alias(c) for c in (_CREATED, _ANSWERED))
    )
    return profiling.chronology_violations(parsed_df, _CREATED, _ANSWERED)


def _order_checks(_: DataFrame) -> dict[str, Column]:
    return {
        "delivered_without_arrival": status_anomaly() == DELIVERED_WITHOUT_ARRIVAL,
        "canceled_with_arrival": status_anomaly() == CANCELED_WITH_ARRIVAL,
    }


def _review_checks(_: DataFrame) -> dict[str, Column]:
    return {
        "answered_before_created": parse_raw_time(_ANSWERED) < parse_raw_time(_CREATED),
        "no_title": F.col("review_comment_title").isNull(),
        "no_message": F.col("review_comment_message").isNull(),
    }


def _product_checks(products: DataFrame) -> dict[str, Column]:
    sizes = profiling.as_numbers(products, exports.PACKAGE_SIZE_COLUMNS)
    outlier_bounds = fence_limits(products, sizes)
    outlier_flags = (
        ~sizes[name].between(*bounds) for name, bounds in outlier_bounds.items()
    )
    return {
        "no_category": F.col("product_category_name").isNull(),
        "no_weight": F.col("product_weight_g").isNull(),
        "size_outlier": reduce(or_, outlier_flags, F.lit(False)),
    }


def _zip_checks(column: str) -> AuditChecks:
    return lambda _: {
        "short_zip": F.length(strip_zip_float_suffix(strip(F.col(column)))) < ZIP_WIDTH
    }


_AUDIT_CHECKS: dict[exports.Export, AuditChecks] = {
    exports.ORDERS: _order_checks,
    exports.ORDER_REVIEWS: _review_checks,
    exports.PRODUCTS: _product_checks,
    exports.CUSTOMERS: _zip_checks("customer_zip_code_prefix"),
    exports.SELLERS: _zip_checks("seller_zip_code_prefix"),
    exports.GEOLOCATION: _zip_checks("geolocation_zip_code_prefix"),
}


def _audit_table(df: DataFrame) -> DataFrame:
    export = next(
        (e for e in exports.EXPORTS if set(e.columns) == set(df.columns)), None
    )
    checks = {
        "rows": F.lit(True),
        "has_null": reduce(
            or_, (profiling.is_missing(df, name) for name in df.columns)
        ),
        **(_AUDIT_CHECKS[export](df) if export in _AUDIT_CHECKS else {}),
    }
    counts = aggregate_records(
        df,
        (
            {"finding": name, "row_count": F.count_if(check)}
            for name, check in checks.items()
        ),
    )
    if export not in ID_COLUMNS:
        return counts
    duplicate_counts = profiling.duplicate_key_count(df, [ID_COLUMNS[export]])
    return counts.union(duplicate_counts.select(F.lit("repeated_id"), "extra_rows"))


def schema_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the position, inferred type and non-null count of every column in the given tables."""
    return union_with_label(
        "table_name",
        {name: profiling.schema_profile(df) for name, df in tables.items()},
    )


def audit_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count data quality issues per table, as ``table_name``, ``finding`` and ``row_count``.

    Every table gets the ``rows`` and ``has_null`` findings. A table whose columns match a known
    export also gets that export's checks, regardless of its name.
    """
    return union_with_label(
        "table_name", {name: _audit_table(df) for name, df in tables.items()}
    )
