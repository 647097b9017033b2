"""Data profiling queries for the raw exports, before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.model import exports
from waybill.operators import daily, outliers, profiling
from waybill.operators.reshape import union_with_label
from waybill.reports import raw_audit
from waybill.session import run_in_parallel
from waybill.sources.deliveries import read_export


def orders_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five orders, sorted deterministically."""
    return profiling.preview(read_export(spark, folder, exports.ORDERS))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile missing values in every column of the nine exports."""
    tables = {
        export.raw_name: read_export(spark, folder, export)
        for export in exports.EXPORTS
    }
    return union_with_label(
        "table_name", {name: profiling.null_profile(df) for name, df in tables.items()}
    )


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return count, mean, standard deviation, min, max and exact quartiles per numeric column."""
    return profiling.numeric_summary(
        {
            export.raw_name: read_export(spark, folder, export).select(*columns)
            for export, columns in raw_audit.NUMERIC_COLUMNS.items()
        }
    )


def duplicate_key_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows with duplicate ids in customers, orders, products and sellers."""

    def count_duplicates(export: exports.Export, key: str) -> DataFrame:
        duplicate_counts = profiling.duplicate_key_count(
            read_export(spark, folder, export), [key]
        )
        return union_with_label("column_name", {key: duplicate_counts})

    counts = {
        export.raw_name: count_duplicates(export, key)
        for export, key in raw_audit.ID_COLUMNS.items()
    }
    return union_with_label("table_name", counts)


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rank order statuses and product categories by frequency."""
    sources = {
        "order_status": exports.ORDERS,
        "product_category_name": exports.PRODUCTS,
    }

    def count_values(column: str) -> tuple[str, DataFrame]:
        return column, profiling.value_counts(
            read_export(spark, folder, sources[column]), column
        )

    return union_with_label(
        "column_name", dict(run_in_parallel(spark, count_values, sources))
    )


def products_missing_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Return products with a missing weight."""
    return profiling.null_rows(
        read_export(spark, folder, exports.PRODUCTS), "product_weight_g"
    )


def product_iqr_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Return quartiles, IQR fences and outlier counts for package weight and dimensions."""
    products = read_export(spark, folder, exports.PRODUCTS)
    return outliers.iqr_fences(
        products, profiling.as_numbers(products, exports.PACKAGE_SIZE_COLUMNS)
    )


def product_iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return products with a weight or dimension outside its IQR fences."""
    products = read_export(spark, folder, exports.PRODUCTS)
    sizes = profiling.as_numbers(products, exports.PACKAGE_SIZE_COLUMNS)
    return outliers.iqr_outliers(products, sizes, keep=["product_id"])


def amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return IQR fences for prices, freight charges and payments, using approximate quartiles."""
    amount_columns = {
        exports.ORDER_ITEMS: ["price", "freight_value"],
        exports.ORDER_PAYMENTS: ["payment_value"],
    }
    item_fences, payment_fences = run_in_parallel(
        spark,
        lambda e: outliers.estimated_iqr_fences(
            read_export(spark, folder, e), amount_columns[e]
        ),
        amount_columns,
    )
    return item_fences.union(payment_fences)


def daily_order_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Count order rows per purchase date."""
    orders = read_export(spark, folder, exports.ORDERS)
    volume = daily.daily_volume(orders, raw_audit.parse_raw_time(exports.PURCHASED_AT))
    return volume.toDF("purchase_date", "order_count")


def order_date_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find dates with no orders and their consecutive runs, to detect gaps in the export."""
    orders = read_export(spark, folder, exports.ORDERS)
    return daily.date_gaps(orders, raw_audit.parse_raw_time(exports.PURCHASED_AT))


def status_null_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate order status against missing shipment and delivery timestamps."""
    orders = read_export(spark, folder, exports.ORDERS)
    return profiling.null_crosstab(
        orders, "order_status", [exports.SHIPPED_AT, exports.DELIVERED_AT]
    )


def status_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find delivered orders without a delivery timestamp and canceled orders with one."""
    return raw_audit.status_anomalies(read_export(spark, folder, exports.ORDERS))


def review_chronology_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find reviews that were answered before they were created."""
    return raw_audit.reviews_answered_early(
        read_export(spark, folder, exports.ORDER_REVIEWS)
    )
