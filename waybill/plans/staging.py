"""Cleaning rules that turn an export into its staging table.

Cleaning is a projection: it never drops, adds or shuffles rows, and also works on streams.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.text import finite, pad_zip, parse_number, strip
from waybill.functions.times import parse_time
from waybill.model import exports
from waybill.model.exports import Export

CleaningRule = Callable[[Column], Column]

# Placeholders for missing text values.
NO_TITLE = "No Title"
NO_MESSAGE = "No Message"
UNKNOWN_CATEGORY = "unknown"


def _fill_nulls_with(placeholder: str) -> CleaningRule:
    return lambda text: F.coalesce(text, F.lit(placeholder))


def _clean_category(name: Column) -> Column:
    """Replace missing categories with ``UNKNOWN_CATEGORY``. Some exports encode them as ``nan``."""
    return F.when(name != "nan", name).otherwise(UNKNOWN_CATEGORY)


def _number_or_zero(text: Column) -> Column:
    return F.coalesce(parse_number(text), F.lit(0.0))


# Per-column rules, applied after all string columns have been trimmed.
CLEANING_RULES: Mapping[Export, Mapping[str, CleaningRule]] = {
    exports.ORDERS: dict.fromkeys(exports.MILESTONE_COLUMNS, parse_time),
    exports.ORDER_UPDATES: dict.fromkeys(exports.MILESTONE_COLUMNS, parse_time),
    exports.ORDER_ITEMS: {"shipping_limit_date": parse_time},
    exports.ORDER_PAYMENTS: {},
    exports.ORDER_REVIEWS: {
        "review_comment_title": _fill_nulls_with(NO_TITLE),
        "review_comment_message": _fill_nulls_with(NO_MESSAGE),
        "review_creation_date": parse_time,
        "review_answer_timestamp": parse_time,
    },
    exports.CUSTOMERS: {"customer_zip_code_prefix": pad_zip},
    exports.PRODUCTS: {
        "product_category_name": _clean_category,
        **dict.fromkeys(
            exports.LISTING_METRIC_COLUMNS + exports.PACKAGE_SIZE_COLUMNS,
            _number_or_zero,
        ),
    },
    exports.SELLERS: {"seller_zip_code_prefix": pad_zip},
    exports.GEOLOCATION: {
        "geolocation_zip_code_prefix": pad_zip,
        "geolocation_lat": finite,
        "geolocation_lng": finite,
    },
    exports.CATEGORY_TRANSLATION: {},
}


def stage_export(export: Export, raw_df: DataFrame) -> DataFrame:
    """Trim string columns and apply the export's cleaning rules."""
    trim_exprs, cleaning_exprs = _cached_projections(
        raw_df.sparkSession.sparkContext, export
    )
    return raw_df.select(trim_exprs).withColumns(cleaning_exprs)


@lru_cache(maxsize=2 * len(CLEANING_RULES))
def _cached_projections(
    _: SparkContext, export: Export
) -> tuple[list[Column], dict[str, Column]]:
    """Build the trim and cleaning expressions for an export.

    Cached per SparkContext because building them takes longer than planning the rest of a query.
    """
    trim_exprs = [
        strip(F.col(name)).alias(name) if data_type == "string" else F.col(name)
        for name, data_type in export.columns.items()
    ]
    return trim_exprs, {
        name: rule(F.col(name)) for name, rule in CLEANING_RULES[export].items()
    }
