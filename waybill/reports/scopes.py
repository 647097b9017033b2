"""Common report aggregation scopes. Any mapping of scope names to view columns also works."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.model.tables import CATEGORY_COLUMN
from waybill.operators.reshape import Scopes

OVERALL: Scopes = {"all": ()}
BY_CATEGORY: Scopes = {"category": ("category",), **OVERALL}
BY_SELLER_STATE: Scopes = {"state": ("seller_state",), **OVERALL}
BY_CUSTOMER_STATE: Scopes = {"state": ("customer_state",), **OVERALL}
BY_MONTH: Scopes = {"month": ("purchase_month",), **OVERALL}
BY_MONTH_AND_STATE: Scopes = {
    "month_state": ("purchase_month", "customer_state"),
    "month": ("purchase_month",),
    **BY_CUSTOMER_STATE,
}


def with_category(df: DataFrame) -> DataFrame:
    """Add ``category``, the alias that reports use for the English product category."""
    return df.withColumn("category", F.col(CATEGORY_COLUMN))
