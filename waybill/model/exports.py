"""Source schemas of the marketplace's exports."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

MONEY_TYPE = "decimal(10,2)"


@dataclass(frozen=True, eq=False)
class Export:
    """A source table. Timestamps, zip prefixes and product measurements arrive as strings."""

    name: str
    columns: Mapping[str, str]

    @property
    def raw_name(self) -> str:
        return f"raw_{self.name}"

    @property
    def staging_name(self) -> str:
        return f"stg_{self.name}"

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )


def _string_columns(*columns: str) -> dict[str, str]:
    return dict.fromkeys(columns, "string")


PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"
MILESTONE_COLUMNS = (
    PURCHASED_AT,
    APPROVED_AT,
    SHIPPED_AT,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
)

# The misspelling "lenght" matches the source column names.
LISTING_METRIC_COLUMNS = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
)
PACKAGE_SIZE_COLUMNS = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

ORDERS = Export(
    "orders",
    _string_columns("order_id", "customer_id", "order_status", *MILESTONE_COLUMNS),
)

ORDER_ITEMS = Export(
    "order_items",
    {
        "order_id": "string",
        "order_item_id": "bigint",
        **_string_columns("product_id", "seller_id", "shipping_limit_date"),
        "price": MONEY_TYPE,
        "freight_value": MONEY_TYPE,
    },
)

ORDER_PAYMENTS = Export(
    "order_payments",
    {
        "order_id": "string",
        "payment_sequential": "bigint",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": MONEY_TYPE,
    },
)

ORDER_REVIEWS = Export(
    "order_reviews",
    {
        **_string_columns("review_id", "order_id"),
        "review_score": "int",
        **_string_columns("review_comment_title", "review_comment_message"),
        **_string_columns("review_creation_date", "review_answer_timestamp"),
    },
)

CUSTOMERS = Export(
    "customers",
    _string_columns(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
)

PRODUCTS = Export(
    "products",
    _string_columns(
        "product_id",
        "product_category_name",
        *LISTING_METRIC_COLUMNS,
        *PACKAGE_SIZE_COLUMNS,
    ),
)

SELLERS = Export(
    "sellers",
    _string_columns(
        "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"
    ),
)

GEOLOCATION = Export(
    "geolocation",
    {
        "geolocation_zip_code_prefix": "string",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
        **_string_columns("geolocation_city", "geolocation_state"),
    },
)

CATEGORY_TRANSLATION = Export(
    "category_translation",
    _string_columns("product_category_name", "product_category_name_english"),
)

# The nine source tables of a full load.
EXPORTS = (
    ORDERS,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    CUSTOMERS,
    PRODUCTS,
    SELLERS,
    GEOLOCATION,
    CATEGORY_TRANSLATION,
)

# Change data capture (CDC) feed: each row is a full snapshot of an order after one change.
ORDER_UPDATES = Export(
    "order_updates",
    {"update_id": "bigint", "updated_at": "timestamp_ntz", **ORDERS.columns},
)

# Sort key for an order's updates; the row with the highest key is the current version.
UPDATE_SEQUENCE_COLUMNS = ("updated_at", "update_id")
