"""Star schema definitions: column types, keys and the constraints that a load must satisfy."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from waybill.model.exports import MILESTONE_COLUMNS, MONEY_TYPE

CATEGORY_COLUMN = "product_category_name_english"
DURATION_COLUMNS = (
    "seller_processing_days",
    "carrier_transit_days",
    "actual_delivery_days",
    "delivery_variance_days",
)


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` is the maximum string length in code points."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None

    @property
    def is_decimal(self) -> bool:
        return self.type.startswith("decimal")


@dataclass(frozen=True)
class ForeignKey:
    """A column whose non-null values must be keys of a parent table."""

    column: str
    parent: Table


@dataclass(frozen=True)
class Table:
    """A table with its primary key and foreign keys."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]


@dataclass(frozen=True)
class Calendar:
    """The inclusive date range covered by the date dimension."""

    first: date = date(2016, 1, 1)
    last: date = date(2018, 12, 31)

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the calendar ends on {self.last}, before its start {self.first}"
            )

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1


DEFAULT_CALENDAR = Calendar()


def _string_field(name: str, max_length: int = 50, *, required: bool = False) -> Field:
    return Field(name, "string", required, max_length)


DIM_CUSTOMERS = Table(
    "dim_customers",
    key=("customer_unique_id",),
    fields=(
        _string_field("customer_unique_id", required=True),
        _string_field("customer_city"),
        _string_field("customer_state", 10),
    ),
)

DIM_PRODUCTS = Table(
    "dim_products",
    key=("product_id",),
    fields=(
        _string_field("product_id", required=True),
        _string_field(CATEGORY_COLUMN),
        Field("product_weight_g", "decimal(10,2)"),
        Field("product_volume_cm3", "decimal(10,2)"),
    ),
)

DIM_SELLERS = Table(
    "dim_sellers",
    key=("seller_id",),
    fields=(
        _string_field("seller_id", required=True),
        _string_field("seller_city"),
        _string_field("seller_state"),
    ),
)

DIM_GEOGRAPHY = Table(
    "dim_geography",
    key=("zip_code_prefix",),
    fields=(
        _string_field("zip_code_prefix", 10, required=True),
        Field("latitude", "double"),
        Field("longitude", "double"),
        _string_field("state", 10),
        _string_field("city"),
    ),
)

DIM_PAYMENTS = Table(
    "dim_payments",
    key=("order_id", "payment_sequential"),
    fields=(
        _string_field("order_id", required=True),
        Field("payment_sequential", "bigint", required=True),
        _string_field("payment_type"),
        Field("payment_installments", "int"),
        Field("payment_value", MONEY_TYPE),
    ),
)

DIM_DATE = Table(
    "dim_date",
    key=("date_key",),
    fields=(
        Field("date_key", "int", required=True),
        Field("date", "date", required=True),
        Field("year", "int", required=True),
        _string_field("quarter", 10, required=True),
        _string_field("month_name", 20, required=True),
        Field("month_number", "int", required=True),
        _string_field("day_of_week", 20, required=True),
        Field("is_weekend", "int", required=True),
    ),
)

FACT_ORDER_ITEMS = Table(
    "fact_order_items",
    key=("order_id", "order_item_id"),
    fields=(
        _string_field("order_id", required=True),
        Field("order_item_id", "bigint", required=True),
        _string_field("customer_unique_id", required=True),
        _string_field("product_id", required=True),
        _string_field("seller_id", required=True),
        _string_field("customer_zip_code_prefix", 10, required=True),
        Field("purchase_date_key", "int", required=True),
        _string_field("order_status", 30, required=True),
        _string_field("clean_order_status", 40, required=True),
        *(Field(milestone, "timestamp_ntz") for milestone in MILESTONE_COLUMNS),
        Field("shipping_limit_date", "timestamp_ntz"),
        Field("price", MONEY_TYPE, required=True),
        Field("freight_value", MONEY_TYPE, required=True),
        Field("total_item_value", MONEY_TYPE, required=True),
        *(Field(duration, "int") for duration in DURATION_COLUMNS),
        Field("is_late", "int", required=True),
    ),
    foreign_keys=(
        ForeignKey("customer_unique_id", DIM_CUSTOMERS),
        ForeignKey("product_id", DIM_PRODUCTS),
        ForeignKey("seller_id", DIM_SELLERS),
        ForeignKey("purchase_date_key", DIM_DATE),
    ),
)

DIMENSIONS = (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    DIM_SELLERS,
    DIM_GEOGRAPHY,
    DIM_PAYMENTS,
    DIM_DATE,
)
STAR_TABLES = (*DIMENSIONS, FACT_ORDER_ITEMS)
