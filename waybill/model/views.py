"""Report view definitions, shared by the DataFrame and catalog view implementations."""

from __future__ import annotations

from dataclasses import dataclass, replace

from waybill.model.exports import DELIVERED_AT, SHIPPED_AT, ORDER_REVIEWS
from waybill.model.tables import (
    CATEGORY_COLUMN,
    DIM_CUSTOMERS,
    DIM_DATE,
    DIM_PRODUCTS,
    DIM_SELLERS,
    DURATION_COLUMNS,
    FACT_ORDER_ITEMS,
)

# Additive review statistics: review count, score count, sum of scores, sum of squared scores and
# negative review count.
REVIEW_STATS_COLUMNS = ("answers", "scores", "stars", "squared_stars", "negatives")

# Partition column of the stored fact table: the purchase month as YYYYMM.
MONTH_KEY = "purchase_month_key"


@dataclass(frozen=True)
class Lookup:
    """An inner join from the fact table's ``fact_column`` to ``table_column`` of ``table``.

    If ``tallied``, the table holds reviews, which are pre-aggregated to ``REVIEW_STATS_COLUMNS``
    per order. If ``optional``, unmatched items are kept (a left join). ``month`` is a SQL
    expression for a lookup row's ``MONTH_KEY``; adding it to the join keys lets a filter on the
    lookup table prune partitions of the fact table.
    """

    fact_column: str
    table: str
    table_column: str
    tallied: bool = False
    optional: bool = False
    month: str | None = None


@dataclass(frozen=True)
class View:
    """A selection of columns from the fact table and its joined lookup tables."""

    name: str
    lookups: tuple[Lookup, ...]
    columns: tuple[str, ...]

    @property
    def tables(self) -> tuple[str, ...]:
        return (FACT_ORDER_ITEMS.name, *(lookup.table for lookup in self.lookups))


_DATE_LOOKUP = Lookup(
    "purchase_date_key", DIM_DATE.name, "date_key", month="int(date_key div 100)"
)
_CUSTOMER_LOOKUP = Lookup(
    "customer_unique_id", DIM_CUSTOMERS.name, "customer_unique_id"
)
_PRODUCT_LOOKUP = Lookup("product_id", DIM_PRODUCTS.name, "product_id")
_SELLER_LOOKUP = Lookup("seller_id", DIM_SELLERS.name, "seller_id")
_REVIEWS_LOOKUP = Lookup("order_id", ORDER_REVIEWS.staging_name, "order_id")

EXECUTIVE_OVERVIEW = View(
    "vw_executive_overview",
    lookups=(_DATE_LOOKUP, _CUSTOMER_LOOKUP),
    columns=(
        "order_id",
        "clean_order_status",
        "purchase_date_key",
        "date",
        "year",
        "quarter",
        "month_name",
        "customer_state",
        "customer_city",
        "price",
        "freight_value",
        "total_item_value",
        "actual_delivery_days",
        "is_late",
    ),
)

BOTTLENECK_ANALYSIS = View(
    "vw_bottleneck_analysis",
    lookups=(_SELLER_LOOKUP, _PRODUCT_LOOKUP),
    columns=(
        "order_id",
        "order_item_id",
        CATEGORY_COLUMN,
        "product_weight_g",
        "product_volume_cm3",
        "seller_state",
        *DURATION_COLUMNS,
        "is_late",
    ),
)

# One row per item and review of its order, so total_item_value doesn't add up to revenue here.
CUSTOMER_SENTIMENT = View(
    "vw_customer_sentiment",
    lookups=(_REVIEWS_LOOKUP, _SELLER_LOOKUP, _PRODUCT_LOOKUP),
    columns=(
        "order_id",
        "clean_order_status",
        "actual_delivery_days",
        "delivery_variance_days",
        "is_late",
        "seller_id",
        "seller_state",
        CATEGORY_COLUMN,
        "review_score",
        "total_item_value",
    ),
)

REPORT_VIEWS = (EXECUTIVE_OVERVIEW, BOTTLENECK_ANALYSIS, CUSTOMER_SENTIMENT)

# Not published: the sentiment view at item grain, with review statistics aggregated per order.
# Review measures are the same on both views, but this one avoids the item-by-review join fan-out.
RATED_ITEMS = View(
    "rated_items",
    lookups=(replace(_REVIEWS_LOOKUP, tallied=True), _SELLER_LOOKUP, _PRODUCT_LOOKUP),
    columns=(
        *(name for name in CUSTOMER_SENTIMENT.columns if name != "review_score"),
        *REVIEW_STATS_COLUMNS,
    ),
)

# Not published: every item in the logistics view, with the logistics and sentiment columns and its
# order's review statistics, if any. Lets reports that span both pages scan the items only once.
LOGISTICS_AND_SENTIMENT = View(
    "both_pages",
    lookups=(
        replace(_REVIEWS_LOOKUP, tallied=True, optional=True),
        _SELLER_LOOKUP,
        _PRODUCT_LOOKUP,
    ),
    columns=tuple(dict.fromkeys((*BOTTLENECK_ANALYSIS.columns, *RATED_ITEMS.columns))),
)

# Not published: used by the route report, which needs each delivery's origin and destination.
ROUTES = View(
    "routes",
    lookups=(_CUSTOMER_LOOKUP, _SELLER_LOOKUP),
    columns=(
        "order_id",
        "seller_state",
        "customer_state",
        "carrier_transit_days",
        "is_late",
    ),
)

# Not published: the routes view plus each parcel's volume and its shipping and delivery times.
ROUTE_PARCELS = View(
    "route_parcels",
    lookups=(*ROUTES.lookups, _PRODUCT_LOOKUP),
    columns=(*ROUTES.columns, "product_volume_cm3", SHIPPED_AT, DELIVERED_AT),
)
