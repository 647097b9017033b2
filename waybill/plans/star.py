"""The full star schema as lazy query plans over one set of staging tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions import measures
from waybill.model import exports, tables
from waybill.model.exports import Export
from waybill.model.tables import DEFAULT_CALENDAR, Calendar, Table
from waybill.model.views import (
    LOGISTICS_AND_SENTIMENT,
    EXECUTIVE_OVERVIEW,
    RATED_ITEMS,
    Lookup,
    View,
)
from waybill.operators.constraints import (
    ParentReader,
    ValidationResult,
    conform_to_schema,
    validate_constraints,
)
from waybill.operators.joins import filter_by_selection, skew_join
from waybill.plans import dimensions, fact, orders, views
from waybill.plans.staging import stage_export
from waybill.sources.deliveries import read_export
from waybill.sources.scratch import materialize

_EXPORTS = {export.staging_name: export for export in exports.EXPORTS}
_TABLES = {table.name: table for table in tables.STAR_TABLES}

# Maps each dimension built from staging tables to its builder function and input exports.
_BUILDERS = {
    tables.DIM_CUSTOMERS: (dimensions.dim_customers, [exports.CUSTOMERS]),
    tables.DIM_PRODUCTS: (
        dimensions.dim_products,
        [exports.PRODUCTS, exports.CATEGORY_TRANSLATION],
    ),
    tables.DIM_SELLERS: (dimensions.dim_sellers, [exports.SELLERS]),
    tables.DIM_GEOGRAPHY: (dimensions.dim_geography, [exports.GEOLOCATION]),
    tables.DIM_PAYMENTS: (dimensions.dim_payments, [exports.ORDER_PAYMENTS]),
}


class Star:
    """Star-schema tables and views, computed on demand. Rows that violate constraints are kept.

    Each staging table is opened once, so all plans from one instance see the same files. If
    ``calendar`` is None, it covers the full years spanned by the staged orders' purchase dates.
    """

    def __init__(
        self,
        spark: SparkSession,
        read_staged: Callable[[Export], DataFrame],
        calendar: Calendar | None = DEFAULT_CALENDAR,
    ) -> None:
        self.spark = spark
        self.staged = cache(read_staged)
        self.calendar = calendar

    @classmethod
    def from_exports(
        cls,
        spark: SparkSession,
        folder: str,
        calendar: Calendar | None = DEFAULT_CALENDAR,
    ) -> Star:
        """Create a star schema from a folder of Parquet exports, cleaning them on read."""
        return cls(
            spark,
            lambda export: stage_export(export, read_export(spark, folder, export)),
            calendar,
        )

    def order_facts(self) -> DataFrame:
        """Return the order-level facts."""
        return fact.order_facts(
            self.staged(exports.ORDERS), self.staged(exports.CUSTOMERS)
        )

    def computed(self, table: Table) -> DataFrame:
        """Build a table without casting its numeric columns to their declared types."""
        if table is tables.FACT_ORDER_ITEMS:
            return fact.fact_order_items(
                self.staged(exports.ORDER_ITEMS), self.order_facts()
            )
        if table is tables.DIM_DATE:
            calendar = self.calendar or dimensions.calendar_from_orders(
                self.staged(exports.ORDERS)
            )
            return dimensions.dim_date(self.spark, calendar)
        build, inputs = _BUILDERS[table]
        return build(*map(self.staged, inputs))

    def table(self, table: Table) -> DataFrame:
        """Build a table and conform it to its declared schema."""
        return conform_to_schema(self.computed(table), table)

    def screened(self, table: Table, read_parent: ParentReader) -> ValidationResult:
        """Eagerly validate a table, returning its distinct rows and their constraint violations."""
        if table is tables.FACT_ORDER_ITEMS:
            return fact.build_validated_fact(
                self.staged(exports.ORDER_ITEMS), self.order_facts(), read_parent
            )
        return validate_constraints(self.computed(table), table, read_parent)

    def read(self, name: str) -> DataFrame:
        """Return a staging or star-schema table by name."""
        return (
            self.staged(_EXPORTS[name])
            if name in _EXPORTS
            else self.table(_TABLES[name])
        )

    def view(self, view: View) -> DataFrame:
        """Build the DataFrame for a view.

        Dates, customers and reviews are order-level lookups, so they are joined to the order facts
        before the join to the items table, which has several times as many rows.
        """
        orders_df, item_lookups = self._order_side(view)
        items = fact.item_facts(self.staged(exports.ORDER_ITEMS), narrowed=True)
        joined_df = skew_join(items, orders_df, "order_id")
        return views.join_lookups(joined_df, item_lookups, self.read).select(
            *view.columns
        )

    def overview_orders(self) -> DataFrame:
        """Return the executive view before the join to items, with one row per order version."""
        return self._order_side(EXECUTIVE_OVERVIEW)[0]

    def baskets(self) -> DataFrame:
        """Return the number of ``items`` and the ``revenue`` for each order."""
        items = fact.item_facts(self.staged(exports.ORDER_ITEMS), narrowed=True)
        return items.groupBy("order_id").agg(measures.items(), measures.revenue())

    def rated_items(self, condition: Column | str | None = None) -> DataFrame:
        """Return the sentiment view with reviews pre-aggregated by order.

        ``condition`` is a predicate on the logistics view that keeps all items of any order with a
        matching item. When it is given, both views are computed eagerly in one pass over the items.
        """
        if condition is None:
            return self.view(RATED_ITEMS)
        is_selected = (
            F.expr(condition) if isinstance(condition, str) else condition
        ).alias("selected")
        reviewed_df = self.view(LOGISTICS_AND_SENTIMENT).filter("answers > 0")
        rated_df = materialize(reviewed_df.select(*RATED_ITEMS.columns, is_selected))
        return filter_by_selection(rated_df, rated_df.filter("selected")).drop(
            "selected"
        )

    def pages(self) -> views.DashboardPages:
        """Return the DataFrames for the three dashboard pages."""
        return views.DashboardPages(*map(self.view, views.PAGE_VIEWS))

    def order_summary(self) -> DataFrame:
        """Return one summary row per order."""
        items = self.staged(exports.ORDER_ITEMS)
        reviews = self.staged(exports.ORDER_REVIEWS)
        return orders.order_summary(items, self.order_facts(), reviews)

    def order_details(self) -> DataFrame:
        """Return one row per order with its destination, package volume and lead seller."""
        return orders.order_details(
            self.staged(exports.ORDER_ITEMS),
            self.order_facts(),
            self.staged(exports.ORDER_REVIEWS),
            self.table(tables.DIM_PRODUCTS),
            self.staged(exports.SELLERS),
        )

    def _order_side(self, view: View) -> tuple[DataFrame, list[Lookup]]:
        """Return the order facts joined to the view's order-level lookups, and the remaining lookups."""
        orders_df = self.order_facts()
        orders_df = orders_df.drop(
            *set(orders_df.columns).difference(tables.FACT_ORDER_ITEMS.columns)
        )
        order_lookups = [
            lookup for lookup in view.lookups if lookup.fact_column in orders_df.columns
        ]
        item_lookups = [
            lookup for lookup in view.lookups if lookup not in order_lookups
        ]
        return views.join_lookups(orders_df, order_lookups, self.read), item_lookups
