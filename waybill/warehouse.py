"""Warehouse namespaces and physical table layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.model import tables
from waybill.model.exports import EXPORTS
from waybill.model.tables import DEFAULT_CALENDAR, Calendar
from waybill.model.views import MONTH_KEY
from waybill.plans.star import Star
from waybill.sources.layout import TableLayout, Partitioning
from waybill.sources.scratch import allocate_scratch_folder
from waybill.sources.tables import Namespace

_MONTHLY_PARTITIONING = Partitioning(
    MONTH_KEY, "purchase_date_key", lambda date_key: (date_key / 100).cast("int")
)

# These layouts substitute for indexes. Date lookups prune to a monthly partition, min/max
# statistics on sorted files allow page skipping by seller, state or category, and Bloom filters
# skip row groups that don't contain a given product or customer.
LAYOUTS = {
    tables.FACT_ORDER_ITEMS.name: TableLayout(
        _MONTHLY_PARTITIONING,
        sort_by=("seller_id", "product_id"),
        bloom_filters=("product_id", "customer_unique_id"),
    ),
    tables.DIM_CUSTOMERS.name: TableLayout(sort_by=("customer_state",)),
    tables.DIM_SELLERS.name: TableLayout(sort_by=("seller_state",)),
    tables.DIM_PRODUCTS.name: TableLayout(sort_by=(tables.CATEGORY_COLUMN,)),
}

_STAGING_TABLES = {export.staging_name for export in EXPORTS}


class Warehouse:
    """Six namespaces under one root folder, each exposed as a catalog database.

    - ``staging``: the cleaned exports.
    - ``analytics``: the star schema and the report views.
    - ``rejected``: the rows rejected by the last refresh of each star-schema table.
    - ``dashboard``: the result tables behind the dashboard.
    - ``live``: the tables maintained by streaming jobs.
    - ``forecasts``: the current models' folders and predictions.

    ``prefix`` is prepended to the database names so that multiple warehouses can share a metastore.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        self.spark = spark
        self.root = root
        self.prefix = prefix
        self.staging = self._namespace("staging")
        self.analytics = self._namespace("analytics", LAYOUTS)
        self.rejected = self._namespace("rejected")
        self.dashboard = self._namespace("dashboard")
        self.live = self._namespace("live")
        self.forecasts = self._namespace("forecasts")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch folder with a unique database prefix."""
        root = allocate_scratch_folder(spark, "warehouse")
        return cls(spark, root, prefix=f"scratch_{root.rsplit('-', 1)[-1]}_")

    @property
    def namespaces(self) -> list[Namespace]:
        etl_namespaces = [self.staging, self.analytics, self.rejected]
        return [*etl_namespaces, self.dashboard, self.live, self.forecasts]

    def home_of(self, table: str) -> Namespace:
        """Return the namespace of a staging table, star-schema table or report view."""
        return self.staging if table in _STAGING_TABLES else self.analytics

    def read(self, table: str) -> DataFrame:
        """Read a staging or star-schema table by name."""
        return self.home_of(table).read(table)

    def catalog_name(self, table: str) -> str:
        """Return the qualified SQL name of a staging table, star-schema table or report view."""
        return self.home_of(table).catalog_name(table)

    def star(self, calendar: Calendar | None = DEFAULT_CALENDAR) -> Star:
        """Return a star schema derived from the stored staging tables."""
        return Star(
            self.spark, lambda export: self.staging.read(export.staging_name), calendar
        )

    def _namespace(
        self, name: str, layouts: dict[str, TableLayout] | None = None
    ) -> Namespace:
        return Namespace(
            self.spark, f"{self.prefix}{name}", f"{self.root}/{name}", layouts
        )
