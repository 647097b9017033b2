"""CLI command handlers. Each returns a report DataFrame, and its docstring is used as help text."""

from __future__ import annotations

from argparse import Namespace as Arguments
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from waybill.jobs import changes, database, forecast, publish
from waybill.jobs import ingest as ingest_job
from waybill.jobs.dashboard import refresh_dashboard
from waybill.jobs.full_build import build_warehouse
from waybill.jobs.refresh import load_strictly, refresh_star, rejection_summary
from waybill.model import exports
from waybill.model.tables import DEFAULT_CALENDAR, FACT_ORDER_ITEMS, Calendar
from waybill.plans.staging import stage_export
from waybill.queries.catalog import all_queries
from waybill.reports import raw_audit
from waybill.sources import csv, jdbc, parquet
from waybill.sources.deliveries import Manifest, read_export, read_manifest
from waybill.sources.scratch import create_local_dataframe
from waybill.streaming import tables as live
from waybill.warehouse import Warehouse


def audit(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Count the defects of every CSV file in a folder."""
    return raw_audit.audit_tables(csv.read_csv_folder(spark, arguments.source))


def profile(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """List the columns of every CSV file in a folder."""
    return raw_audit.schema_profiles(csv.read_csv_folder(spark, arguments.source))


def build(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Go from a folder of CSV exports to published views and headline figures."""
    return build_warehouse(
        spark,
        arguments.source,
        arguments.warehouse,
        prefix=arguments.prefix,
        manifest=_load_manifest(spark, arguments),
        calendar=_get_calendar(arguments),
    )


def ingest(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Load a folder of CSV exports into the staging tables."""
    warehouse = _get_warehouse(spark, arguments)
    statuses = ingest_job.ingest(
        warehouse, arguments.source, _load_manifest(spark, arguments)
    )
    return ingest_job.build_ingest_report(warehouse, statuses)


def refresh(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Rebuild the star schema from staging and publish the views."""
    warehouse = _get_warehouse(spark, arguments)
    star = warehouse.star(_get_calendar(arguments))
    load_fn = load_strictly if arguments.strict else refresh_star
    report_df = load_fn(warehouse, star)
    publish.publish_views_if_ready(warehouse)
    return report_df


def rejects(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Count the rows that each rule kept out of the star schema."""
    return rejection_summary(_get_warehouse(spark, arguments))


def merge(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Apply the change feed to the stored orders and the stored fact."""
    warehouse = _get_warehouse(spark, arguments)
    raw_df = read_export(spark, arguments.source, exports.ORDER_UPDATES)
    updates_df = stage_export(exports.ORDER_UPDATES, raw_df)
    return _count_rows(
        changes.merge_fact(warehouse, warehouse.star(), updates_df, checked=True)
    )


def dashboard(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Refresh the result tables behind the dashboard."""
    return refresh_dashboard(_get_warehouse(spark, arguments))


def train(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Fit a forecast on the staged orders whose outcome is known, and store its model."""
    return forecast.train_forecast_model(
        _get_warehouse(spark, arguments), arguments.forecast
    )


def predict(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Score the staged orders whose outcome is unknown, with a forecast's stored model."""
    return forecast.predict(_get_warehouse(spark, arguments), arguments.forecast)


def deliver(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Deliver staging, or the star schema with keys and views, to the environment's database."""
    connection = jdbc.Database.from_environment()
    if connection is None:
        raise ValueError(f"{jdbc.URL_VARIABLE} is not set")
    warehouse = _get_warehouse(spark, arguments)
    if arguments.layer == "staging":
        return database.deliver_staging(warehouse.star(), connection)
    return database.deliver_analytics(warehouse, connection)


def stream(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Keep a live table current as files arrive."""
    warehouse = _get_warehouse(spark, arguments)
    read_stream = partial(parquet.stream_export, spark, arguments.source)
    match arguments.table:
        case live.STAGED_ORDERS:
            paths_df = csv.stream_csv_paths(spark, arguments.source)
            start_query = live.keep_staged_orders
            inputs = [paths_df]
        case live.FACT:
            start_query = live.keep_fact
            inputs = [read_stream(exports.ORDER_ITEMS), warehouse.star()]
        case live.DAILY_ORDER_VOLUME:
            start_query = live.keep_daily_order_volume
            inputs = [read_stream(exports.ORDERS)]
        case live.ORDER_STATE:
            start_query = live.keep_order_state
            inputs = [read_stream(exports.ORDER_UPDATES)]
        case live.SELLER_SENTIMENT:
            fact_df = warehouse.read(FACT_ORDER_ITEMS.name)
            start_query = live.keep_seller_sentiment
            inputs = [read_stream(exports.ORDER_REVIEWS), fact_df]
        case live.LATE_REVIEW_ALERTS:
            inputs = [read_stream(exports.ORDERS), read_stream(exports.ORDER_REVIEWS)]
            start_query = live.keep_late_review_alerts
        case live.HEADLINES_TABLE:
            start_query = live.keep_headlines
            inputs = [read_stream(exports.ORDER_UPDATES), warehouse.star()]
    start_query(warehouse, *inputs, every=arguments.every).awaitTermination()
    return _count_rows(live.home_of(warehouse, arguments.table).read(arguments.table))


def sql(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run a SQL statement over the warehouse's tables and views."""
    publish.attach(_get_warehouse(spark, arguments))
    return spark.sql(arguments.statement)


def compact(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Fold pending changes into their tables, and list the folders that are no longer needed."""
    superseded_dirs = []
    for namespace in _get_warehouse(spark, arguments).namespaces:
        for table in namespace.tables():
            namespace.compact(table)
        # After an interrupted run, the catalog may still point to a superseded directory.
        namespace.attach()
        superseded_dirs += namespace.superseded()
    return create_local_dataframe(
        spark, zip(superseded_dirs), "superseded_folder string"
    )


def query(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run a ready-made query over a folder of exports."""
    return all_queries()[arguments.name](spark, arguments.source)


def _get_warehouse(spark: SparkSession, arguments: Arguments) -> Warehouse:
    return Warehouse(spark, arguments.warehouse, arguments.prefix)


def _get_calendar(arguments: Arguments) -> Calendar | None:
    if arguments.fit_calendar:
        return None
    return Calendar(*arguments.calendar) if arguments.calendar else DEFAULT_CALENDAR


def _count_rows(df: DataFrame) -> DataFrame:
    return df.selectExpr("count(*) AS rows_stored")


def _load_manifest(spark: SparkSession, arguments: Arguments) -> Manifest | None:
    return read_manifest(spark, arguments.manifest) if arguments.manifest else None
