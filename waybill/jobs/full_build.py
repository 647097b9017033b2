"""End-to-end pipeline from a folder of CSV exports to published views and headline KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.jobs.ingest import ingest
from waybill.jobs.publish import publish_views, read_published_views
from waybill.jobs.refresh import refresh_star
from waybill.model.exports import EXPORTS
from waybill.model.tables import DEFAULT_CALENDAR, Calendar
from waybill.plans.views import with_review_stats
from waybill.reports.executive import headline_figures
from waybill.sources.deliveries import Manifest, resolve_manifest
from waybill.sources.files import StoragePath
from waybill.warehouse import Warehouse


class IncompleteDelivery(RuntimeError):
    """An export is missing, so the star schema would mix this delivery with an older one."""


def build_warehouse(
    spark: SparkSession,
    source_folder: str,
    target: str,
    *,
    prefix: str = "",
    manifest: Manifest | None = None,
    calendar: Calendar | None = DEFAULT_CALENDAR,
) -> DataFrame:
    """Stage the exports, load the validated star schema, publish the views and return the KPIs.

    An incomplete delivery is rejected before anything is written. Each step atomically overwrites
    its tables from the stored output of the previous step. To recover from a failure, rerun it.
    """
    warehouse = Warehouse(spark, target, prefix)
    manifest = manifest or resolve_manifest(spark, source_folder)
    paths = {export: f"{source_folder}/{file}" for file, export in manifest.items()}
    available = {
        export for export, path in paths.items() if StoragePath(spark, path).exists()
    }
    if missing := [
        export.staging_name for export in EXPORTS if export not in available
    ]:
        raise IncompleteDelivery(
            f"{source_folder} has no file for {', '.join(missing)}"
        )
    ingest(warehouse, source_folder, manifest)
    refresh_star(warehouse, warehouse.star(calendar))
    publish_views(warehouse)
    overview, bottlenecks, sentiment = read_published_views(warehouse)
    return headline_figures(overview, bottlenecks, with_review_stats(sentiment))
