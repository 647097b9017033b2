"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators.joins import skew_join
from waybill.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, its component's smallest node.

    Roots themselves have no row. The number of steps grows logarithmically with component size, and
    each step is materialized. No task collects a node's neighbours, regardless of its degree.
    """
    pairs = edges.toDF("a", "b").filter("a != b")
    links = pairs.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    links = materialize(links.distinct())
    while not _has_converged(links):
        links = materialize(_small_star(materialize(_large_star(links))))
    return links


def _min_neighbours(links: DataFrame, join_key: str) -> DataFrame:
    return (
        links.groupBy("node")
        .agg(F.min("root").alias("least"))
        .withColumnRenamed("node", join_key)
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = skew_join(links, _min_neighbours(links, "root"), "root", "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skew_join(links, _min_neighbours(links, "node"), "node")
    source = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(source.alias("node"), F.col("least").alias("root")).distinct()


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node linked to a smaller node has no other link."""
    endpoints = links.select(
        F.posexplode(F.array("root", "node")).alias("is_larger", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_larger").alias("is_leaf"), F.count("*").alias("n")
    )
    return degrees.filter("is_leaf = 1 AND n > 1").count() == 0
