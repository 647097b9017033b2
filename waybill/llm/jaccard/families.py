"""Generate candidate comparisons between sets and partition them across tasks.

Sets with the same anchor are mostly near-duplicates. When they exceed one block, they are bucketed
into rings by Jaccard distance from their core, the shingles common to most of them. By the triangle
inequality, two sets whose rings sum to at most ``RINGS`` are linked without a comparison, so even a
huge group of near-identical sets has linear cost. A family is the sets of one anchor and ring.

``sets`` has ``set_id``, ``copies``, ``shingles``, ``volume``, ``short_lists`` and ``anchor``.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.llm.columns import indices
from waybill.operators.joins import lookup_join, skew_join
from waybill.sources.scratch import materialize

# The maximum link distance is split into this many rings. Sets beyond it share one overflow ring.
RINGS = 8

_FAMILY_KEYS = ["anchor", "ring"]


def assign_rings(
    sets: DataFrame, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Add a ``ring`` column. Cores come from a one-block sample; any core gives the same links."""
    sizes = sets.groupBy("anchor").agg(
        F.ceil(F.sum("volume") / block_shingles).alias("parts")
    )
    oversized = lookup_join(sets, materialize(sizes.filter("parts > 1")), "anchor")
    sampled = oversized.filter(_share("parts") == 0).withColumn(
        "it", F.explode("shingles")
    )
    counts = sampled.groupBy("anchor", "it").count()
    max_count = F.max("count").over(Window.partitionBy("anchor"))
    common = counts.withColumn("most", max_count).filter("2 * count > most")
    cores = materialize(
        common.groupBy("anchor").agg(F.collect_list("it").alias("core"))
    )

    overlap = F.col("shared")
    core_overlaps = lookup_join(sets, cores, "anchor").select(
        "set_id",
        F.size(F.array_intersect("shingles", "core")).cast("long").alias("shared"),
        (F.size("shingles") + F.size("core")).alias("both"),
    )
    dividend = RINGS * (F.col("both") - 2 * overlap) * threshold.denominator
    divisor = (F.col("both") - overlap) * (threshold.denominator - threshold.numerator)
    ring = F.call_function(
        "div", dividend + divisor - 1, F.nullif(divisor, F.lit(0))
    ).cast("int")
    rings = materialize(core_overlaps.select("set_id", ring.alias("ring")).distinct())
    with_rings = lookup_join(sets, rings, "set_id", "left")
    return with_rings.withColumn("ring", F.least("ring", F.lit(RINGS + 1)))


def find_guaranteed_links(sets: DataFrame) -> DataFrame:
    """Return ``set_id``, a reachable ``root`` and ``links`` for sets linked by their rings alone."""
    members = (
        sets.filter(F.col("ring") <= RINGS)
        .select(*_FAMILY_KEYS, "set_id", "copies")
        .distinct()
    )
    families = members.groupBy(_FAMILY_KEYS).agg(
        F.sum("copies").alias("documents"), F.min("set_id").alias("least")
    )
    other_families = families.select(
        "anchor", F.col("ring").alias("other"), "documents"
    )
    pairs = families.drop("documents").join(other_families, "anchor")
    matches = pairs.filter(F.col("ring") + F.col("other") <= RINGS).groupBy(
        *_FAMILY_KEYS, "least"
    )
    # Every family with a match also matches the innermost family, so they are all connected.
    totals = matches.agg(F.sum("documents").alias("documents")).withColumn(
        "root", F.min("least").over(Window.partitionBy("anchor"))
    )
    self_links = F.when(2 * F.col("ring") <= RINGS, F.col("copies")).otherwise(0)
    linked = lookup_join(members, materialize(totals), _FAMILY_KEYS)
    return linked.select(
        "set_id", "root", (F.col("documents") - self_links).alias("links")
    )


def searches(sets: DataFrame, block_shingles: int) -> DataFrame:
    """Partition sets by ``cell``, each with one block to index and the guest sets that probe it.

    A family is indexed in blocks of about ``block_shingles``. When two families share a prefix
    shingle, the smaller (guest) is shuffled to the larger (host). A block with many guests is
    replicated once per lane, and each lane handles about two blocks' worth of guests. ``asks``
    marks the single lane in which a set probes a given block.
    """
    families = materialize(
        sets.groupBy(_FAMILY_KEYS).agg(F.sum("volume").alias("total"))
    )
    pairs = _find_candidate_family_pairs(lookup_join(sets, families, _FAMILY_KEYS))
    is_self_pair = F.col("guest") == F.col("host")
    plans = pairs.groupBy("host").agg(
        F.ceil(F.col("host.total") / block_shingles).cast("int").alias("parts"),
        F.ceil(F.sum("guest.total") / (2 * block_shingles)).cast("int").alias("lanes"),
        F.bool_or(is_self_pair).alias("visits_itself"),
    )
    routes = materialize(
        skew_join(pairs, plans, "host").select("*", "guest.anchor", "guest.ring")
    )
    plans = materialize(plans.select("*", "host.anchor", "host.ring"))

    def assign_cells(
        df: DataFrame, part: Column, lane: Column, is_guest: bool
    ) -> DataFrame:
        assigned = df.withColumn("part", part).withColumn("lane", lane)
        is_probe = F.lit(is_guest) | (
            F.col("visits_itself") & (F.col("lane") == _share("lanes"))
        )
        return assigned.select(
            F.concat_ws(" ", "host.anchor", "host.ring", "part", "lane").alias("cell"),
            F.lit(is_guest).alias("is_guest"),
            is_probe.alias("asks"),
            "set_id",
            "copies",
            "shingles",
        )

    probed_parts = F.filter(
        indices(F.col("parts")), lambda part: ~is_self_pair | (part > _share("parts"))
    )
    build_side, probe_side = (
        lookup_join(sets, table, _FAMILY_KEYS) for table in (plans, routes)
    )
    return assign_cells(
        build_side, _share("parts"), F.explode(indices(F.col("lanes"))), False
    ).union(assign_cells(probe_side, F.explode(probed_parts), _share("lanes"), True))


def _share(count_col: str) -> Column:
    """Return a set's hash bucket, taking the number of buckets from ``count_col``."""
    return F.pmod(F.xxhash64(F.lit(count_col), "set_id"), F.col(count_col))


def _find_candidate_family_pairs(sets: DataFrame) -> DataFrame:
    """Pair ``guest`` and ``host`` families that share a prefix shingle but no guaranteed link."""
    family = F.struct("total", *_FAMILY_KEYS).alias("guest")
    postings = materialize(
        sets.select(F.explode("short_lists").alias("list"), family).distinct()
    )
    pairs = skew_join(postings, postings.withColumnRenamed("guest", "host"), "list")
    is_guaranteed = f"guest.anchor = host.anchor AND guest.ring + host.ring <= {RINGS}"
    return materialize(
        pairs.filter(f"guest <= host AND NOT ({is_guaranteed})").drop("list").distinct()
    )
