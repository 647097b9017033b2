"""Mix sources to target weights by hash-threshold sampling, using built-in functions only.

Each source meets its target with a number of full epochs over its documents, plus the documents
whose hash is below a threshold. The threshold comes from a histogram of sizes by hash bucket, in
which only the boundary bucket is refined. Documents are never sorted or grouped by source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.llm.columns import get_unused_column_name, word_count
from waybill.operators.joins import lookup_join, union_all
from waybill.operators.ranking import with_row_number
from waybill.sources.scratch import materialize

HASH_BITS = 60
BUCKET_BITS = 12


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each document's ``doc_id``, ``source`` and ``size`` in words (0 if null)."""
    return materialize(docs.select("doc_id", "source", word_count().alias("size")))


def assign_cyclic_weights(
    sizes: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign the ``cycle`` weights round-robin to sources sorted by code point, nulls last."""
    sources = with_row_number(
        sizes.select("source").distinct(), [F.asc_nulls_last("source")], "place"
    )
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    weight_index = ((F.col("place") - 1) % len(cycle)).cast("int")
    return sources.select("source", weights[weight_index].alias("weight"))


def compute_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of ``copies`` of each document to include for each of the ``budgets``.

    ``sizes`` has columns ``doc_id``, ``source`` and ``size``, and is read several times.
    ``weights`` has columns ``source`` and ``weight``. A budget is a multiple of the total size,
    allocated by weight. Each source's ``target`` is capped at ``max_epochs`` times its
    ``source_size``, and the excess is redistributed to the other sources. Each source's sample is
    within half a document of its target, and each mix is a superset of those for smaller budgets.
    Sampling depends only on the ids and ``seed``.

    Null is treated as a regular source, and a null size as 0. A source with no weight or size
    contributes nothing. Rows with the same id, including null, are sampled together.
    """
    hashed_docs = sizes.select(
        "doc_id",
        _null_safe_source_key(),
        F.coalesce("size", F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 64 - HASH_BITS).alias(
            "hash"
        ),
    )
    histogram = materialize(_build_hash_histogram(hashed_docs, HASH_BITS - BUCKET_BITS))
    source_weights = weights.groupBy(_null_safe_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = histogram.groupBy("key").agg(F.sum("held").alias("source_size"))
    sources = materialize(
        sources.join(source_weights, "key", "left").fillna({"weight": 0.0})
    )
    targets = union_all(
        _allocate_budget(sources, budget, max_epochs) for budget in budgets
    )
    thresholds = _compute_sampling_thresholds(hashed_docs, histogram, targets)
    sampling_plan = materialize(targets.join(thresholds, ["key", "budget"], "left"))

    extra_copy = F.when(F.col("hash") < F.col("threshold"), 1).otherwise(0)
    return lookup_join(hashed_docs, sampling_plan, "key").select(
        "doc_id",
        "key.source",
        "size",
        "budget",
        "source_size",
        "target",
        F.least(F.col("epochs") + extra_copy, F.lit(max_epochs))
        .cast("int")
        .alias("copies"),
    )


def replicate_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by its ``copies`` in a single-budget mix. Drop null ids."""
    copies_col = get_unused_column_name(docs, "copies")
    copy_index_col = get_unused_column_name(docs, "copy")
    copy_counts = (
        mix.filter("copies > 0")
        .groupBy("doc_id")
        .agg(F.max("copies").alias(copies_col))
    )
    sampled = lookup_join(docs, materialize(copy_counts), "doc_id")
    replicated = sampled.withColumn(
        copy_index_col, F.explode(F.sequence(F.lit(1), F.col(copies_col)))
    )
    return replicated.select(docs["*"])


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("key")


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate by water-filling: raise the size per weight until uncapped sources fill the budget."""
    size = F.col("source_size")
    weight = F.col("weight")
    cap, level = size * max_epochs, 0.0
    while True:
        is_capped = cap <= weight * level
        remaining_budget = F.sum(size) * float(budget) - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            break
        level = next_level
    target = F.least(cap.cast("double"), weight * level)
    return sources.select(
        "key",
        "source_size",
        F.lit(float(budget)).alias("budget"),
        target.alias("target"),
        F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0)).alias("epochs"),
    )


def _build_hash_histogram(hashed_docs: DataFrame, shift: int) -> DataFrame:
    buckets = hashed_docs.groupBy("key", F.shiftright("hash", shift).alias("bucket"))
    return buckets.agg(
        F.sum("size").alias("held"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )


def _compute_sampling_thresholds(
    hashed_docs: DataFrame, histogram: DataFrame, targets: DataFrame
) -> DataFrame:
    """Find the hash threshold that best fits the final partial epoch, per source and budget."""
    remaining = F.col("left")
    bucket_size = F.col("held")
    partial_epoch_size = F.col("target") - F.col("epochs") * F.col("source_size")
    bucket_targets = targets.select(
        "key",
        "budget",
        F.lit(0).cast("long").alias("parent"),
        partial_epoch_size.alias("left"),
    )
    # Each window partition holds one bucket's children, so at most 2 ** BUCKET_BITS rows.
    preceding_size = (
        F.sum(bucket_size).over(Window.partitionBy("key", "budget").orderBy("bucket"))
        - bucket_size
    )
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        children = histogram.withColumn("parent", F.shiftright("bucket", BUCKET_BITS))
        candidates = children.join(bucket_targets, ["key", "parent"]).withColumn(
            "left", remaining - preceding_size
        )
        boundary = materialize(
            candidates.filter((remaining >= 0) & (remaining < bucket_size))
        )
        if boundary.filter("low < high").isEmpty():
            break
        bucket_targets = boundary.select(
            "key", "budget", F.col("bucket").alias("parent"), "left"
        )
        hashed_docs = hashed_docs.withColumn("parent", F.shiftright("hash", shift))
        hashed_docs = materialize(
            lookup_join(hashed_docs, bucket_targets, ["key", "parent"], "left_semi")
        )
        histogram = _build_hash_histogram(hashed_docs, shift - BUCKET_BITS)
    threshold = F.col("low") + (2 * remaining >= bucket_size).cast("long")
    return boundary.select("key", "budget", threshold.alias("threshold"))
