"""N-gram Jaccard similarity join: link near-duplicate documents and group them into components.

1. Corpus-wide document frequencies determine each document's prefix of rarest shingles. Identical
   sets are deduplicated, and a set whose prefix shingles occur in no other set is pruned.
2. The remaining sets are indexed in blocks of bounded size, with near-duplicates co-located. A
   block probes another only if they share a prefix shingle and aren't already guaranteed to link.
3. DivideSkip finds, within a block, every set that has the required overlap with a query.

Each task emits per-set link counts and a spanning forest, never the individual pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.jaccard.census import profile_documents
from waybill.llm.jaccard.components import connected_components
from waybill.llm.jaccard.divide_skip import Block
from waybill.llm.jaccard.families import searches, find_guaranteed_links, assign_rings
from waybill.llm.jaccard.shingles import fingerprint, compute_shingle_set
from waybill.llm.tasks import Batches, map_batches, map_groups, numpy_rows, text_slices
from waybill.operators.joins import lookup_join, skew_join
from waybill.sources.scratch import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BLOCK_SHINGLES = 500_000

# Added to each set's shingle count to limit how many tiny sets fit in one block.
_SET_OVERHEAD = 150
_CANDIDATE_SET_SCHEMA = (
    "set_id long, copies long, shingles array<long>, volume long, short_lists array<long>,"
    " anchor long"
)


def find_jaccard_groups(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Two documents are linked if the Jaccard similarity of their ``width``-word shingle sets is at
    least ``threshold``. ``component_id`` is the smallest id in the connected component, and
    ``n_links`` counts directly linked documents, including exact duplicates. Shingles are compared
    by 64-bit hashes; nothing else is approximate.

    A null text, or one without words, has no shingles and no links. Rows with a null id are
    dropped. Rows that share an id are one document, using the text with the smallest fingerprint.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    texts = texts.filter("doc_id IS NOT NULL")

    search_keys = ["short_mask", "longest_short", "anchor_place"]
    min_profile = F.min(F.struct("fingerprint", "n_shingles", *search_keys)).alias(
        "profile"
    )
    profiles = (
        profile_documents(texts, width, exact_threshold)
        .groupBy("doc_id")
        .agg(min_profile)
    )
    profiles = materialize(profiles.select("doc_id", "profile.*"))
    sets = materialize(
        profiles.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("set_id"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in search_keys),
        )
    )
    candidates = assign_rings(
        _materialize_candidate_sets(texts, sets, width), exact_threshold, block_shingles
    )
    cells = searches(candidates, block_shingles)
    search = partial(_find_similar_sets, threshold=exact_threshold)
    search_results = map_groups(
        cells, ["cell"], search, "set_id long, root long, links long"
    )
    matches = materialize(search_results.union(find_guaranteed_links(candidates)))
    roots = connected_components(matches.select("set_id", "root")).withColumnRenamed(
        "node", "set_id"
    )
    link_counts = matches.groupBy("set_id").agg(F.sum("links").alias("links"))
    components = sets.join(
        link_counts.join(roots, "set_id", "left"), "set_id", "left"
    ).select(
        "fingerprint",
        F.coalesce("root", "set_id").alias("component_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
    return skew_join(
        profiles, components.filter("n_links > 0"), "fingerprint", "left"
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the rows of ``docs`` with the smallest id in their group, dropping null ids."""
    duplicate_ids = materialize(
        groups.filter("doc_id != component_id").select("doc_id")
    )
    duplicate_ids = duplicate_ids.select(
        F.col("doc_id").cast(docs.schema["doc_id"].dataType)
    )
    deduplicated = lookup_join(docs, duplicate_ids, "doc_id", "left_anti")
    return deduplicated.filter("doc_id IS NOT NULL").select(docs["*"])


def _materialize_candidate_sets(
    texts: DataFrame, sets: DataFrame, width: int
) -> DataFrame:
    """Recompute and materialize the sets with a prefix shingle that occurs in another set."""
    candidates = sets.filter("longest_short > copies").withColumn(
        "doc_id", F.col("set_id")
    )
    joined = lookup_join(texts, materialize(candidates), "doc_id")

    def shingle_row(row: dict) -> Iterator[tuple]:
        shingles = compute_shingle_set(row["text"], width).view(np.int64)
        if fingerprint(shingles) == row["fingerprint"]:
            prefix_indices = np.flatnonzero(
                np.unpackbits(np.frombuffer(row["short_mask"], np.uint8))
            )
            anchor = shingles[row["anchor_place"]]
            volume = len(shingles) + _SET_OVERHEAD
            yield row["set_id"], row["copies"], shingles, volume, shingles[
                prefix_indices
            ], anchor

    def shingle_batches(batches: Batches) -> Iterator[list[tuple]]:
        for batch in text_slices(batches, "text"):
            if records := [
                record for row in batch.to_pylist() for record in shingle_row(row)
            ]:
                yield list(zip(*records, strict=True))

    return materialize(map_batches(joined, shingle_batches, _CANDIDATE_SET_SCHEMA))


def _find_similar_sets(
    group: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each linked set's id, smallest reachable id in this cell and linked document count."""
    group = group.take(np.unique(group["set_id"].to_numpy(), return_index=True)[1])
    group = group.sort_by([("is_guest", "ascending"), ("set_id", "ascending")])
    ids = group["set_id"].to_numpy()
    copies = group["copies"].to_numpy()
    sets = numpy_rows(group["shingles"])
    n_indexed = len(sets) - np.count_nonzero(group["is_guest"].to_numpy())
    roots = ids.copy()
    link_counts = np.zeros(len(sets), np.int64)
    if len(sets) > 1:
        block = Block(sets[:n_indexed], threshold)
        for query_index in np.flatnonzero(group["asks"].to_numpy()):
            matches = block.similar(sets[query_index])
            matches = matches[matches < query_index]
            link_counts[query_index] += copies[matches].sum()
            link_counts[matches] += copies[query_index]
            to_merge = np.append(roots[matches], roots[query_index])
            roots[np.isin(roots, to_merge[to_merge > to_merge.min()])] = to_merge.min()
    return ids[link_counts > 0], roots[link_counts > 0], link_counts[link_counts > 0]
