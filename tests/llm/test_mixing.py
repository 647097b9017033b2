"""Tests for histogram-based source mixing against a sort-based reference."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.llm.support import assert_no_python_or_cross_joins, table
from tests.support import assert_same_rows, collect_rows
from waybill.llm.mixing import (
    assign_cyclic_weights,
    compute_mix,
    replicate_documents,
    compute_document_sizes,
)

SIZES_SCHEMA = "doc_id long, source string, size long"
DOCS_SCHEMA = "doc_id long, source string, text string"


def test_thresholds_match_hash_sort_and_copies_are_monotonic_in_budget(
    spark, chance, stored
):
    sources = ["hot"] * 12 + ["b"] * 5 + ["Z"] * 3 + [None]
    rows = [(n, chance.choice(sources), chance.randint(1, 400)) for n in range(30_000)]
    sizes_df = table(spark, rows, SIZES_SCHEMA)

    mix_df = compute_mix(sizes_df, assign_cyclic_weights(sizes_df), budgets=[0.2, 1.0])

    sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id"), 4)
    mix_pdf = mix_df.orderBy(sort_key).toPandas()
    for _, group in mix_pdf.groupby(["source", "budget"], dropna=False):
        epochs, remainder = divmod(group.target.iloc[0], group["size"].sum())
        midpoints = group["size"].cumsum() - group["size"] / 2
        assert group.copies.tolist() == (epochs + (midpoints <= remainder)).tolist()
    copies = mix_pdf.pivot(index="doc_id", columns="budget", values="copies")
    assert len(copies) == len(rows) and (copies[0.2] <= copies[1.0]).all()
    assert_no_python_or_cross_joins([mix_df, *stored])


def test_redistributes_excess_from_capped_sources(spark):
    # In code point order, the weights are Z=1, a=2, é=3 and null=1. é is capped first, then a.
    rows = [(0, "Z", 700), (1, "a", 130), (2, "é", 10), (3, None, 160), (4, None, None)]
    sizes_df = table(spark, rows, SIZES_SCHEMA)

    mix_df = compute_mix(sizes_df, assign_cyclic_weights(sizes_df)).where("size > 0")

    expected = [("Z", 290.0, 0), ("a", 390.0, 3), ("é", 30.0, 3), (None, 290.0, 2)]
    assert_same_rows(mix_df.select("source", "target", "copies"), expected)


def test_replication_preserves_all_columns(spark):
    rows = [(0, "a", "one two"), (0, "a", "one two"), (1, "unweighted", "w " * 4)]
    docs = table(spark, [*rows, (2, "void", None), (None, "void", "")], DOCS_SCHEMA)
    weights_df = table(
        spark, [("a", 1.0), ("void", 1.0)], "source string, weight double"
    )

    replicated_df = replicate_documents(
        docs, compute_mix(compute_document_sizes(docs), weights_df)
    )

    assert replicated_df.columns == docs.columns
    assert (
        collect_rows(replicated_df.select("text", "copies"))
        == [("one two", "extra")] * 4
    )


@pytest.mark.parametrize(
    "rows", [[], [(0, "a", None), (1, None, " ")]], ids=["empty", "wordless"]
)
def test_samples_nothing_when_corpus_has_no_words(spark, rows):
    sizes_df = compute_document_sizes(table(spark, rows, DOCS_SCHEMA))
    mix_df = compute_mix(sizes_df, assign_cyclic_weights(sizes_df))
    assert collect_rows(mix_df.select("target", "copies")) == [(0, 0)] * len(rows)
