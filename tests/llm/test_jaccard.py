"""Tests for the Jaccard join against a brute-force all-pairs reference. All texts are synthetic."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import create_documents_df, table, generate_words
from tests.support import assert_same_rows
from waybill.llm.jaccard import census, join
from waybill.llm.jaccard.components import connected_components
from waybill.llm.jaccard.divide_skip import Block, InvertedLists, merge_skip
from waybill.llm.jaccard.families import searches
from waybill.llm.jaccard.join import find_jaccard_groups, deduplicate_by_group
from waybill.llm.queries import NEAR_DUPLICATE_GROUPS_SQL, near_duplicate_groups
from waybill.sources.scratch import create_local_dataframe

SETS_STRATEGY = st.lists(
    st.sets(st.integers(0, 25)).map(sorted), min_size=1, max_size=25
)


def compute_expected_groups(
    texts: list[str | None], width: int, threshold_pct: int
) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        return {tuple(words[start : start + width]) for start in starts}

    sets, groups, degrees = (
        list(map(get_shingles, texts)),
        list(range(len(texts))),
        Counter(),
    )
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if a and 100 * len(a & b) >= threshold_pct * len(a | b):
            degrees.update((i, j))
            low, high = sorted((groups[i], groups[j]))
            groups = [low if group == high else group for group in groups]
    return [(n, len(sets[n]), groups[n], degrees[n]) for n in range(len(texts))]


@settings(deadline=None)
@given(SETS_STRATEGY, st.integers(1, 8))
def test_merge_skip_and_divide_skip_match_brute_force(sets, threshold):
    counts = Counter(member for members in sets for member in members)
    assert merge_skip(sets, threshold) == {
        member: n for member, n in counts.items() if n >= threshold
    }

    arrays = [np.array(members, np.int64) for members in sets]
    actual = zip(*InvertedLists(arrays).divide_skip(arrays[0], threshold), strict=True)
    overlaps = enumerate(len({*sets[0]} & {*members}) for members in sets)
    assert list(actual) == [(set_id, n) for set_id, n in overlaps if n >= threshold]


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_block_search_is_exact_for_sets_with_common_core(chance, threshold):
    def generate_variant() -> set[int]:
        core_members = chance.sample(range(40), chance.choice([5, 30, 37, 40]))
        return {*core_members, *chance.sample(range(40, 55), chance.randint(0, 8))}

    sets = [generate_variant() for _ in range(150)]
    block = Block([np.array(sorted(members)) for members in sets[:100]], threshold)

    for query in sets:
        is_similar = [
            len(query & other) >= threshold * len(query | other) for other in sets[:100]
        ]
        assert (
            block.similar(np.array(sorted(query))).tolist()
            == np.flatnonzero(is_similar).tolist()
        )


@pytest.mark.parametrize(
    ("width", "percent", "block"), [(3, 90, 20_000), (5, 80, 2500)]
)
def test_groups_match_all_pairs_reference(
    spark, chance, monkeypatch, width, percent, block
):
    monkeypatch.setattr(census, "CHUNK_SHINGLES", 3000)
    monkeypatch.setattr(census, "RANGE_TEXT_BYTES", 20_000)

    def mutate(words: list[str], num_edits: int) -> list[str]:
        positions = chance.sample(range(len(words)), num_edits)
        return [
            chance.choice("xyz") if i in positions else word
            for i, word in enumerate(words)
        ]

    frequent_doc = generate_words(chance, 120)
    prefix = generate_words(chance, 60)
    chain = [generate_words(chance, 100)]
    for _ in range(30):
        chain.append(mutate(chain[-1], 1))
    word_lists = [
        *chain,
        *[frequent_doc] * 30,
        *(mutate(frequent_doc, chance.randint(1, 4)) for _ in range(90)),
    ]
    word_lists += [
        prefix + generate_words(chance, chance.randint(0, 25)) for _ in range(60)
    ]
    word_lists += [chance.choices("ab", k=chance.randint(1, 30)) for _ in range(60)]
    boundary_doc = generate_words(chance, 9 + width)
    long_doc = generate_words(chance, 20_000)
    word_lists += [
        boundary_doc,
        boundary_doc[:-1],
        boundary_doc[:-2],
        boundary_doc[:-3],
        long_doc,
        mutate(long_doc, 50),
    ]
    texts = [*map(" ".join, word_lists), None, "", " \n", "", "É b", "é\tB", "É\x0bB"]
    chance.shuffle(texts)

    groups_df = find_jaccard_groups(
        create_documents_df(spark, texts), width, percent / 100, block
    )

    assert_same_rows(groups_df, compute_expected_groups(texts, width, percent))


@pytest.mark.parametrize("fan_out", [100, 3], ids=["direct", "two_levels_of_relays"])
def test_profiling_computes_exact_posting_list_lengths(spark, monkeypatch, fan_out):
    for name, value in {"CHUNK_SHINGLES": 9, "RANGE_TEXT_BYTES": 10**5}.items():
        monkeypatch.setattr(census, name, value)
    monkeypatch.setattr(census, "MAX_FAN_OUT", fan_out)
    # Word n appears in n documents. Whitespace padding makes the corpus span about twenty ranges.
    doc_frequencies = [n for n in range(2, 21) for _ in range(n)]
    docs = create_documents_df(
        spark, [f"everywhere w{n}".ljust(10_000) for n in doc_frequencies]
    )

    profiles_df = census.profile_documents(
        docs.selectExpr("doc_id", "binary(text)"), 1, Fraction(1)
    )

    assert_same_rows(
        profiles_df.select("doc_id", "longest_short"), enumerate(doc_frequencies)
    )


def test_large_near_duplicate_group_avoids_pairwise_comparisons(
    spark, chance, monkeypatch
):
    search_dfs = []
    monkeypatch.setattr(
        join,
        "searches",
        lambda *args: search_dfs.append(searches(*args)) or search_dfs[0],
    )
    original = generate_words(chance, 200)
    edits = enumerate([*range(200)] * 15)
    texts = [
        " ".join([*original[:pos], str(n), *original[pos + 1 :]]) for n, pos in edits
    ]

    groups_df = find_jaccard_groups(
        create_documents_df(spark, texts), 3, 0.9, block_shingles=20_000
    )

    assert_same_rows(groups_df, [(n, 198, 0, 2999) for n in range(3000)])
    assert search_dfs[0].count() < 3 * len(texts)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, chance):
    text = " ".join(generate_words(chance, 50))
    rows = [(-4, text), (-4, text), (None, text), (9, text + " more"), (5, None)]
    docs = table(spark, rows, "doc_id int, text string")

    groups_df = find_jaccard_groups(docs)
    deduplicated_df = deduplicate_by_group(docs, groups_df)

    assert_same_rows(groups_df, [(-4, 46, -4, 1), (9, 47, -4, 1), (5, 0, 5, 0)])
    assert_same_rows(deduplicated_df, docs.filter("doc_id != 9"))
    assert find_jaccard_groups(docs.limit(0)).count() == 0


def test_connected_components_converges_quickly_on_long_path(spark, stored):
    edges = [(n, n + 1) for n in range(64)] + [(100, 99), (99, 100), (7, 7)]

    components_df = connected_components(
        create_local_dataframe(spark, edges, "a long, b long")
    )

    assert_same_rows(components_df, [*((n + 1, 0) for n in range(64)), (100, 99)])
    assert len(stored) <= 15


def test_sample_groups_match_reference_sql(spark, data_dir):
    sf_dir = data_dir / "sf0.001"
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sf_dir}/documents.parquet'"
        )
        expected = connection.sql(NEAR_DUPLICATE_GROUPS_SQL).fetchall()
    assert_same_rows(near_duplicate_groups(spark, str(sf_dir)), expected)
