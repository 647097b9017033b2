"""Tests for license detection on synthetic text with embedded license notices."""

from __future__ import annotations

import re

import pytest

from tests.llm.support import (
    assert_no_python_or_cross_joins,
    create_documents_df,
    table,
    generate_words,
)
from tests.support import assert_same_rows
from waybill.llm import licenses
from waybill.llm.license_notices import NOTICES
from waybill.llm.licenses import LshParams, find_licenses


def get_word_bigrams(text: str) -> set[tuple[str, str]]:
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:]))


def test_detects_notices_at_any_offset_and_distinguishes_similar_licenses(
    spark, chance, stored
):
    cases = [
        (name, text, offset)
        for name in NOTICES
        for text in NOTICES[name]
        for offset in range(4)
    ]
    texts = [
        " ".join(
            [
                *generate_words(chance, offset),
                text,
                *generate_words(chance, offset // 2),
            ]
        )
        for _, text, offset in cases
    ]

    matches_df = find_licenses(create_documents_df(spark, texts))

    expected = [
        (doc_id, name, 1.0, offset, offset + len(re.findall(r"[^\W_]+", text)))
        for doc_id, (name, text, offset) in enumerate(cases)
    ]
    assert_same_rows(matches_df, expected)
    assert_no_python_or_cross_joins([matches_df, *stored])


def test_edited_notices_match_iff_containment_meets_threshold(spark, chance):
    notice, texts = generate_words(chance, 41), []
    for _ in range(150):
        edited = list(notice)
        for _ in range(chance.randint(0, 7)):
            pos = chance.randrange(len(edited))
            edited[pos : pos + chance.randint(0, 1)] = generate_words(
                chance, chance.randint(0, 1)
            )
        texts.append(
            " ".join(
                [*generate_words(chance, 9), *edited, *generate_words(chance, 9)]
            ).upper()
        )
    notice_bigrams = get_word_bigrams(" ".join(notice))

    matches_df = find_licenses(
        create_documents_df(spark, texts), {"own": [" ".join(notice)]}
    )

    containments = [
        (doc_id, len(notice_bigrams & get_word_bigrams(text)) / 40)
        for doc_id, text in enumerate(texts)
    ]
    expected = [row for row in containments if row[1] >= 0.8]
    assert 50 < len(expected) < 150
    assert_same_rows(matches_df.select("doc_id", "containment"), expected)


def test_handles_edge_case_documents_and_notices(spark, chance):
    dual_license = "Licensed under the MIT License. Licensed under the Apache License, Version 2.0."
    scattered = "released under x x x x x x under the x x x x x x the MIT x x x x x x MIT license"
    long_text = " ".join([*generate_words(chance, 100_000), "All rights reserved"])
    rows = [
        (0, None),
        (1, ""),
        (2, "all"),
        (None, dual_license),
        (3, dual_license),
        (3, dual_license),
    ]
    docs = table(
        spark, [*rows, (4, scattered), (5, long_text)], "doc_id long, text string"
    )

    matches_df = find_licenses(docs).select("doc_id", "license", "start_word")

    rights_reserved_row = (5, "LicenseRef-All-Rights-Reserved", 100_000)
    assert_same_rows(
        matches_df, [(3, "MIT", 0), (3, "Apache-2.0", 5), rights_reserved_row]
    )
    assert find_licenses(docs.limit(0)).count() == 0
    assert find_licenses(docs, {}).count() == 0
    with pytest.raises(ValueError, match="two words"):
        find_licenses(docs, {"short": ["MIT"]})


def test_selects_best_match_across_broadcast_batches(
    spark, chance, monkeypatch, stored
):
    prefix = generate_words(chance, 20)
    unrelated = " ".join(generate_words(chance, 12))
    first, second = (" ".join([*prefix, suffix]) for suffix in ("one", "two"))
    monkeypatch.setattr(licenses, "MAX_INDEX_ROWS", 1)

    notices = {"first": [first], "second": [second], "apart": [unrelated]}
    matches_df = find_licenses(
        create_documents_df(spark, [first, f"{second} {unrelated}"]), notices
    )

    assert sum("containment" in df.columns for df in stored) == len(notices)
    assert_same_rows(
        matches_df.select("doc_id", "license"),
        [(0, "first"), (1, "second"), (1, "apart")],
    )


@pytest.mark.parametrize(
    "banding", [LshParams(), LshParams(window=8, stride=4, rows=3, recall=0.99)]
)
def test_uses_minimum_band_count_for_target_recall(banding):
    sizes = range(1, 60)
    min_similarity = min(banding.least_similarity(size, 0.8) for size in sizes)
    num_bands = banding.bands(sizes, 0.8)

    def compute_recall(count: int) -> float:
        return 1 - (1 - min_similarity**banding.rows) ** count

    assert compute_recall(num_bands - 1) < banding.recall <= compute_recall(num_bands)
