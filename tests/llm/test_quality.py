"""Tests for the compiled quality rules against a pure Python reference. All texts are synthetic."""

from __future__ import annotations

from collections import Counter

from tests.llm.support import (
    WORD,
    assert_no_python_or_cross_joins,
    create_documents_df,
    table,
    generate_words,
)
from tests.support import assert_same_rows, get_final_plan, collect_rows
from waybill.llm.quality import Rule, apply_rules
from waybill.llm.queries import quality_verdicts, read_table

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def compute_expected_counts(doc_id: int, text: str | None) -> tuple:
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark, chance):
    fragments = [
        "a ",
        "a ",
        "a ",
        "a ",
        "b\t",
        "\n",
        "\r\n",
        "\x0b",
        "📦# ",
        "\xa0",
        "<|",
    ]
    texts = [None, "", " \n \n", "a " * 7, "a " * 8, "a " * 9, "ab cd " * 60_000]
    texts += [
        "".join(chance.choices(fragments, k=chance.randint(1, 150))) for _ in range(200)
    ]

    counts_df = apply_rules(create_documents_df(spark, texts)).select(COUNT_COLUMNS)

    assert_same_rows(
        counts_df, [compute_expected_counts(*row) for row in enumerate(texts)]
    )


def test_each_low_quality_text_fails_only_its_matching_rule(spark, chance):
    words = [
        word
        for pair in zip(generate_words(chance, 40), ["the", "und"] * 20)
        for word in pair
    ]
    text_by_rule = {
        "": " ".join(words),
        "too_short": " ".join(words[:19]),
        "repeated_passages": " ".join(words * 2),
        "symbols": " ### ".join(words),
        "shouting": " ".join(words).upper(),
        "no_stop_words": " ".join(words[::2]),
        "stutter": " ".join(f"{word} {word}" for word in words),
        "repeated_lines": " ".join(words) + "\nmenu" * 3,
        "teasers": "".join(f"{b} {a}...\n" for a, b in zip(words[::2], words[1::2])),
    }
    results = (
        apply_rules(create_documents_df(spark, text_by_rule.values()))
        .orderBy("doc_id")
        .collect()
    )

    assert [(",".join(row.failed_rules), row.kept) for row in results] == [
        (rule, not rule) for rule in text_by_rule
    ]


def test_threshold_is_inclusive_and_every_row_is_evaluated(spark):
    rules = [Rule("symbols", "symbol_ratio", most=0.3)]
    at_threshold, above_threshold = "# " * 3 + "a " * 7, "# " * 4 + "a " * 6
    rows = [(None, at_threshold), (1, above_threshold), (1, above_threshold)]
    docs = table(spark, rows, "doc_id long, text string")

    result_df = apply_rules(docs, rules).select("doc_id", "kept")

    assert_same_rows(result_df, [(None, True), (1, False), (1, False)])
    assert apply_rules(docs.limit(0), rules=[]).count() == 0


def test_sample_results_match_reference_without_shuffle(spark, sample):
    result_df = quality_verdicts(spark, sample)
    rows = collect_rows(read_table(spark, sample, "documents").select("doc_id", "text"))
    counts = [compute_expected_counts(*row) for row in rows]

    expected = [(*row, row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in counts]
    assert_same_rows(result_df.select(*COUNT_COLUMNS, "base_failed"), expected)
    assert "Exchange" not in get_final_plan(result_df)
    assert_no_python_or_cross_joins([result_df])
