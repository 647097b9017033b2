"""Tests for toxicity scoring. The toxic terms are synthetic words invented for these tests."""

from __future__ import annotations

import pytest

from tests.llm.support import create_documents_df, table, generate_words
from tests.support import collect_rows
from waybill.llm.queries import read_table, toxicity_scores
from waybill.llm.toxicity import score_toxicity, train_toxicity_model

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["zog", "blorple", "snarfwit"]


def test_detects_single_insult_at_any_text_length_and_ignores_similar_text(
    spark, chance
):
    vocabulary = generate_words(chance, 800)

    def generate_text(num_words: int, *insults: str) -> str:
        return " ".join([*chance.choices(vocabulary, k=num_words), *insults])

    toxic_flags = [int(n % 6 == 0) for n in range(360)]
    texts = [
        generate_text(chance.randint(5, 200), *chance.sample(INSULTS, flag))
        for flag in toxic_flags
    ]
    cooccurring_words = " ".join(generate_words(chance, 80))
    texts, toxic_flags = (
        texts + [f"{cooccurring_words} zog {n}" for n in range(40)],
        toxic_flags + [1] * 40,
    )
    labels = [*enumerate(toxic_flags), (0, 1), (1, None), (None, 1), (999, 1), (400, 0)]
    model = train_toxicity_model(
        create_documents_df(spark, [*texts, None]), table(spark, labels, LABELS_SCHEMA)
    )
    toxic_texts = [
        generate_text(30, "Zog!"),
        generate_text(100_000, "blorple"),
        "snarfwit",
    ]
    clean_texts = [
        generate_text(30, "zoge"),
        generate_text(100_000),
        cooccurring_words,
        None,
        "",
        "?!",
    ]

    scored_rows = (
        score_toxicity(create_documents_df(spark, toxic_texts + clean_texts), model)
        .orderBy("doc_id")
        .collect()
    )

    assert [row.score >= 0.5 for row in scored_rows] == [True] * 3 + [False] * 6
    assert [row.score for row in scored_rows[-3:]] == [0] * 3


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (1, 0)]], ids=["unlabelled", "all_ordinary"]
)
def test_predicts_non_toxic_without_positive_labels(spark, labels):
    docs_df = create_documents_df(spark, ["some words", "other words"])

    model = train_toxicity_model(docs_df, table(spark, labels, LABELS_SCHEMA))

    assert (
        score_toxicity(docs_df.union(docs_df), model).filter("score < 0.5").count() == 4
    )
    assert score_toxicity(docs_df.limit(0), model).count() == 0


def test_holdout_precision_and_recall_meet_thresholds(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    scores_df = toxicity_scores(spark, folder).join(
        read_table(spark, folder, "labels"), "doc_id"
    )

    pairs = collect_rows(scores_df.filter("held_out").select("toxic", "predicted"))

    tp, fn, fp = map(pairs.count, [(1, 1), (1, 0), (0, 1)])
    assert tp / (tp + fn) >= 0.9 and tp / (tp + fp) >= 0.9
