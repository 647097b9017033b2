"""Tests for language identification on synthetic languages and held-out documents."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import create_documents_df, table, generate_words
from tests.support import assert_same_rows, collect_rows
from waybill.llm import language
from waybill.llm.columns import is_held_out
from waybill.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from waybill.llm.queries import document_languages, read_table
from waybill.llm.sampling import bounded_sample

LABELLED_DOCS_SCHEMA = "doc_id long, lang string, text string"
ALPHABETS = {"common": "abcdeilmn", "close": "abcdeorst", "rare": "αβγδεικλμ"}


def test_learns_rare_language_and_handles_edge_case_texts(spark, chance):
    def generate_text(lang: str, size: int = 30) -> str:
        return " ".join(generate_words(chance, size, ALPHABETS[lang]))

    langs = ["common"] * 400 + ["close"] * 100 + ["rare"] * 6
    rows = [(n, lang, generate_text(lang)) for n, lang in enumerate(langs)]
    rows += [rows[0], (600, None, "abc"), (601, "close", None)]
    rows += [(602, "mute", "42"), (None, "x", "x")]
    model = train_language_model(table(spark, rows, LABELLED_DOCS_SCHEMA), max_rows=90)
    mixed_text = f"{generate_text('common', 2000)} {generate_text('close', 200_000)}"
    docs = create_documents_df(
        spark, [*map(generate_text, ALPHABETS), mixed_text, None, "", "1 + 2 = ³"]
    )

    predictions = identify_languages(docs, model).orderBy("doc_id").collect()

    assert [row.lang_pred for row in predictions] == [
        *ALPHABETS,
        "close",
        "und",
        "und",
        "und",
    ]
    assert [row.score > 0.5 for row in predictions] == [True] * 4 + [False] * 3
    assert len(model.weights) < np.count_nonzero(model.idf < model.idf.max())
    assert_same_rows(filter_by_language_score(docs, model), docs.where("doc_id < 4"))


@pytest.mark.parametrize(
    ("rows", "answer"), [([], ("und", 0)), ([(0, "only", "a")], ("only", 1))]
)
def test_handles_zero_or_one_training_language(spark, rows, answer):
    model = train_language_model(table(spark, rows, LABELLED_DOCS_SCHEMA))

    assert collect_rows(
        identify_languages(create_documents_df(spark, ["text"]), model)
    ) == [(0, *answer)]
    assert identify_languages(create_documents_df(spark, []), model).count() == 0


def test_chunking_does_not_change_ngram_counts(chance, monkeypatch):
    text = " ".join(generate_words(chance, 300))
    expected = language.count_ngrams(text)
    monkeypatch.setattr(language, "_STRETCH", 97)
    assert np.array_equal(language.count_ngrams(text), expected)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(4)
    logits = rng.normal(0, 2, (5000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert language.fit_temperature(logits * 4, labels) == pytest.approx(4, rel=0.1)


def test_balanced_sample_respects_row_limit_and_keeps_small_groups(spark):
    df = spark.range(3000).withColumn(
        "kind", F.when(F.col("id") < 5, "rare").otherwise("usual")
    )
    sample_df = bounded_sample(df, "id", 100, balance="kind")

    counts = dict(collect_rows(sample_df.groupBy("kind").count()))
    assert counts["rare"] == 5 and 70 <= counts["usual"] <= 95
    assert_same_rows(
        bounded_sample(df.repartition(5), "id", 100, balance="kind"), sample_df
    )


def test_classifies_held_out_documents_without_label_leakage(spark, sample, tmp_path):
    docs = read_table(spark, sample, "documents")
    mislabelled_df = docs.withColumn(
        "lang", F.when(is_held_out(), "leaked").otherwise(F.col("lang"))
    )
    mislabelled_df.write.parquet(str(tmp_path / "documents.parquet"))

    predictions_pdf = (
        document_languages(spark, str(tmp_path)).join(docs, "doc_id").toPandas()
    )

    held_out_pdf = predictions_pdf[predictions_pdf.held_out]
    accuracy = (held_out_pdf.lang == held_out_pdf.lang_pred).mean()
    assert len(predictions_pdf) == docs.count() and "leaked" not in set(
        predictions_pdf.lang_pred
    )
    assert accuracy >= 0.98 and held_out_pdf.score.mean() == pytest.approx(
        accuracy, abs=0.02
    )
