"""Stage-by-stage tests for the corpus pipeline. The text and the credential are synthetic."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import table, generate_words
from waybill.operators import joins
from waybill.sources.scratch import materialize

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stage_outputs_propagate_downstream(spark, chance, tmp_path, monkeypatch):
    # Simulate a large corpus, where no per-document results are small enough for a broadcast hint.
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    alphabets = {"aa": "abcdefg", "oo": "hiklmno"}
    langs = [*alphabets] * 30
    texts = [" ".join(generate_words(chance, 100, alphabets[lang])) for lang in langs]
    secret = hashlib.sha1(b"made up").hexdigest()
    texts[1] += f" token = {secret}"
    texts += [texts[0], texts[2] + " abc", None, "", "12 34"]
    rows = [
        (
            n,
            text,
            langs[n] if n < 60 else None,
            ["a", None][n % 2],
            text and len(text) or None,
        )
        for n, text in enumerate(texts)
    ]
    stage_dfs = [table(spark, rows, DOCS_SCHEMA)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], str(tmp_path))))

    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    _, filtered_pdf, deduplicated_pdf, redacted_pdf, mixed_pdf, packed_pdf = (
        df.toPandas() for df in stage_dfs
    )
    assert sorted(filtered_pdf.doc_id) == list(range(62))
    assert sorted(deduplicated_pdf.doc_id) == list(range(60))
    expected = [text.replace(f"token = {secret}", "[REDACTED]") for text in texts[:60]]
    assert redacted_pdf.sort_values("doc_id").text.tolist() == expected
    assert (redacted_pdf.n_chars == redacted_pdf.text.str.len()).all()
    assert Counter(mixed_pdf.source.isna()) == pytest.approx(
        {False: 20, True: 40}, abs=1
    )
    assert Counter(packed_pdf.doc_id) == Counter(mixed_pdf.doc_id)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    table(spark, [], DOCS_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
