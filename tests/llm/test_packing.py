"""Tests that sequence packing is lossless and matches a reference best-fit implementation."""

from __future__ import annotations

import os
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import create_documents_df, table, generate_words
from tests.support import assert_same_rows
from waybill.llm import tokens
from waybill.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    repartition_pieces,
    pack_pieces,
    pack_documents,
)
from waybill.llm.queries import packed_pieces
from waybill.llm.tokens import DEFAULT_TOKENIZER, SegmentEncoder, tokenize_documents

PIECES_SCHEMA = "doc_id long, piece int, length long"


def read_tokenizer_definition(name: str = DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_packer_selects_best_fit_and_closes_fullest_bin(lengths, max_open_bins):
    packer, free_space, used_by_bin = (
        BestFitPacker(20, max_open_bins),
        [],
        defaultdict(int),
    )
    for length in lengths:
        available = min((space for space in free_space if space >= length), default=20)
        if available < 20:
            free_space.remove(available)
        if available > length:
            free_space = [
                *sorted(free_space)[len(free_space) == max_open_bins :],
                available - length,
            ]

        bin_id, offset = packer.place(length)

        assert offset == 20 - available == used_by_bin[bin_id]
        used_by_bin[bin_id] += length


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_cached_segment_encoding_matches_reference_tokenizer(chance, monkeypatch, name):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 50_000)
    fragments = [
        *"ab  \n\n.,'1é\xa0 \x85\t\0📦語",
        "'s",
        "'re",
        "<|endoftext|>",
        "\r\n",
    ]
    encoder = SegmentEncoder(read_tokenizer_definition(name))
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    for batch_size in (1, 400, 400, 400):
        texts = [
            "".join(chance.choices(fragments, k=n % 40)) for n in range(batch_size)
        ]

        actual = encoder.encode([text.encode() for text in texts])

        expected = tokenizer.encode_batch(texts, add_special_tokens=False)
        assert [ids.tolist() for ids in actual] == [
            encoding.ids for encoding in expected
        ]


def test_document_tokens_round_trip_through_packing(spark, chance):
    texts = [
        None,
        "",
        " a" * 63,
        " a" * 64,
        " a" * 127,
        " ".join(generate_words(chance, 20_000)),
    ]
    texts += [
        " ".join(generate_words(chance, chance.randint(1, 40))) for _ in range(200)
    ]
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())

    packed_df = pack_documents(
        create_documents_df(spark, texts), capacity=64, open_bins=50
    ).coalesce(1)

    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4") for row in sequence_rows
    }
    assert max(map(len, sequences.values())) == 64
    tokens_by_doc = defaultdict(list)
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert row.start == len(tokens_by_doc[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        tokens_by_doc[row.doc_id] += sequences[row.sequence_id][row.offset :][
            : row.length
        ].tolist()
    assert list(tokens_by_doc.values()) == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def test_packing_handles_edge_cases_and_is_partition_independent(spark, chance):
    rows = [(n, 0, chance.randint(1, 10)) for n in range(300)]
    pieces_df = table(
        spark, [*rows, *rows[:5], (None, None, 3), (7, 1, None)], PIECES_SCHEMA
    )

    packed_df = pack_pieces(
        repartition_pieces(pieces_df, 100), capacity=10, open_bins=4
    )

    assert packed_df.count() == 307
    assert_same_rows(
        pack_pieces(repartition_pieces(packed_df.repartition(7), 100), 10, open_bins=4),
        packed_df,
    )
    assert pack_pieces(tokenize_documents(create_documents_df(spark, []))).count() == 0
    with pytest.raises(ValueError, match="doesn't fit"):
        BestFitPacker(10, 4).place(11)


def test_sample_sequence_count_is_near_optimal(spark, sample):
    packed_pdf = (
        packed_pieces(spark, sample).orderBy("sequence_id", "offset").toPandas()
    )

    end_offsets = packed_pdf.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets == packed_pdf.offset + packed_pdf.length
    ).all() and end_offsets.max() == 2048
    assert packed_pdf.sequence_id.nunique() <= 1.01 * packed_pdf.length.sum() / 2048
