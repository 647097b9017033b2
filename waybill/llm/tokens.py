"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from waybill.llm.columns import text_or_empty
from waybill.llm.tasks import Batches, map_batches, text_slices

SEQUENCE_LENGTH = 2048
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

PIECE_COLUMNS = "doc_id long, piece int, start long, length long, ids binary"

# Size limit of a worker's segment cache. Above it, the newest (rarest) entries are evicted.
MEMORY_BYTES = 24 * 2**20
_SLICE_BYTES = 2**20
_SEGMENTS_PER_CALL = 4096
_MAX_CACHE_CHUNKS = 512
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_CACHE_SCHEMA = pa.schema({"segment": pa.binary(), "ids": _TOKEN_IDS_TYPE})


def tokenize_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    length: int = SEQUENCE_LENGTH,
    separator: int = 0,
) -> DataFrame:
    """Tokenize documents and return one row per piece.

    The columns are ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32).

    Each document is encoded as its token ids followed by ``separator``; null or empty text yields
    only the separator. Only documents longer than ``length`` are split, with the remainder in the
    first piece. Duplicate rows produce duplicate pieces, and null document ids pass through.

    ``tokenizer_file`` is a ``tokenizers`` library file, by default ``byte_bpe_50k.json`` in
    ``$TOKENIZER_DIR``. It is read on the driver and sent to executors, which don't need the file.
    """
    tokenize_partition = make_partition_tokenizer(tokenizer_file, length, separator)
    return map_batches(select_binary_texts(docs), tokenize_partition, PIECE_COLUMNS)


def select_binary_texts(docs: DataFrame) -> DataFrame:
    """Select the input columns for the function returned by ``make_partition_tokenizer``."""
    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )


def make_partition_tokenizer(
    tokenizer_file: str | None, length: int, separator: int
) -> Callable[[Batches], Iterator[list[tuple]]]:
    """Build the partition function for ``tokenize_documents``, which yields ``PIECE_COLUMNS``."""
    path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    definition = Path(path).read_text(encoding="utf-8")

    def tokenize_partition(batches: Batches) -> Iterator[list[tuple]]:
        encoder = _get_worker_encoder(definition)
        separator_bytes = separator.to_bytes(4, "little")
        for batch in text_slices(batches, "text", _SLICE_BYTES):
            pieces = []
            encoded_docs = encoder.encode(batch["text"].to_pylist())
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoded_docs, strict=True
            ):
                token_bytes, n_tokens = ids.tobytes() + separator_bytes, len(ids) + 1
                bounds = pairwise(
                    [0, *range(n_tokens % length or length, n_tokens + 1, length)]
                )
                pieces += [
                    (
                        doc_id,
                        piece_index,
                        start,
                        end - start,
                        token_bytes[4 * start : 4 * end],
                    )
                    for piece_index, (start, end) in enumerate(bounds)
                ]
            yield list(zip(*pieces, strict=True))

    return tokenize_partition


class SegmentEncoder:
    """A tokenizer wrapper that returns the same ids but caches the encoding of each distinct word.

    A byte-level tokenizer never merges across word boundaries, so texts are split there and each
    segment's ids are cached. For any other tokenizer, each text is treated as a single segment.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_words = _splits_at_word_ends(self._tokenizer)
        self._known = _CACHE_SCHEMA.empty_table()

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the token ids of each UTF-8 text, without adding special tokens."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_ends = np.cumsum([0, *map(len, texts)])
        is_boundary = (
            _find_word_boundaries(data)
            if self._cuts_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_ends] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

        dict_array = segments.dictionary_encode()
        tokens = self._ids_of(dict_array.dictionary).take(dict_array.indices)
        ids = tokens.values.to_numpy()
        ends = tokens.offsets.to_numpy()[offsets.searchsorted(text_ends)]
        return [
            ids[start:end].astype("<u4", copy=False) for start, end in pairwise(ends)
        ]

    def _ids_of(self, segments: pa.Array) -> pa.Array:
        """Return the token ids of each distinct segment, encoding and caching any cache misses.

        The lookup builds a hash table of the few requested segments rather than the whole cache.
        """
        if (
            self._known.nbytes > MEMORY_BYTES
            or self._known["ids"].num_chunks > _MAX_CACHE_CHUNKS
        ):
            batches = self._known.to_batches()
            self._known = pa.Table.from_batches(
                batches[: len(batches) * 3 // 4], _CACHE_SCHEMA
            )
        positions = pc.index_in(self._known["segment"], segments)
        cached_ids = self._known["ids"].filter(positions.is_valid()).chunks
        hits = positions.drop_null().to_numpy()
        misses = np.setdiff1d(np.arange(len(segments)), hits, assume_unique=True)
        uncached = segments.take(misses)
        ids = pa.chunked_array(
            [*self._encode_new(uncached)], _TOKEN_IDS_TYPE
        ).combine_chunks()
        self._known = pa.concat_tables(
            [self._known, pa.table([uncached, ids], schema=_CACHE_SCHEMA)]
        )
        return pa.concat_arrays([*cached_ids, ids]).take(
            np.concatenate([hits, misses]).argsort()
        )

    def _encode_new(self, segments: pa.Array) -> Iterator[pa.Array]:
        for start in range(0, len(segments), _SEGMENTS_PER_CALL):
            batch = segments[start : start + _SEGMENTS_PER_CALL].to_pylist()
            texts = [segment.decode(errors="replace") for segment in batch]
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            yield pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> SegmentEncoder:
    """Return the Python worker's shared encoder, so later tasks reuse its cache of common words."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return SegmentEncoder(definition)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the byte offsets that are word boundaries.

    A boundary precedes a space or newline that ends a word, or a period or comma after a letter.
    """
    previous, following = data[:-1], data[1:]
    is_visible = (previous > 0x20) & (previous < 0x7F)
    # Two-byte characters at or above U+00C0 are never whitespace.
    is_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_letter = ((previous | 0x20) >= ord("a")) & ((previous | 0x20) <= ord("z"))
    is_whitespace = (following == ord(" ")) | (following == ord("\n"))
    is_punctuation = (following == ord(".")) | (following == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_visible & is_whitespace) | (is_letter & is_punctuation)
    return is_boundary


def _splits_at_word_ends(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or _find_word_boundaries(
                np.frombuffer(token.content.encode(), np.uint8)
            ).any()
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
