"""Compute corpus-wide document frequencies to find each document's rarest shingles.

One row per shingle would shuffle several times the corpus size, and a frequent shingle would skew
a single task. Documents are therefore processed in chunks. Each chunk requests the frequency of
each distinct shingle once, in one compressed message per hash range, and the task that owns the
range responds with the totals.

With very many ranges those messages would be tiny, so they are routed through relays. Each relay
merges several chunks' requests for a wider range, forwards them, and routes the responses back.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.jaccard.shingles import fingerprint, compute_shingle_set
from waybill.llm.tasks import Batches, map_batches, map_groups, text_slices

CHUNK_SHINGLES = 2**19
RANGE_TEXT_BYTES = 6 * 2**20
# Maximum number of ranges a chunk or relay writes to. One level of relays then handles 100 TB.
MAX_FAN_OUT = 4096

_MAX_DOCS_PER_CHUNK = 2**16
_MESSAGE_SCHEMA = "address string, kind int, sender string, arrays array<binary>"
_PROFILE_SCHEMA = (
    "doc_id long, n_shingles long, fingerprint binary,"
    " short_mask binary, longest_short long, anchor_place int"
)
# Each requester also sends itself a roster, which maps the responses back to their shingle sets.
_ROSTER, _QUESTION, _ANSWER = range(3)


class _Message(NamedTuple):
    """A shuffle message, addressed as ``level range shard``. Chunks are at level 0."""

    address: str
    kind: int
    sender: str
    arrays: list[bytes]


def profile_documents(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Build a prefix-filter profile for each row of ``doc_id`` and binary ``text``.

    With shingles ordered by document frequency, two similar sets must share a shingle in their
    prefixes, the first ``n - ceil(threshold * n) + 1`` shingles of each. ``short_mask`` is a bitmask
    over the sorted set that marks the prefix shingles also found in another row, and
    ``longest_short`` is the highest frequency among them. ``anchor_place`` is the index of the
    anchor, a shingle that near-duplicates are very likely to select as well.
    """
    widths = _range_widths(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1)
    emit = partial(
        _emit_initial_messages, shingle_words=width, widths=widths, limit=CHUNK_SHINGLES
    )
    # Sort so that a retried task produces the same chunks.
    messages = map_batches(
        texts.sortWithinPartitions("doc_id", "text"), emit, _MESSAGE_SCHEMA
    )
    for _ in range(2 * len(widths) - 3):
        messages = map_groups(
            messages,
            ["address"],
            partial(_process_messages, widths=widths),
            _MESSAGE_SCHEMA,
        )
    return map_groups(
        messages,
        ["address"],
        partial(_build_profiles, threshold=threshold),
        _PROFILE_SCHEMA,
    )


def _range_widths(text_bytes: int) -> list[int]:
    """Return the hash range width at each level, starting with the full hash space at level 0."""
    # Truncated hashes occasionally collide. The ordering stays consistent, which is sufficient.
    hash_space = 2 ** min(text_bytes.bit_length() + 6, 62)
    n_ranges = math.ceil(text_bytes / RANGE_TEXT_BYTES)
    n_levels = max(math.ceil(math.log(n_ranges, MAX_FAN_OUT)), 1)
    fan_out = math.ceil(n_ranges ** (1 / n_levels))
    leaf_width = -(-hash_space // n_ranges)
    return [
        hash_space,
        *(leaf_width * fan_out**power for power in reversed(range(n_levels))),
    ]


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress integers by byte plane, dropping unused planes so that small values stay compact."""
    words = values.astype("<i8", copy=False).view("<u8")
    n_planes = max(-(-int(words.max(initial=0)).bit_length() // 8), 1)
    planes = words.view(np.uint8).reshape(-1, 8).T[:n_planes]
    return bytes([n_planes]) + zstandard.compress(planes.tobytes(), 1)


def _decompress_ints(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    words = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        words[:, byte_index] = plane
    return words.view("<i8").ravel()


def _parts(address: str) -> list[int]:
    return [int(part) for part in address.split()]


def _read_messages(group: pa.Table) -> list[_Message]:
    """Return one address's messages, with the roster first and responses in hash range order."""
    messages = (_Message(**row) for row in group.to_pylist())
    return sorted(messages, key=lambda message: (message.kind, _parts(message.sender)))


def _iter_shingle_chunks(
    batches: Batches, shingle_words: int, limit: int
) -> Iterator[tuple[list, list]]:
    ids, sets, n_shingles = [], [], 0
    for batch in text_slices(batches, "text"):
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            ids.append(doc_id)
            sets.append(compute_shingle_set(text, shingle_words))
            n_shingles += len(sets[-1])
            if n_shingles >= limit or len(ids) == _MAX_DOCS_PER_CHUNK:
                yield ids, sets
                ids, sets, n_shingles = [], [], 0
    if ids:
        yield ids, sets


def _emit_initial_messages(
    batches: Batches, shingle_words: int, widths: list[int], limit: int
) -> Iterator[list]:
    first_chunk_id = TaskContext.get().partitionId() << 32
    unused_bits = np.uint64(65 - widths[0].bit_length())
    for chunk_id, (ids, sets) in enumerate(
        _iter_shingle_chunks(batches, shingle_words, limit), first_chunk_id
    ):
        metadata = [_compress_ints(np.array(ids)), b"".join(map(fingerprint, sets))]
        truncated = [(shingles >> unused_bits).view(np.int64) for shingles in sets]
        yield list(
            zip(
                *_request_frequencies(
                    f"0 0 {chunk_id}", truncated, None, metadata, widths
                ),
                strict=True,
            )
        )


def _request_frequencies(
    requester: str,
    sets: Sequence[np.ndarray],
    counts: np.ndarray | None,
    metadata: list[bytes],
    widths: list[int],
) -> Iterator[_Message]:
    """Merge sorted sets, weighted by document ``counts``, and send requests to the next level."""
    shingles = np.concatenate(sets)
    order = shingles.argsort()
    run_starts = np.flatnonzero(np.diff(shingles[order], prepend=-1))
    distinct = shingles[order[run_starts]]
    run_lengths = np.diff(run_starts, append=len(order))
    totals = (
        run_lengths if counts is None else np.add.reduceat(counts[order], run_starts)
    )
    set_indices = np.arange(len(sets)).repeat([len(s) for s in sets])[order]
    yield _Message(
        requester,
        _ROSTER,
        requester,
        [_compress_ints(set_indices), _compress_ints(run_lengths), *metadata],
    )

    level = _parts(requester)[0] + 1
    shard = xxhash.xxh3_64_intdigest(requester) % (widths[level] // widths[-1])
    ranges = distinct // widths[level]
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(ranges, prepend=-1)), len(ranges)]
    ):
        arrays = [
            _compress_ints(np.diff(distinct[start:end], prepend=0)),
            _compress_ints(totals[start:end]),
        ]
        yield _Message(f"{level} {ranges[start]} {shard}", _QUESTION, requester, arrays)


def _resolve_frequencies(
    roster: _Message, answers: Sequence[_Message], n_sets: int
) -> list[np.ndarray]:
    """Return the shingle document frequencies for each set merged by ``_request_frequencies``."""
    set_indices, run_lengths = map(_decompress_ints, roster.arrays[:2])
    totals = np.concatenate(
        [run_lengths[:0], *(_decompress_ints(answer.arrays[0]) for answer in answers)]
    )
    order = set_indices.astype(np.min_scalar_type(n_sets)).argsort(kind="stable")
    ends = np.bincount(set_indices, minlength=n_sets).cumsum()
    return np.split(totals.repeat(run_lengths)[order], ends[:-1])


def _process_messages(group: pa.Table, widths: list[int]) -> list[tuple]:
    """Run one hop for an address: forward requests, respond, or re-emit a still-pending roster."""
    first, *rest = messages = _read_messages(group)
    if first.kind == _QUESTION:
        requesters = [message.sender for message in messages]
        sets = [_decompress_ints(message.arrays[0]).cumsum() for message in messages]
        counts = np.concatenate(
            [_decompress_ints(message.arrays[1]) for message in messages]
        )
        if _parts(first.address)[0] < len(widths) - 1:
            metadata = [",".join(requesters).encode()]
            return list(
                zip(
                    *_request_frequencies(
                        first.address, sets, counts, metadata, widths
                    ),
                    strict=True,
                )
            )
        inverse = np.unique(np.concatenate(sets), return_inverse=True)[1]
        doc_freqs = np.split(
            np.bincount(inverse, counts)[inverse], np.cumsum([*map(len, sets)])[:-1]
        )
    elif rest:
        requesters = first.arrays[2].decode().split(",")
        doc_freqs = _resolve_frequencies(first, rest, len(requesters))
    else:
        return list(zip(first))
    responses = zip(requesters, doc_freqs, strict=True)
    return list(
        zip(
            *(
                _Message(dest, _ANSWER, first.address, [_compress_ints(freqs)])
                for dest, freqs in responses
            )
        )
    )


def _build_profiles(group: pa.Table, threshold: Fraction) -> list[tuple]:
    roster, *answers = _read_messages(group)
    ids = _decompress_ints(roster.arrays[2])
    fingerprints = roster.arrays[3]
    rows = [
        (
            ids[i],
            len(doc_freqs),
            fingerprints[16 * i : 16 * i + 16],
            *_select_rarest_shingles(doc_freqs, threshold),
        )
        for i, doc_freqs in enumerate(_resolve_frequencies(roster, answers, len(ids)))
    ]
    return list(zip(*rows, strict=True))


def _select_rarest_shingles(
    doc_freqs: np.ndarray, threshold: Fraction
) -> tuple[bytes, int, int]:
    """Select a document's prefix and anchor, given its shingles' frequencies in hash order."""
    size = len(doc_freqs)
    prefix_length = size - math.ceil(threshold * size) + 1
    if not size or np.count_nonzero(doc_freqs == 1) >= prefix_length:
        return b"", 0, 0
    order = doc_freqs.argsort(kind="stable")
    in_prefix = np.zeros(size, bool)
    in_prefix[order[:prefix_length]] = True
    mask = np.packbits(in_prefix & (doc_freqs > 1)).tobytes()
    # Anchor near the median: edits are rarer than the text duplicates share, boilerplate more common.
    median = doc_freqs[order[size // 2]]
    is_near_median = (2 * doc_freqs > median) & (doc_freqs <= 2 * median)
    return mask, int(doc_freqs[order[prefix_length - 1]]), int(is_near_median.argmax())
