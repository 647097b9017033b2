"""Convert text to a set of hashed word shingles."""

from __future__ import annotations

import numpy as np
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all ``width``-word shingles in a UTF-8 text.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``width`` words produces one shingle, and a text without words produces none.
    """
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    width = min(width, len(words))
    count = len(words) - width + 1
    shingles = hashes[:count]
    for offset in range(1, width):
        shingles = shingles * _HASH_MULTIPLIER + hashes[offset : offset + count]
    shingles = np.sort(shingles)
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def fingerprint(shingles: np.ndarray) -> bytes:
    """Return a 128-bit hash that identifies a shingle set."""
    return xxhash.xxh3_128_digest(shingles.tobytes())
