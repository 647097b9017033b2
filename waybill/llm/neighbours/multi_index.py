"""ITQ binary codes (Gong and Lazebnik, 2011) and multi-index hashing (Norouzi et al., 2012)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

_ROTATION_ITERATIONS = 20


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize the vectors, scaling them first to avoid overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


@dataclass(frozen=True)
class BinaryEncoder:
    """Encodes a vector as its sign bits after rotation, in substrings of ``substring_bits``."""

    rotation: np.ndarray
    substring_bits: int

    @classmethod
    def learn(
        cls, sample: np.ndarray, substrings: int, substring_bits: int
    ) -> BinaryEncoder:
        """Fit a rotation to the sample using iterative quantization (ITQ).

        Codes with more bits than the vector dimension concatenate several rotations, each with its
        own random initialization. The data is not centred, since that would change the angles.
        """
        num_bits = substrings * substring_bits
        dimension = sample.shape[1]
        unit_vectors = normalize_vectors(sample)
        rng = np.random.default_rng(0)
        rotations = []
        for start in range(0, num_bits, dimension):
            num_axes = min(dimension, num_bits - start)
            rotation = np.linalg.qr(rng.normal(size=(dimension, num_axes)))[0]
            for _ in range(_ROTATION_ITERATIONS):
                # Adding the current rotation stabilizes axes that the sample leaves unconstrained.
                correlation = (
                    unit_vectors.T @ np.sign(unit_vectors @ rotation) + rotation
                )
                u, _, vh = np.linalg.svd(correlation, full_matrices=False)
                rotation = u @ vh
            rotations.append(rotation)
        return cls(np.hstack(rotations), substring_bits)

    @property
    def dimension(self) -> int:
        return self.rotation.shape[0]

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of substring values."""
        signs = (normalize_vectors(vectors) @ self.rotation > 0).reshape(
            len(vectors),
            self.rotation.shape[1] // self.substring_bits,
            self.substring_bits,
        )
        return (signs @ (1 << np.arange(self.substring_bits))).astype(np.uint16)


class MultiIndex:
    """An index of binary codes with one hash table per substring."""

    def __init__(self, codes: np.ndarray, substring_bits: int) -> None:
        self.count, self.substrings = codes.shape
        self.bits = self.substrings * substring_bits
        self._words = np.ascontiguousarray(_pack_uint64(codes).T)
        self._tables = np.arange(self.substrings) << substring_bits
        keys = (codes + self._tables).ravel()
        self._rows = keys.argsort() // self.substrings
        self._sizes = np.bincount(keys, minlength=self.substrings << substring_bits)
        self._ends = self._sizes.cumsum()
        # Probe p flips p // substrings bits in table p % substrings. By the pigeonhole principle,
        # any code missed by probes 0 to r differs in more than r bits.
        table, flip_masks = np.divmod(np.arange(len(self._sizes)), 1 << substring_bits)
        probe = np.bitwise_count(flip_masks).astype(int) * self.substrings + table
        order = probe.argsort()
        self._probe = probe[order]
        self._table = table[order]
        self._flips = flip_masks[order]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Return the row indices of all codes within Hamming distance ``radius`` of ``code``."""
        num_lookups = self._probe.searchsorted(radius, side="right")
        keys = (code + self._tables).take(self._table[:num_lookups]) ^ self._flips[
            :num_lookups
        ]
        bucket_sizes = self._sizes.take(keys)
        offsets = (self._ends.take(keys) - bucket_sizes.cumsum()).repeat(bucket_sizes)
        is_candidate = np.zeros(self.count, bool)
        is_candidate[self._rows.take(offsets + np.arange(len(offsets)))] = True
        rows = np.flatnonzero(is_candidate)
        differing_bits = self._words.take(rows, axis=1) ^ _pack_uint64(code[None]).T
        return rows[
            np.bitwise_count(differing_bits).sum(axis=0, dtype=np.int32) <= radius
        ]


class Shard:
    """A subset of the indexed vectors that fits in one task's memory."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, index: MultiIndex) -> None:
        self._ids = ids
        self._vectors = vectors
        self._index = index
        norms = np.linalg.norm(vectors, axis=1)
        self._shortest = norms.min()
        self._longest = norms.max()

    def nearest(
        self,
        query_id: int,
        query: np.ndarray,
        code: np.ndarray,
        k: int,
        confidence: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and inner products of the top ``k`` candidates, excluding ``query_id``.

        The Hamming radius grows until a vector scoring above the k-th result would fall within it
        with the given confidence. A confidence of 1 scores every vector.
        """
        index = self._index
        if confidence >= 1:
            return self._best(np.arange(index.count), query_id, query, k)
        radius = index.substrings - 1
        while True:
            ids, scores = self._best(index.within(code, radius), query_id, query, k)
            next_radius = radius + index.substrings
            if len(ids) == k:
                next_radius = min(
                    next_radius, self._radius_for(scores[-1], query, confidence)
                )
            if next_radius <= radius or radius >= index.bits:
                return ids, scores
            radius = next_radius

    def _best(
        self, rows: np.ndarray, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = rows[self._ids[rows] != query_id]
        # Unlike matmul, this sums every row in the same order, so identical vectors tie exactly.
        ids = self._ids[rows]
        scores = (self._vectors.take(rows, axis=0) * query).sum(axis=1)
        top_k = np.lexsort((ids, -scores))[:k]
        return ids[top_k], scores[top_k]

    def _radius_for(self, score: float, query: np.ndarray, confidence: float) -> int:
        """Return the Hamming radius that covers a higher-scoring vector with the given confidence.

        The score bounds the angle, and each bit differs with probability angle / pi.
        """
        scale = np.linalg.norm(query) * (self._longest if score > 0 else self._shortest)
        if not 0 < scale < math.inf or not math.isfinite(score):
            return self._index.bits
        flip_prob = math.acos(min(max(score / scale, -1), 1)) / math.pi
        stddev = math.sqrt(self._index.bits * flip_prob * (1 - flip_prob))
        return math.ceil(
            self._index.bits * flip_prob + NormalDist().inv_cdf(confidence) * stddev
        )


def _pack_uint64(codes: np.ndarray) -> np.ndarray:
    """Pack four 16-bit substrings into each 64-bit word for popcount."""
    padded = np.zeros((len(codes), -(-codes.shape[1] // 4) * 4), np.uint16)
    padded[:, : codes.shape[1]] = codes
    return padded.view(np.uint64)
