"""T-occurrence search within one block of sets, using DivideSkip (Li, Lu and Lu, 2008)."""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Sequence
from fractions import Fraction

import numpy as np

# The paper's estimate of the cost of probing a posting list relative to merging it.
_PROBE_COST = 0.0085
_CORE_MIN_SETS = 32


def merge_skip(
    posting_lists: Sequence[Sequence[int]], threshold: int
) -> dict[int, int]:
    """Return the ids that occur in at least ``threshold`` of the sorted lists, with their counts."""
    heap = [
        (ids[0], list_index, 0) for list_index, ids in enumerate(posting_lists) if ids
    ]
    heapq.heapify(heap)
    matches = {}
    while len(heap) >= threshold:
        min_id, popped = heap[0][0], []
        while heap and heap[0][0] == min_id:
            popped.append(heapq.heappop(heap))
        if len(popped) >= threshold:
            matches[min_id], target = len(popped), min_id + 1
        else:
            # No id below the head of the threshold-th list can occur in enough lists.
            while len(popped) < threshold - 1:
                popped.append(heapq.heappop(heap))
            target = heap[0][0]
        for _, list_index, offset in popped:
            ids = posting_lists[list_index]
            if (offset := bisect_left(ids, target, offset)) < len(ids):
                heapq.heappush(heap, (ids[offset], list_index, offset))
    return matches


class InvertedLists:
    """An inverted index from each shingle to the sorted indices of the sets that contain it."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self._count = len(sets)
        set_indices = np.arange(self._count).repeat([len(s) for s in sets])
        self._shingles, list_ids = np.unique(np.concatenate(sets), return_inverse=True)
        self._postings = np.sort(list_ids * self._count + set_indices)
        self._starts = self._postings.searchsorted(
            np.arange(len(self._shingles) + 1) * self._count
        )
        self._holders = memoryview(self._postings % self._count)

    def divide_skip(
        self, query: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sets sharing at least ``threshold`` shingles with the query, and the counts.

        All but the longest posting lists are merged on a heap. Each candidate that occurs often
        enough in them is then looked up in the long lists by binary search.
        """
        list_ids = self._shingles.searchsorted(query)[
            _isin_sorted(query, self._shingles)
        ]
        if len(list_ids) < threshold:
            return np.empty(0, int), np.empty(0, int)
        lengths = self._starts[list_ids + 1] - self._starts[list_ids]
        long_count = int(threshold / (_PROBE_COST * math.log2(lengths.max()) + 1))
        short_count = len(list_ids) - min(long_count, threshold - 1)
        short, long = np.split(list_ids[lengths.argsort()], [short_count])

        bounds = zip(
            self._starts[short].tolist(), self._starts[short + 1].tolist(), strict=True
        )
        merged = merge_skip(
            [self._holders[lo:hi] for lo, hi in bounds], threshold - len(long)
        )
        candidates = np.fromiter(merged, int)
        counts = np.fromiter(merged.values(), int)
        counts += _isin_sorted(
            long[:, None] * self._count + candidates, self._postings
        ).sum(axis=0)
        return candidates[counts >= threshold], counts[counts >= threshold]


class Block:
    """A block of sets indexed for Jaccard similarity search.

    In a large group of near-duplicates, almost every posting list would contain every set. To avoid
    that, the shingles common to most sets form a core, and each set is indexed by its symmetric
    difference from the core. This preserves the symmetric difference between any two sets.
    """

    def __init__(self, sets: Sequence[np.ndarray], threshold: Fraction) -> None:
        shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
        self._core = shingles[counts >= max(_CORE_MIN_SETS, len(sets) / 2)]
        differences = [self._difference(s) for s in sets]
        self._lists = InvertedLists(differences)
        self._sizes = np.array([len(s) for s in sets])
        self._differing = np.array([len(diff) for diff in differences])
        self._share = threshold / (1 + threshold)

    def similar(self, query: np.ndarray) -> np.ndarray:
        """Return the indices of sets whose Jaccard similarity to the query meets the threshold."""
        difference = self._difference(query)
        size_sums = self._sizes + len(query)
        min_overlap = -(-size_sums * self._share.numerator // self._share.denominator)
        missing = min_overlap - (size_sums - self._differing - len(difference)) // 2
        is_candidate = (missing > 0) & (
            missing <= np.minimum(self._differing, len(difference))
        )
        if is_candidate.any():
            matches, counts = self._lists.divide_skip(
                difference, int(missing[is_candidate].min())
            )
            missing[matches] -= counts
        return np.flatnonzero(missing <= 0)

    def _difference(self, shingles: np.ndarray) -> np.ndarray:
        return np.setxor1d(shingles, self._core, assume_unique=True)


def _isin_sorted(values: np.ndarray, sorted_array: np.ndarray) -> np.ndarray:
    if not len(sorted_array):
        return np.zeros(values.shape, bool)
    return sorted_array.take(sorted_array.searchsorted(values), mode="clip") == values
