"""Tests for multi-index hashing against brute-force search over codes and vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.support import table
from tests.support import assert_same_rows, collect_rows
from waybill.llm.neighbours.multi_index import (
    BinaryEncoder,
    MultiIndex,
    normalize_vectors,
)
from waybill.llm.neighbours.search import (
    build_vector_index,
    measure_recall,
    find_nearest_neighbours,
)
from waybill.llm.queries import embedding_neighbours, read_table

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def recall(results: list[tuple], vectors: np.ndarray) -> float:
    """Verify scores and return recall@20 against brute force, with every 20th row as a query."""
    scores = vectors @ vectors.T
    assert all(
        score == pytest.approx(scores[query, neighbour])
        for query, _, neighbour, score in results
    )
    np.fill_diagonal(scores, -np.inf)
    query_ids = range(0, len(vectors), 20)
    expected = {
        (q, neighbour)
        for q in query_ids
        for neighbour in np.argsort(-scores[q], kind="stable")[:20]
    }
    assert len(results) == len(expected)
    return len(
        expected & {(query, neighbour) for query, _, neighbour, _ in results}
    ) / len(expected)


@pytest.mark.parametrize(("substrings", "bits"), [(1, 6), (3, 5), (6, 3)])
def test_probing_matches_brute_force_at_every_hamming_radius(substrings, bits):
    codes = np.random.default_rng(1).integers(
        2**bits, size=(500, substrings), dtype=np.uint16
    )
    index = MultiIndex(codes, bits)
    for code in codes[:10]:
        distances = np.bitwise_count(codes ^ code).sum(axis=1)
        for radius in range(substrings * bits + 2):
            assert np.array_equal(
                index.within(code, radius), np.flatnonzero(distances <= radius)
            )


def test_learned_rotation_is_orthogonal_and_reduces_quantization_error():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 16)).repeat(50, 0)
    points = normalize_vectors(centres + rng.normal(0, 0.2, (300, 16)))

    rotation = BinaryEncoder.learn(points, substrings=2, substring_bits=8).rotation

    assert np.allclose(rotation.T @ rotation, np.eye(16))
    assert np.abs(points @ rotation).sum() > 1.1 * np.abs(points).sum()


def test_recall_across_shards_with_clustered_unnormalized_vectors(spark):
    rng = np.random.default_rng(3)
    clustered = (
        rng.normal(size=(8, 24)).repeat(150, 0) + rng.normal(0, 0.7, (1200, 24)) + 1
    )
    vectors = (clustered * rng.lognormal(0, 0.5, (1200, 1))).astype(np.float32)
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    index = build_vector_index(vectors_df, max_training_rows=300)
    queries_df = vectors_df.filter("vec_id % 20 = 0")

    neighbours_df = find_nearest_neighbours(
        index, queries_df, shard_rows=400, block_queries=25
    )

    assert recall(collect_rows(neighbours_df), vectors.astype(float)) >= 0.95
    assert measure_recall(index, queries_df) >= 0.95


def test_recall_on_sample_data(spark, sample):
    embeddings_df = (
        read_table(spark, sample, "embeddings").orderBy("vec_id").select("embedding")
    )
    vectors = np.array([vector for (vector,) in collect_rows(embeddings_df)])
    assert recall(collect_rows(embedding_neighbours(spark, sample)), vectors) >= 0.95


def test_breaks_ties_by_id_and_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [(0, [1.0, 1.0]), (7, [2.0, 0.0]), (3, [2.0]), (3, [2.0]), (5, [-1.0, 0.5])]
    vectors_df = table(
        spark,
        [*rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)],
        VECTORS_SCHEMA,
    )

    neighbours_df = find_nearest_neighbours(
        build_vector_index(vectors_df), vectors_df.filter("vec_id = 0 OR vec_id >= 10")
    )

    assert_same_rows(neighbours_df, [(0, 1, 3, 2.0), (0, 2, 7, 2.0), (0, 3, 5, -0.5)])
    assert (
        find_nearest_neighbours(
            build_vector_index(vectors_df.limit(0)), vectors_df
        ).count()
        == 0
    )
