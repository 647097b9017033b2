"""Build an index over a DataFrame of vectors and search it with blocks of queries."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.llm.neighbours.multi_index import BinaryEncoder, MultiIndex, Shard
from waybill.llm.sampling import bounded_sample
from waybill.llm.tasks import Batches, map_batches, map_groups
from waybill.sources.scratch import materialize

MAX_TRAINING_ROWS = 4096
SUBSTRINGS = 16
SUBSTRING_BITS = 12
CONFIDENCE = 0.95
SHARD_ROWS = 16_384
BLOCK_QUERIES = 4096


@dataclass(frozen=True)
class VectorIndex:
    """A binary encoder and the materialized ``rows`` of ``vec_id``, ``vector`` and ``code``."""

    coder: BinaryEncoder
    rows: DataFrame


def build_vector_index(
    vectors: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    substrings: int = SUBSTRINGS,
    substring_bits: int = SUBSTRING_BITS,
) -> VectorIndex:
    """Encode each row of ``vec_id`` and ``embedding`` using a rotation learned from a sample.

    Rows with a null id are dropped, as are vectors that are null, all zero, or contain a null or
    non-finite component. Shorter vectors are zero-padded to the length of the longest.
    """
    if not 1 <= substring_bits <= 16:
        raise ValueError("a substring has 1 to 16 bits")
    valid_vectors = _filter_valid_vectors(vectors)
    dimension = valid_vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    sample = bounded_sample(valid_vectors, "vec_id", max_training_rows).toArrow()
    coder = BinaryEncoder.learn(
        _to_matrix(sample["vector"], dimension), substrings, substring_bits
    )
    return VectorIndex(coder, materialize(_encode_vectors(valid_vectors, coder)))


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    confidence: float = CONFIDENCE,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return up to ``k`` rows of ``query_id``, ``rank``, ``vec_id`` and ``score`` per query.

    The score is the inner product of the original vectors, in double precision. Ties go to the
    smaller id, and the query's own id is excluded. ``confidence`` is an approximate lower bound on
    the probability of finding a true neighbour; 1 runs a brute-force search.

    Each task searches one index shard for one block of queries. Both are hash-partitioned by id,
    so identical vectors cause no skew. Queries are validated and encoded like indexed rows. Rows
    are deduplicated by id, keeping the lexicographically smallest vector.
    """
    encoded_queries = materialize(
        _encode_vectors(_filter_valid_vectors(queries), index.coder)
    )
    num_shards = max(math.ceil(index.rows.count() / shard_rows), 1)
    num_blocks = max(math.ceil(encoded_queries.count() / block_queries), 1)

    def hash_to_bucket(num_buckets: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), num_buckets).cast("int")

    def explode_buckets(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))

    def assign_cells(
        df: DataFrame, shard: Column, block: Column, is_query: bool
    ) -> DataFrame:
        return df.select(
            "*",
            shard.alias("shard"),
            block.alias("block"),
            F.lit(is_query).alias("is_query"),
        )

    cells = assign_cells(
        index.rows, hash_to_bucket(num_shards), explode_buckets(num_blocks), False
    ).unionByName(
        assign_cells(
            encoded_queries,
            explode_buckets(num_shards),
            hash_to_bucket(num_blocks),
            True,
        )
    )
    search = partial(_search_shard, coder=index.coder, k=k, confidence=confidence)
    schema = "query_id long, vec_id long, score double"
    candidates = map_groups(cells, ["shard", "block"], search, schema)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def measure_recall(
    index: VectorIndex, queries: DataFrame, k: int = 20, confidence: float = CONFIDENCE
) -> float:
    """Return recall@k against a brute-force search, or 1 if there are no true neighbours."""
    ground_truth = find_nearest_neighbours(index, queries, k, confidence=1.0).select(
        "query_id", "vec_id"
    )
    retrieved = find_nearest_neighbours(index, queries, k, confidence)
    joined = ground_truth.join(retrieved, ["query_id", "vec_id"], "left")
    num_hits, num_expected = joined.agg(F.count("rank"), F.count("*")).first()
    return num_hits / num_expected if num_expected else 1.0


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector")
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    return df.filter(
        F.col("vec_id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert Arrow lists to a matrix of doubles, zero-padded or truncated to ``dimension``.

    Truncation is safe because components beyond the index dimension would be multiplied by zero.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    width = max(dimension, lengths.max(initial=0))
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix[:, :dimension]


def _encode_vectors(vectors: DataFrame, coder: BinaryEncoder) -> DataFrame:
    def encode_batches(batches: Batches) -> Iterator[list]:
        for batch in batches:
            codes = coder.encode(_to_matrix(batch["vector"], coder.dimension))
            yield [batch["vec_id"], batch["vector"], [code.tobytes() for code in codes]]

    deduplicated = vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    vector_type = vectors.schema["vector"].dataType.simpleString()
    return map_batches(
        deduplicated, encode_batches, f"vec_id long, vector {vector_type}, code binary"
    )


def _search_shard(
    cell: pa.Table, coder: BinaryEncoder, k: int, confidence: float
) -> list:
    def to_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        codes = np.frombuffer(b"".join(table["code"].to_pylist()), np.uint16).reshape(
            len(table), -1
        )
        return (
            table["vec_id"].to_numpy(),
            _to_matrix(table["vector"], coder.dimension),
            codes,
        )

    queries = cell.filter(cell["is_query"])
    index_rows = cell.filter(pc.invert(cell["is_query"]))
    if not len(queries) or not len(index_rows):
        return [[], [], []]
    ids, vectors, codes = to_arrays(index_rows)
    shard = Shard(ids, vectors, MultiIndex(codes, coder.substring_bits))
    results = []
    for query_id, query, code in zip(*to_arrays(queries), strict=True):
        neighbour_ids, scores = shard.nearest(query_id, query, code, k, confidence)
        results.append((np.full(len(neighbour_ids), query_id), neighbour_ids, scores))
    return [np.concatenate(column) for column in zip(*results, strict=True)]
