"""Pack document pieces into training sequences using bounded-space online best-fit bin packing."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waybill.llm.tasks import Batches, arrow_schema, map_batches, prepare_workers
from waybill.llm.tokens import (
    PIECE_COLUMNS,
    SEQUENCE_LENGTH,
    select_binary_texts,
    make_partition_tokenizer,
)
from waybill.sources.scratch import materialize

MAX_OPEN_BINS = 8192
PIECES_PER_PARTITION = 65_536

_PLACEMENT_SCHEMA = "sequence_id long, offset long"


class BestFitPacker:
    """Assigns each piece to the tightest-fitting open bin, keeping at most ``open_bins`` open.

    Bit ``n`` of a bitset is set while some open bin has ``n`` free slots, so a shift and the lowest
    set bit find the best fit. If a new bin would exceed the limit, the fullest open bin is closed.
    """

    def __init__(self, capacity: int, open_bins: int, first_bin: int = 0) -> None:
        self._capacity = capacity
        self._vacancies = open_bins
        self._next_bin = first_bin
        self._bitset = 0
        self._bins: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a bin and return the bin id and the piece's offset within it."""
        if not 0 <= length <= self._capacity:
            raise ValueError(
                f"a piece of {length} doesn't fit a sequence of {self._capacity}"
            )
        if fit_mask := self._bitset >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space = self._capacity
            bin_id = self._next_bin
            self._next_bin += 1
        if free_space > length:
            if not self._vacancies:
                self._take(_lowest_set_bit(self._bitset))
            self._bins[free_space - length].append(bin_id)
            self._bitset |= 1 << (free_space - length)
            self._vacancies -= 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._bins[free_space]
        if len(bins) == 1:
            self._bitset ^= 1 << free_space
        self._vacancies += 1
        return bins.pop()


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, open_bins: int = MAX_OPEN_BINS
) -> DataFrame:
    """Pack rows into sequences by ``length``, adding ``sequence_id`` and ``offset`` columns.

    Each partition streams through its own packer, so no tokens are shuffled. Pieces are packed in
    batches of ``open_bins``, longest first, so the bins holding a batch's long pieces are still
    open for its short ones.

    Existing ``sequence_id`` and ``offset`` columns are replaced, and other columns pass through.
    Every row is packed, including duplicates and null ids. A null length is treated as 0, and a
    length above ``capacity`` raises an error.
    """

    def pack_batches(batches: Batches) -> Batches:
        return _pack_partition(*_peek_partition_id(batches), capacity, open_bins)

    prepare_workers(pieces.sparkSession)
    input_df = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"),
        F.zeroifnull("length").alias("length"),
        _partition_id(),
    )
    schema = StructType([*input_df.schema, *StructType.fromDDL(_PLACEMENT_SCHEMA)])
    return input_df.mapInArrow(pack_batches, schema).select(
        "row.*", "sequence_id", "offset"
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_LENGTH,
    open_bins: int = MAX_OPEN_BINS,
    separator: int = 0,
) -> DataFrame:
    """Fuse ``tokenize_documents`` and ``pack_pieces`` to use one Python worker per task, not two."""
    tokenize = make_partition_tokenizer(tokenizer_file, capacity, separator)
    schema = arrow_schema(PIECE_COLUMNS)

    def tokenize_and_pack(batches: Batches) -> Iterator[list[pa.Array]]:
        partition_id, texts = _peek_partition_id(batches)
        pieces = (
            pa.record_batch(columns, schema=schema) for columns in tokenize(texts)
        )
        return (
            packed.columns
            for packed in _pack_partition(partition_id, pieces, capacity, open_bins)
        )

    input_df = select_binary_texts(docs).select("*", _partition_id())
    return map_batches(
        input_df, tokenize_and_pack, f"{PIECE_COLUMNS}, {_PLACEMENT_SCHEMA}"
    )


def repartition_pieces(
    pieces: DataFrame, pieces_per_partition: int = PIECES_PER_PARTITION
) -> DataFrame:
    """Hash-partition by ``doc_id`` and ``piece``, with about ``pieces_per_partition`` rows each.

    Packing the result mixes the corpus, is equally dense for many small files or a few large ones,
    and produces the same sequences regardless of the input partitioning.
    """
    materialized = materialize(pieces)
    piece_hash = F.xxhash64("doc_id", "piece")
    num_partitions = max(math.ceil(materialized.count() / pieces_per_partition), 1)
    partitioned = materialized.repartitionById(
        num_partitions, F.pmod(piece_hash, num_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions(piece_hash, "length")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Combine packed pieces into rows of ``sequence_id``, ``ids``, ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _partition_id() -> Column:
    """Return the partition id as a column. The task's own id would repeat after a later coalesce."""
    return F.spark_partition_id().alias("lane")


def _peek_partition_id(batches: Batches) -> tuple[int, Batches]:
    """Return the partition id from the first batch, and an iterator over all the batches."""
    first = next(batches, None)
    return (
        (0, batches)
        if first is None
        else (first["lane"][0].as_py(), chain([first], batches))
    )


def _pack_partition(
    partition_id: int, batches: Batches, capacity: int, open_bins: int
) -> Batches:
    """Append the ``_PLACEMENT_SCHEMA`` columns to one partition's pieces, preserving row order."""
    packer = BestFitPacker(capacity, open_bins, first_bin=partition_id << 32)
    for table in _rebatch(batches, open_bins):
        lengths = table["length"].to_pylist()
        sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
        for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
            sequence_ids[i], offsets[i] = packer.place(lengths[i])
        packed = table.append_column("sequence_id", [sequence_ids])
        yield from packed.append_column("offset", [offsets]).to_batches()


def _rebatch(batches: Batches, batch_size: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``batch_size`` rows. The last table may be smaller."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        cutoff = len(table) - len(table) % batch_size
        yield from (
            table.slice(start, batch_size) for start in range(0, cutoff, batch_size)
        )
        pending = table.slice(cutoff).to_batches() if cutoff < len(table) else []
    if pending:
        yield pa.Table.from_batches(pending)
