"""Split CSV files into records in parallel, with support for multiline quoted fields.

Files are read as lines, in blocks at fixed byte offsets. A first pass over multi-block files finds
the blocks that start inside a quoted field. Each task then assembles its records locally, and only
the few records that cross a block boundary are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.sources.files import FileEntry, escape_glob_path
from waybill.sources.shipping import distribute_library

BLOCK_BYTES = 64 * 2**20
# Longer records are rejected, as they indicate an unintended opening quote.
MAX_RECORD_BYTES = 64 * 2**20

# A quote opens a quoted field only at the start of the field. Anywhere else it is a literal.
_OPEN_QUOTE_PATTERN = '"(?:[^"]|"")*'
_ENDS_IN_QUOTES_PATTERN = (
    f'^(?:(?:{_OPEN_QUOTE_PATTERN}")?(?:[^",][^,]*)?,)*{_OPEN_QUOTE_PATTERN}$'
)

Batches = Iterator[pa.RecordBatch]
# Maps each (file, block) that starts mid-record to the block where that record starts.
Origins = Mapping[tuple[int, int], int]

_FRAGMENT_SCHEMA = pa.schema(
    {"file": "int64", "origin": "int64", "block": "int64", "record": "binary"}
)


def read_records(
    spark: SparkSession,
    files: Sequence[FileEntry],
    header: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read each ``record`` in the files without its line ending, skipping headers and empty lines.

    A file with a mismatched header or an unclosed quote raises an error.
    """
    distribute_library(spark)
    large_files = [file for file in files if file.size > block_bytes]
    large_file_lines = (
        _read_lines(spark, large_files, block_bytes) if large_files else None
    )
    origins = _find_origins(large_file_lines) if large_files else {}
    split_block = partial(
        _split_records, origins=origins, header=header.removesuffix("\r").encode()
    )
    schema = "file long, origin long, block long, record binary"

    split_df = _read_lines(spark, files, block_bytes).mapInArrow(
        partial(split_block, whole=True), schema
    )
    records = split_df.select(F.col("record").cast("string"))
    if origins:
        split_df = large_file_lines.mapInArrow(
            partial(split_block, whole=False), schema
        )
        fragment = F.struct("block", F.col("record").cast("string").alias("text"))
        reassembled = F.array_join(
            F.sort_array(F.collect_list(fragment))["text"], "\n"
        ).alias("record")
        records = records.union(
            split_df.groupBy("file", "origin").agg(reassembled).select("record")
        )
    return records.select(F.rtrim("record", F.lit("\r")).alias("record")).filter(
        "record != ''"
    )


def _read_lines(
    spark: SparkSession, files: Sequence[FileEntry], block_bytes: int
) -> DataFrame:
    """Read the physical lines of the files, with one block per partition.

    Spark would recompute the file splits for each action from the current core count and config.
    To keep them stable, the scan is planned once in a cloned session and its RDD is wrapped in a
    new DataFrame.
    """
    scan_session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for setting in ("maxPartitionBytes", "openCostInBytes"):
        scan_session.conf.set(f"spark.sql.files.{setting}", block_bytes)
    scan_session.conf.set("spark.sql.files.maxPartitionNum", 2**31 - 1)
    scan = scan_session.read.text(
        [escape_glob_path(file.path) for file in files], lineSep="\n"
    ).select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary").alias("line"),
    )
    rdd = scan._jdf.queryExecution().toRdd()
    schema = scan._jdf.schema()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(rdd, schema, False), spark
    )


def _ends_in_quotes(lines: pa.Array, starts_in_quotes: bool) -> np.ndarray:
    """Return whether each line ends inside a quoted field, given the initial quote state."""
    has_quote = pc.match_substring(lines, '"')
    quoted_lines = lines.filter(has_quote)
    from_unquoted, from_quoted = (
        pc.match_substring_regex(text, _ENDS_IN_QUOTES_PATTERN).to_pylist()
        for text in (quoted_lines, pc.binary_join_element_wise(b'"', quoted_lines, b""))
    )
    states = [starts_in_quotes]
    for transitions in zip(from_unquoted, from_quoted, strict=True):
        states.append(transitions[states[-1]])
    return np.array(states)[has_quote.to_numpy(zero_copy_only=False).cumsum()]


def _summarize_block(batches: Batches) -> Batches:
    """Yield a block's final quote state for each initial state: unquoted, then quoted.

    ``unbroken`` is the total size of its lines in bytes if a record that is open at the start of
    the block never ends within it, and -1 otherwise.
    """
    end_states, continuation_bytes, block_key = [False, True], 0, None
    for batch in batches:
        block_key = batch.select(["file", "block"]).slice(0, 1).to_pylist()[0]
        states = [_ends_in_quotes(batch["line"], in_quotes) for in_quotes in end_states]
        end_states = [bool(line_states[-1]) for line_states in states]
        size = pc.sum(pc.binary_length(batch["line"])).as_py()
        continuation_bytes = (
            continuation_bytes + size
            if continuation_bytes is not None and states[1].all()
            else None
        )
    if block_key:
        row = {
            **block_key,
            "ends": end_states,
            "unbroken": -1 if continuation_bytes is None else continuation_bytes,
        }
        yield pa.RecordBatch.from_pylist([row])


def _find_origins(lines: DataFrame) -> Origins:
    """Propagate quote state across each file's blocks. Collects one row per task to the driver."""
    schema = "file long, block long, ends array<boolean>, unbroken long"
    origins = {}
    summaries = sorted(lines.mapInArrow(_summarize_block, schema).collect())
    for file, blocks in groupby(summaries, key=lambda row: row.file):
        in_quotes, origin, record_bytes = False, 0, 0
        for _, block, end_states, continuation_bytes in blocks:
            if in_quotes:
                origins[file, block] = origin
            spans_block = in_quotes and continuation_bytes >= 0
            origin, record_bytes = (
                (origin, record_bytes + continuation_bytes)
                if spans_block
                else (block, 0)
            )
            in_quotes = end_states[in_quotes]
            if record_bytes > MAX_RECORD_BYTES:
                break
        if in_quotes:
            raise ValueError(f"a CSV file has an unclosed quote after byte {origin}")
    return origins


def _split_records(
    batches: Batches, origins: Origins, header: bytes, whole: bool
) -> Batches:
    """Yield a block's complete records if ``whole``, else its fragments of cross-block records."""
    if (first_batch := next(batches, None)) is None:
        return
    file = first_batch["file"][0].as_py()
    block = first_batch["block"][0].as_py()
    origin = origins.get((file, block))
    is_continued = any(
        file == other_file and block == start_block
        for (other_file, _), start_block in origins.items()
    )
    if not whole and origin is None and not is_continued:
        return
    if block == 0:
        if (
            actual_header := first_batch["line"][0].as_py().removesuffix(b"\r")
        ) != header:
            raise ValueError(
                f"a piece has the header {actual_header[:500]!r} instead of {header!r}"
            )
        first_batch = first_batch.slice(1)

    def build_batch(records: pa.Array, start_block: int | None) -> pa.RecordBatch:
        key_columns = (
            pa.repeat(pa.scalar(key, pa.int64()), len(records))
            for key in (file, start_block, block)
        )
        return pa.record_batch([*key_columns, records], schema=_FRAGMENT_SCHEMA)

    pending = pa.array([], pa.binary())
    for batch in chain([first_batch], batches):
        lines = batch["line"].cast(pa.binary())
        in_quotes = _ends_in_quotes(lines, len(pending) > 0 or origin is not None)
        records, pending = _join_lines(pending, lines, in_quotes)
        if origin is not None and len(records):
            if not whole:
                yield build_batch(records[:1], origin)
            records, origin = records[1:], None
        if whole:
            yield build_batch(records, None)
    if len(pending) and origin is None and not is_continued:
        raise ValueError(
            f"a CSV record has an unclosed quote: {pending[0].as_py()[:200]!r}"
        )
    if not whole:
        yield build_batch(pending, block if origin is None else origin)


def _join_lines(
    pending: pa.Array, lines: pa.Array, in_quotes: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Join lines into records, returning the complete records and any trailing partial record."""
    lines = pa.concat_arrays([pending, lines])
    end_offsets = np.flatnonzero(~in_quotes) + len(pending) + 1
    offsets = np.unique(np.concatenate([[0], end_offsets, [len(lines)]])).astype(
        np.int32
    )
    records = pc.binary_join(pa.ListArray.from_arrays(offsets, lines), b"\n")
    if (pc.max(pc.binary_length(records)).as_py() or 0) > MAX_RECORD_BYTES:
        raise ValueError(
            f"a CSV record has an unclosed quote or over {MAX_RECORD_BYTES} bytes"
        )
    return records[: len(end_offsets)], records[len(end_offsets) :]
