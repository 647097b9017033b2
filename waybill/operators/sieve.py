"""Bloom filters for pre-filtering a large table by key without shuffling it.

Spark only broadcasts small key sets; joining to a larger one shuffles the whole table. A Bloom
filter has a bounded size, so it can always be broadcast. It has no false negatives, but its false
positive rate grows with the number of keys, so an exact join or filter must follow.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum filter size in 64-bit words, one per row. Two million keys give about 3% false positives.
SIEVE_WORDS = 2**18


def bloom_split(
    rows: DataFrame, hashes: Iterable[Column], target_hashes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into possible matches on any of ``hashes`` and definite non-matches.

    ``target_hashes_df`` has a single column of ``xxhash64`` values. Rows with the same hashes
    always end up on the same side of the split.
    """
    word_index, bitmask = _bloom_position(target_hashes_df[0])
    bloom_df = target_hashes_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    flagged_df = rows.withColumn("_passes", F.lit(False))
    might_match = F.col("_passes")
    for word_index, bitmask in map(_bloom_position, hashes):
        flagged_df = (
            flagged_df.join(F.broadcast(bloom_df), word_index == F.col("_word"), "left")
            .withColumn(
                "_passes",
                might_match | F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask),
            )
            .drop("_word", "_bits")
        )
    return flagged_df.filter(might_match).drop("_passes"), flagged_df.filter(
        ~might_match
    ).drop("_passes")


def bloom_split_by_key(
    rows: DataFrame, selection_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into possible key matches in ``selection_df`` and definite non-matches."""
    # Equal values only produce the same hash if they have the same data type.
    cast_keys = (F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
    return bloom_split(
        rows,
        [F.xxhash64(*keys)],
        selection_df.select(F.xxhash64(*cast_keys).alias("_hash")),
    )


def bloom_filter_by_key(
    rows: DataFrame, selection_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose join key occurs in ``selection_df``, plus any false positives."""
    return bloom_split_by_key(rows, selection_df, keys)[0]


def _bloom_position(code: Column) -> tuple[Column, Column]:
    """Return the word index for a hash code and the mask of its three bits within that word."""

    def get_bitmask(shift: int) -> Column:
        position = F.shiftright(code, shift).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), position)

    return F.pmod(code, F.lit(SIEVE_WORDS)), get_bitmask(40).bitwiseOR(
        get_bitmask(48)
    ).bitwiseOR(get_bitmask(56))
