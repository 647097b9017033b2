"""License detection with built-in functions only: MinHash LSH retrieval, then a containment check.

Each text is split into overlapping windows of two-word shingles, and each notice into pieces short
enough that any occurrence fits entirely in one window. A window and a piece that share a MinHash
band give a candidate start position. The notice's shingles are then counted in that span of text.

Retrieval and verification run in the task that reads the text, so only verified spans are
shuffled. They form a single whole-stage codegen stage, in which a window references its text's
shingles without copying them. A higher-order function between the two would break that stage.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.llm.columns import indices, let, matches, text_or_empty
from waybill.llm.license_notices import NOTICES
from waybill.operators.joins import union_all
from waybill.sources.scratch import materialize, create_local_dataframe

MIN_CONTAINMENT = 0.8
# Maximum band keys per broadcast, exceeded by at most one notice. Larger indexes need more scans.
MAX_INDEX_ROWS = 200_000


@dataclass(frozen=True)
class LshParams:
    """LSH settings: ``window`` size and ``stride`` in shingles, and MinHash ``rows`` per band.

    The number of bands is derived from ``recall``, the minimum probability of retrieving a notice
    for any distribution of the edits allowed by the containment threshold.
    """

    window: int = 3
    stride: int = 2
    rows: int = 2
    recall: float = 0.9999

    @property
    def piece(self) -> int:
        """The maximum number of consecutive shingles guaranteed to fit in one window."""
        return self.window - self.stride + 1

    def least_overlap(self, num_shingles: int, containment: float) -> int:
        """Return the overlap, in shingles, guaranteed for some window-piece pair of a match."""
        min_matched = math.ceil(containment * num_shingles - 1e-9)
        return min(
            math.ceil(min_matched / (num_shingles - min_matched + 1)), self.piece
        )

    def least_similarity(self, num_shingles: int, containment: float) -> float:
        """Return the Jaccard similarity of a window and a piece at the guaranteed overlap."""
        overlap = self.least_overlap(num_shingles, containment)
        return overlap / (self.window + min(self.piece, num_shingles) - overlap)

    def bands(self, notice_sizes: Iterable[int], containment: float) -> int:
        """Return the fewest bands for which ``1 - (1 - similarity ** rows) ** bands >= recall``."""
        min_similarity = min(
            (self.least_similarity(size, containment) for size in notice_sizes),
            default=1,
        )
        return (
            1
            if min_similarity == 1
            else math.ceil(math.log(1 - self.recall, 1 - min_similarity**self.rows))
        )


def find_licenses(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    min_containment: float = MIN_CONTAINMENT,
    lsh_params: LshParams = LshParams(),
) -> DataFrame:
    """Return one row per matched notice: ``doc_id``, ``license``, ``containment`` and its span.

    Words are lowercased runs of letters and digits. ``start_word`` and ``end_word`` are zero-based
    word positions, end exclusive. ``containment`` is the fraction of the notice's shingles in that
    span. When several notices match the same span, the one with the highest count of matched minus
    missing shingles is kept, with ties broken by containment and then license name.

    Null or empty texts and rows with a null id produce no output. Duplicate rows count once.
    """
    notice_rows = [
        (name, text) for name, texts in sorted(notices.items()) for text in texts
    ]
    indexed_rows = [
        (notice_id, *notice) for notice_id, notice in enumerate(notice_rows)
    ]
    templates = create_local_dataframe(
        docs.sparkSession, indexed_rows, "notice int, license string, text string"
    )
    templates = materialize(
        templates.select("notice", "license", _shingles().alias("shingles"))
    )
    sizes = [
        size
        for _, size in sorted(templates.select("notice", F.size("shingles")).collect())
    ]
    if 0 in sizes:
        raise ValueError("a notice needs at least two words")
    num_bands = lsh_params.bands(sizes, min_containment)
    min_overlap = min(
        (lsh_params.least_overlap(size, min_containment) for size in sizes), default=1
    )

    shingled_docs = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", _shingles().alias("shingles")
    )
    windows = _build_shingle_windows(
        shingled_docs, lsh_params.window, lsh_params.stride
    )
    band_keys = _compute_band_keys(
        windows, lsh_params.window, num_bands, lsh_params.rows
    )

    def scan_batch(notice_ids: list[int]) -> DataFrame:
        batch_templates = templates.filter(F.col("notice").isin(notice_ids))
        collisions = band_keys.join(
            F.broadcast(_index(batch_templates, lsh_params, num_bands)), "key"
        )
        candidates = _align_candidates(collisions, lsh_params.window, min_overlap)
        return materialize(
            _verify_candidates(candidates, batch_templates, min_containment)
        )

    return _deduplicate_overlapping_matches(
        union_all(map(scan_batch, _batch_notices(sizes, num_bands)))
    )


def _batch_notices(sizes: Sequence[int], num_bands: int) -> list[list[int]]:
    """Group notice ids into batches whose band keys fit in one broadcast."""
    key_offsets = [0, *accumulate(size * num_bands for size in sizes)]
    batches = groupby(
        range(len(sizes)), lambda notice_id: key_offsets[notice_id] // MAX_INDEX_ROWS
    )
    return [list(notice_ids) for _, notice_ids in batches] or [[]]


def _words() -> Column:
    return matches(F.lower(text_or_empty()), r"[\p{L}\p{N}]+")


def _shingles() -> Column:
    """Return the text's two-word shingles as an ordered array of strings."""

    def build_bigrams(words: Column) -> Column:
        starts = indices(F.size(words) - 1)
        return F.transform(starts, lambda i: F.concat_ws(" ", words[i], words[i + 1]))

    return let(_words(), build_bigrams)


def _hash_array(width: int) -> Column:
    return F.array(*(f"hash_{i}" for i in range(width)))


def _build_shingle_windows(
    shingled_df: DataFrame, width: int, stride: int
) -> DataFrame:
    """Return one row per window of ``shingles``, with its ``start`` and a hash column per shingle.

    Scalar columns keep MinHash in whole-stage codegen. Hashes past the end of the text are null.
    """
    num_shingles = F.size("shingles")
    starts = indices(
        F.least(num_shingles, F.greatest(num_shingles - width + stride, F.lit(1))),
        stride,
    )

    def hash_shingle(offset: int) -> Column:
        shingle = F.get("shingles", F.col("start") + offset)
        return F.when(shingle.isNotNull(), F.xxhash64(shingle))

    windows = shingled_df.withColumn("start", F.explode(starts))
    return windows.withColumns({f"hash_{i}": hash_shingle(i) for i in range(width)})


def _compute_band_keys(
    windows: DataFrame, width: int, num_bands: int, rows: int
) -> DataFrame:
    """Return one row per window and band, with the band's MinHash values hashed into ``key``."""
    hashes = [F.col(f"hash_{i}") for i in range(width)]

    def compute_minhash(row: int) -> Column:
        seed = F.col("band").bitwiseOR(row << 16)
        permuted = (
            F.when(hash_col.isNotNull(), F.xxhash64(seed, hash_col))
            for hash_col in hashes
        )
        return F.least(*permuted, F.lit(None))

    # Referencing the hashes in the generator evaluates them once per window, not once per band.
    band_ids = F.when(F.coalesce(*hashes).isNotNull(), F.lit(list(range(num_bands))))
    banded = windows.withColumn("band", F.explode(band_ids))
    return banded.withColumn("key", F.xxhash64(*map(compute_minhash, range(rows))))


def _index(notices: DataFrame, lsh_params: LshParams, num_bands: int) -> DataFrame:
    """Materialize the band keys of the notices' pieces, with each ``piece`` and its ``offset``."""
    pieces = _compute_band_keys(
        _build_shingle_windows(notices, lsh_params.piece, 1),
        lsh_params.piece,
        num_bands,
        lsh_params.rows,
    )
    offset = F.col("start").alias("offset")
    piece = _hash_array(lsh_params.piece).alias("piece")
    return materialize(pieces.select("key", "notice", offset, piece))


def _align_candidates(collisions: DataFrame, width: int, min_overlap: int) -> DataFrame:
    """Estimate each candidate's ``begin`` position by aligning on the first shared shingle.

    Common phrases such as "of the" cause many false positives, so collisions below the
    ``min_overlap`` that the bands were sized for are dropped.
    """
    positions = [
        F.array_position("piece", F.col(f"hash_{i}")) - 1 for i in range(width)
    ]
    candidates = collisions.filter(
        sum(F.when(pos >= 0, 1).otherwise(0) for pos in positions) >= min_overlap
    )
    shift = F.coalesce(
        *(
            F.when(pos >= 0, window_pos - pos)
            for window_pos, pos in enumerate(positions)
        )
    )
    begin = (F.col("start") + shift - F.col("offset")).cast("int")
    return candidates.select("doc_id", "shingles", "notice", begin.alias("begin"))


def _verify_candidates(
    candidates: DataFrame, notices: DataFrame, min_containment: float
) -> DataFrame:
    """Keep candidates that reach ``min_containment`` in a span padded to allow inserted words."""
    size = F.size(F.array_distinct("shingles")).alias("size")
    templates = notices.select(
        "notice", "license", F.col("shingles").alias("wanted"), size
    )
    padding = F.floor(F.size("wanted") * (1 - min_containment) + 1e-9).cast("int")
    span_start = F.greatest(F.col("begin") - padding, F.lit(0))
    span_shingles = F.slice(
        "shingles",
        span_start + 1,
        F.col("begin") + F.size("wanted") + padding - span_start,
    )
    spans = candidates.join(F.broadcast(templates), "notice").select(
        "doc_id",
        "license",
        "wanted",
        "size",
        span_start.alias("first"),
        span_shingles.alias("seen"),
    )

    num_matched = F.size(F.array_intersect("wanted", "seen"))
    containment = num_matched / F.col("size")
    match_positions = F.transform(
        "seen", lambda shingle, i: F.when(F.array_contains("wanted", shingle), i)
    )
    verified = spans.filter(containment >= min_containment).distinct()
    return verified.select(
        "doc_id",
        "license",
        containment.alias("containment"),
        (F.col("first") + F.array_min(match_positions)).alias("start_word"),
        (F.col("first") + F.array_max(match_positions) + 2).alias("end_word"),
        (2 * num_matched - F.col("size")).alias("merit"),
    )


def _deduplicate_overlapping_matches(license_matches: DataFrame) -> DataFrame:
    """Group each match with any earlier one containing its midpoint; keep the best per group."""
    start = F.col("start_word")
    end = F.col("end_word")
    doc_window = Window.partitionBy("doc_id").orderBy(
        start, end.desc(), "license", "merit"
    )
    max_prev_end = F.max(end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = license_matches.withColumn(
        "opens", F.coalesce(start + end >= 2 * max_prev_end, F.lit(True))
    )
    grouped = flagged.withColumn("stretch", F.count_if("opens").over(doc_window))
    group_window = Window.partitionBy("doc_id", "stretch")
    rank = F.row_number().over(
        group_window.orderBy(
            F.desc("merit"), F.desc("containment"), "license", end - start, start
        )
    )
    best_matches = grouped.withColumn("rank", rank).filter("rank = 1")
    return best_matches.select(
        "doc_id", "license", "containment", "start_word", "end_word"
    )
