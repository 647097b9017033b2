"""Toxicity classification by compression distance, with one Zstandard dictionary per class.

A text window's *gain* is the number of bytes saved by compressing it with the toxic dictionary
instead of the non-toxic (``ordinary``) one. Toxic documents are mostly non-toxic text, so each
window is a single word: in wider windows, other words would mask the few bytes saved on an insult.
For the same reason, the toxic dictionary holds the windows that distinguish toxic documents rather
than their most frequent ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.jaccard.shingles import compute_shingle_set
from waybill.llm.sampling import bounded_sample
from waybill.llm.tasks import Batches, map_batches, map_texts, text_slices
from waybill.sources.scratch import materialize, create_local_dataframe

MAX_TRAINING_ROWS = 30_000
TOXIC_WINDOWS = 4096
NON_TOXIC_WINDOWS = 100_000
# Minimum log-likelihood ratio for a window to be significantly overrepresented in toxic documents.
MIN_EVIDENCE = 7.5
MAX_GAIN = 12

_WINDOW_PATTERN = re.compile(r"\w{1,24}")
_COMPRESSION_LEVEL = 9
# Zstandard stores tiny inputs uncompressed. Zero padding makes them worth compressing.
_PADDING = bytes(24)
_CHECKSUM_BYTES = 6
_WINDOW_CACHE_SIZE = 500_000
_CALIBRATION_FOLDS = 3
_SKETCH_WORDS, _SKETCH_SIZE = 4, 16


@dataclass(frozen=True)
class CompressionDictionaries:
    """The raw contents of the toxic and non-toxic dictionaries."""

    toxic: bytes
    ordinary: bytes

    def profile(self, text: str | None) -> np.ndarray:
        """Count the windows with a gain of at least ``g`` at each index ``g``; 0 is the total."""
        gains = np.frombuffer(
            bytes(map(self._gains.__getitem__, _extract_windows(text))), np.uint8
        )
        return np.bincount(gains, minlength=MAX_GAIN + 1)[::-1].cumsum()[::-1]

    @cached_property
    def _gains(self) -> _CompressionGainCache:
        return _CompressionGainCache(
            _make_compressor(self.toxic), _make_compressor(self.ordinary)
        )

    def __getstate__(self) -> dict[str, bytes]:
        return {"toxic": self.toxic, "ordinary": self.ordinary}


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model on the count of suspect windows, whose gain is at least ``threshold``."""

    dictionaries: CompressionDictionaries
    threshold: int
    coefficients: np.ndarray

    def score(self, text: str | None) -> tuple[float, int]:
        """Return the probability that a text is toxic and its number of suspect windows."""
        profile = self.dictionaries.profile(text)
        if not profile[0]:
            return 0.0, 0
        probability = _sigmoid(
            _calibration_features(profile, self.threshold) @ self.coefficients
        )
        return float(probability), int(profile[self.threshold])


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Train a model on at most ``max_rows`` documents whose ``labels.toxic`` is 0 or 1.

    Duplicates and near-duplicates count once. The threshold and probabilities are calibrated on a
    held-out third of the remaining documents, using dictionaries trained without it; the final
    dictionaries are trained on all of them. A document with both labels is treated as toxic, and
    null labels and ids are ignored. Without toxic examples, nothing is classified as toxic.
    """
    doc_labels = labels.select("doc_id", F.col("toxic").cast("int")).dropna()
    doc_labels = materialize(
        doc_labels.groupBy("doc_id").agg(F.max(F.col("toxic") > 0).alias("toxic"))
    )
    texts = docs.select("doc_id", "text")
    raw_sample = texts.join(
        F.broadcast(bounded_sample(doc_labels, "doc_id", max_rows)), "doc_id"
    )
    sample = texts.join(F.broadcast(_drop_near_duplicates(raw_sample)), "doc_id")
    sample = sample.withColumn(
        "set_aside", F.pmod(F.hash("doc_id"), _CALIBRATION_FOLDS) == 0
    )

    doc_freqs = materialize(_count_document_frequencies(sample))
    train_dicts = _train_dictionaries(doc_freqs.filter("NOT set_aside"))
    holdout = sample.filter("set_aside").select("doc_id", "toxic", "text")
    profiled = map_texts(
        holdout, "text", lambda text: [train_dicts.profile(text)], "profile array<long>"
    )
    rows = sorted(profiled.groupBy("doc_id", "toxic").agg(F.max("profile")).collect())
    profiles = np.array([profile for _, _, profile in rows]).reshape(-1, MAX_GAIN + 1)
    threshold, coefficients = calibrate(
        profiles, np.array([toxic for _, toxic, _ in rows], float)
    )
    return ToxicityModel(_train_dictionaries(doc_freqs), threshold, coefficients)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and ``n_suspect_windows`` for each row.

    Scores depend only on the text. Null text, or text without letters or digits, scores 0.
    Duplicate rows and null ids are preserved.
    """
    texts = docs.select("doc_id", "text")
    return map_texts(texts, "text", model.score, "score double, n_suspect_windows long")


def calibrate(profiles: np.ndarray, labels: np.ndarray) -> tuple[int, np.ndarray]:
    """Return the threshold whose logistic fit has the lowest loss, and that fit's coefficients."""
    fits = {
        threshold: _fit_logistic(_calibration_features(profiles, threshold), labels)
        for threshold in range(1, MAX_GAIN + 1)
    }
    # Break ties with the median threshold, which leaves the widest margin on both sides.
    min_loss = min(loss for loss, _ in fits.values())
    tied = [
        threshold for threshold, (loss, _) in fits.items() if loss <= min_loss + 1e-9
    ]
    threshold = tied[(len(tied) - 1) // 2]
    return threshold, fits[threshold][1]


class _CompressionGainCache(dict):
    """A bounded cache of each window's compression gain, clamped between 0 and ``MAX_GAIN``."""

    def __init__(
        self, toxic: Callable[[bytes], bytes], ordinary: Callable[[bytes], bytes]
    ) -> None:
        super().__init__()
        self._toxic, self._ordinary = toxic, ordinary

    def __missing__(self, window: str) -> int:
        if len(self) >= _WINDOW_CACHE_SIZE:
            self.clear()
        data = _with_checksum(window) + _PADDING
        gain = len(self._ordinary(data)) - len(self._toxic(data))
        self[window] = gain = min(max(gain, 0), MAX_GAIN)
        return gain


def _make_compressor(content: bytes) -> Callable[[bytes], bytes]:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=64,
        dict_size=len(content),
        min_match=4,
        write_content_size=False,
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress


def _extract_windows(text: str | None) -> list[str]:
    return _WINDOW_PATTERN.findall((text or "").lower())


def _with_checksum(window: str) -> bytes:
    """Append a checksum so that a full match, however short, saves more than a partial match."""
    data = window.encode()
    return b" " + data + xxhash.xxh3_64_digest(data)[:_CHECKSUM_BYTES]


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Return document ids and labels after removing near-duplicates within each class.

    A document is dropped if at least half of its smallest shingle hashes were already seen in its
    class. Otherwise, every word of a heavily duplicated toxic document would look toxic.
    """

    def compute_sketch(text: str | None) -> list[np.ndarray]:
        return [
            compute_shingle_set((text or "").encode(), _SKETCH_WORDS)[
                :_SKETCH_SIZE
            ].view(np.int64)
        ]

    sketches = map_texts(sample, "text", compute_sketch, "sketch array<long>").groupBy(
        "doc_id", "toxic"
    )
    seen = {False: set(), True: set()}
    unique_docs = []
    for doc_id, toxic, sketch in sorted(sketches.agg(F.max("sketch")).collect()):
        if 2 * len(seen[toxic].intersection(sketch)) < len(sketch):
            unique_docs.append((doc_id, toxic))
        seen[toxic].update(sketch)
    return create_local_dataframe(
        sample.sparkSession, unique_docs, sample.drop("text").schema.toDDL()
    )


def _count_document_frequencies(sample: DataFrame) -> DataFrame:
    """Count ``toxic`` and ``ordinary`` documents containing each ``window``, per ``set_aside``."""

    def count_partition(batches: Batches) -> Iterator[list[list]]:
        for batch in text_slices(batches, "text"):
            counters: dict[tuple[bool, bool], Counter] = {}
            for row in batch.to_pylist():
                counts = counters.setdefault(
                    (row["set_aside"], row["toxic"]), Counter()
                )
                counts.update(set(_extract_windows(row["text"])))
            for (held_out, toxic), counts in counters.items():
                yield [held_out] * len(counts), [toxic] * len(counts), [*counts], [
                    *counts.values()
                ]

    partial_counts = map_batches(
        sample,
        count_partition,
        "set_aside boolean, label boolean, window string, n long",
    )
    return partial_counts.groupBy("set_aside", "window").agg(
        F.sum(F.when(F.col("label"), F.col("n")).otherwise(0)).alias("toxic"),
        F.sum(F.when(F.col("label"), 0).otherwise(F.col("n"))).alias("ordinary"),
    )


def _train_dictionaries(doc_freqs: DataFrame) -> CompressionDictionaries:
    """Build each dictionary from the most representative windows of its class.

    The top-ranked windows go last, where matches are cheapest to encode.
    """
    toxic = F.col("toxic")
    ordinary = F.col("ordinary")
    sums = F.sum(toxic).alias("toxic"), F.sum(ordinary).alias("ordinary")
    toxic_total, ordinary_total = (
        1 + (total or 0) for total in doc_freqs.agg(*sums).first()
    )
    base_rate = toxic_total / (toxic_total + ordinary_total)
    toxic_rate = toxic / (toxic + ordinary)
    llr = toxic * F.log(toxic_rate / base_rate) + F.coalesce(
        ordinary * F.log((1 - toxic_rate) / (1 - base_rate)), F.lit(0.0)
    )
    # A toxic window's rate must be at least halfway from the base rate to 1 (toxic text only).
    is_toxic = (toxic_rate >= (1 + base_rate) / 2) & (llr >= MIN_EVIDENCE)
    windows = doc_freqs.groupBy("window").agg(*sums)

    def build_content(df: DataFrame, limit: int) -> bytes:
        ranked = (
            df.orderBy(F.desc("worth"), "window")
            .limit(limit)
            .toArrow()["window"]
            .to_pylist()
        )
        # Zstandard doesn't index a dictionary's first and last few bytes.
        return b"".join([b"\n" * 8, *map(_with_checksum, reversed(ranked)), b"\n" * 8])

    return CompressionDictionaries(
        build_content(windows.filter(is_toxic).withColumn("worth", llr), TOXIC_WINDOWS),
        build_content(
            windows.filter(~is_toxic).withColumn("worth", ordinary), NON_TOXIC_WINDOWS
        ),
    )


def _calibration_features(profiles: np.ndarray, threshold: int) -> np.ndarray:
    """Build the features: an intercept, a suspect flag, and log counts of suspect and all windows.

    The last feature is zero for texts with no suspect windows.
    """
    n_suspect = profiles[..., threshold]
    n_windows = profiles[..., 0]
    has_suspect = n_suspect > 0
    return np.stack(
        [
            np.ones_like(has_suspect),
            has_suspect,
            np.log1p(n_suspect),
            has_suspect * np.log1p(n_windows),
        ],
        -1,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit a logistic regression with damped Newton steps and return its loss and coefficients.

    A weak prior assumes that only texts with a suspect window are toxic.
    """
    prior = np.array([-3.0, 4.0, 1.0, 0.0])
    reg_strength = np.array([0.5, 0.5, 0.5, 10.0])
    coefficients = prior
    for _ in range(60):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (probs - labels) + reg_strength * (coefficients - prior)
        hessian = (features.T * probs * (1 - probs)) @ features + np.diag(reg_strength)
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients - step / max(
            1.0, np.abs(features @ step).max(initial=0.0)
        )
    logits = features @ coefficients
    penalty = reg_strength @ (coefficients - prior) ** 2 / 2
    return (
        float((np.logaddexp(0, logits) - labels * logits).sum() + penalty),
        coefficients,
    )
