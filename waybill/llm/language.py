"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

The weights are learned by follow-the-regularised-leader (FTRL) with an elastic-net penalty (McMahan
et al., 2013), and the probabilities are calibrated by temperature scaling (Guo et al., 2017).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.sampling import bounded_sample
from waybill.llm.tasks import Batches, map_batches, map_texts, text_slices
from waybill.operators.joins import lookup_join
from waybill.sources.scratch import materialize

UNDETERMINED = "und"
MAX_TRAINING_ROWS = 3000
MIN_SCORE = 0.5

MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18

_STRETCH = 2**20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Augment each training text with excerpts of these lengths so the model also learns short texts.
_EXCERPT_LENGTHS = (12, 24, 60)
_CALIBRATION_FOLDS = 5

SparseFeatures = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class FtrlParams:
    """FTRL settings. The learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.02
    epochs: int = 2

    def fit(
        self,
        examples: Sequence[SparseFeatures],
        labels: np.ndarray,
        shape: tuple[int, int],
    ) -> np.ndarray:
        """Fit a feature-by-class weight matrix. Weights pruned by the L1 penalty are exactly 0."""
        z = np.zeros(shape, np.float32)
        sqrt_n = np.zeros(shape, np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for i in rng.permutation(len(examples)):
                features, values = examples[i]
                old_z = z.take(features, 0)
                old_sqrt_n = sqrt_n.take(features, 0)
                weights = self._weights(old_z, old_sqrt_n)
                error = _softmax(values @ weights)
                error[labels[i]] -= 1
                gradient = np.outer(values, error)
                sqrt_n[features] = new_sqrt_n = np.sqrt(old_sqrt_n**2 + gradient**2)
                z[features] = (
                    old_z + gradient - (new_sqrt_n - old_sqrt_n) / self.alpha * weights
                )
        return self._weights(z, sqrt_n)

    def _weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + sqrt_n) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class LanguageModel:
    """A sparse classifier. Feature ``f`` uses ``weights[rows[f]]``; all-zero features use row 0."""

    languages: tuple[str, ...]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, vector: SparseFeatures) -> np.ndarray:
        """Return the uncalibrated score of each language for a TF-IDF vector."""
        features, values = vector
        return values @ self.weights.take(self.rows.take(features), 0)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Return the most likely language and its probability, breaking ties by name."""
        if not self.languages or not _has_letter(text):
            return UNDETERMINED, 0.0
        logits = self.logits(_tf_idf(count_ngrams(text), self.idf))
        probabilities = _softmax(logits.astype(float) / self.temperature)
        return self.languages[probabilities.argmax()], probabilities.max()


def train_language_model(
    docs: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    learner: FtrlParams = FtrlParams(),
) -> LanguageModel:
    """Train on the rows that have a ``doc_id``, a ``lang`` and a ``text`` containing a letter.

    Document frequencies use all such rows. The weights are fitted on a sample of at most
    ``max_rows``, balanced across languages, with a fifth held out to calibrate the temperature.
    """
    labelled = docs.select("doc_id", "lang", "text").dropna(subset=["doc_id", "lang"])
    idf = _inverse_document_frequencies(labelled)
    languages, vectors = _build_training_vectors(labelled, max_rows, idf)
    classes, labels = np.unique(languages, return_inverse=True)
    # Rows are sorted by language, so this is each row's rank within its language.
    rank = np.arange(len(labels)) - labels.searchsorted(labels)
    is_holdout = rank % _CALIBRATION_FOLDS == _CALIBRATION_FOLDS - 1

    def select_examples(mask: np.ndarray) -> tuple[list[SparseFeatures], np.ndarray]:
        examples = [vector for row in np.flatnonzero(mask) for vector in vectors[row]]
        return examples, labels[mask].repeat(1 + len(_EXCERPT_LENGTHS))

    weights = learner.fit(*select_examples(~is_holdout), shape=(len(idf), len(classes)))
    nonzero = weights.any(axis=1)
    rows = (nonzero.cumsum() * nonzero).astype(np.int32)
    model = LanguageModel(
        tuple(classes.tolist()), idf, rows, np.pad(weights[nonzero], ((1, 0), (0, 0)))
    )
    if not is_holdout.any():
        return model
    holdout_vectors, holdout_labels = select_examples(is_holdout)
    logits = np.array([model.logits(vector) for vector in holdout_vectors], float)
    return replace(model, temperature=fit_temperature(logits, holdout_labels))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its probability ``score`` per row, using only the text.

    A null text or one without letters gets ``und`` with score 0, as does every text if the model
    had no training data. Duplicate rows and null ids are preserved.
    """
    texts = docs.select("doc_id", "text")
    return map_texts(texts, "text", model.predict, "lang_pred string, score double")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows with a non-null id and a detected language scoring at least ``min_score``."""
    is_rejected = (F.col("lang_pred") == UNDETERMINED) | (F.col("score") < min_score)
    rejected = materialize(
        identify_languages(docs, model).filter(is_rejected).select("doc_id")
    )
    accepted = lookup_join(docs, rejected, "doc_id", "left_anti")
    return accepted.filter("doc_id IS NOT NULL").select(docs["*"])


def count_ngrams(text: str) -> SparseFeatures:
    """Return the hashed n-grams of the lowercased, space-padded text, and their counts."""
    padded = f" {text.lower()} "
    if len(padded) <= _STRETCH:
        return np.unique(_hash_ngrams(padded, 0), return_counts=True)
    totals = sum(
        np.bincount(_hash_ngrams(padded, start), minlength=2**FEATURE_BITS)
        for start in range(0, len(padded), _STRETCH)
    )
    return np.flatnonzero(totals), totals[totals > 0]


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimizes log loss.

    Label smoothing spreads one pseudo-error over the examples, so that a model that makes no errors
    doesn't become infinitely confident.
    """
    n_examples, n_classes = logits.shape
    targets = (np.eye(n_classes)[labels] * n_examples + 1 / n_classes) / (
        n_examples + 1
    )

    def loss(temperature: float) -> float:
        return -(targets * np.log(_softmax(logits / temperature) + 1e-300)).sum()

    return float(min(np.geomspace(0.05, 20, 121), key=loss))


def _hash_ngrams(text: str, start: int) -> np.ndarray:
    """Return the feature indices of the n-grams that begin in the text chunk at ``start``."""
    chunk = text[start : start + _STRETCH + MAX_NGRAM_LENGTH - 1]
    code_points = np.maximum(
        np.frombuffer(chunk.encode("utf-32-le"), np.uint32), ord(" ")
    )
    hashes = [code_points * _HASH_MULTIPLIER]
    for offset in range(1, MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] + code_points[offset:]) * _HASH_MULTIPLIER)
    return np.concatenate([ngrams[:_STRETCH] for ngrams in hashes]) >> (
        32 - FEATURE_BITS
    )


def _has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _tf_idf(counts: SparseFeatures, idf: np.ndarray) -> SparseFeatures:
    features, term_freqs = counts
    values = (1 + np.log(term_freqs, dtype=np.float32)) * idf.take(features)
    return features, values / np.sqrt(values @ values)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Batches) -> Iterator[SparseFeatures]:
        doc_freqs = np.zeros(2**FEATURE_BITS, np.int64)
        for batch in text_slices(batches, "text"):
            for text in filter(_has_letter, batch["text"].to_pylist()):
                doc_freqs[count_ngrams(text)[0]] += 1
        yield np.flatnonzero(doc_freqs), doc_freqs[doc_freqs > 0]

    partial_counts = map_batches(
        docs.select("text"), count_doc_freqs, "feature long, holders long"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.zeros(2**FEATURE_BITS)
    doc_freqs[totals["feature"].to_numpy()] = totals["holders"].to_numpy()
    # Every text contains the padding space, so the highest frequency is the number of texts.
    return (1 + np.log((1 + doc_freqs.max()) / (1 + doc_freqs))).astype(np.float32)


def _build_training_vectors(
    labelled: DataFrame, max_rows: int, idf: np.ndarray
) -> tuple[list[str], list[list[SparseFeatures]]]:
    """Return the sampled rows' languages, sorted, and vectors for each row's text and excerpts."""

    def vectorize(text: str | None) -> tuple[list[bytes], list[bytes]]:
        if not _has_letter(text):
            return [], []
        rng = np.random.default_rng(zlib.crc32(text.encode()))
        starts = (
            rng.integers(max(len(text) - size, 0) + 1) for size in _EXCERPT_LENGTHS
        )
        parts = [
            text,
            *(
                text[start : start + size]
                for start, size in zip(starts, _EXCERPT_LENGTHS)
            ),
        ]
        features, values = zip(
            *(_tf_idf(count_ngrams(part), idf) for part in parts), strict=True
        )
        return [x.astype(np.int32).tobytes() for x in features], [
            x.tobytes() for x in values
        ]

    ids = bounded_sample(
        labelled.select("doc_id", "lang"), "doc_id", max_rows, balance="lang"
    )
    sample = labelled.join(F.broadcast(ids), ["doc_id", "lang"], "left_semi")
    sample = sample.groupBy("lang", "doc_id").agg(F.max("text").alias("text"))
    vectorized = map_texts(
        sample, "text", vectorize, "features array<binary>, values array<binary>"
    )
    rows = sorted(vectorized.filter(F.size("features") > 0).collect())
    vectors = [
        [
            (np.frombuffer(features, np.int32), np.frombuffer(values, np.float32))
            for features, values in zip(row["features"], row["values"], strict=True)
        ]
        for row in rows
    ]
    return [row["lang"] for row in rows], vectors
