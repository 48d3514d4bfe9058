"""Document quality by regularised quadratic discriminant analysis.

Each text becomes a short vector of transformed statistics.  Both classes get a
normal distribution with a covariance of their own, shrunk towards its
diagonal; the score compares the two log-densities, whose Mahalanobis distances
are solved with Cholesky factors computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haplospark.llm.texts import broadcast_if_under, id_and_text, in_slices, text_bytes
from haplospark.session import stage

SHRINKAGE = 0.2
KEEP_SCORE = 0.3
HELD_OUT_FOLDS = 5

_SMALLEST_VARIANCE = 1e-3


def _byte_mask(members: bytes) -> np.ndarray:
    mask = np.zeros(256, bool)
    mask[list(members)] = True
    return mask


_CLASSES = np.stack([
    _byte_mask(bytes(range(ord("A"), ord("Z") + 1))),
    _byte_mask(b"0123456789"),
    _byte_mask(b".,;:?'\"()-"),
    _byte_mask(b"!"),
    _byte_mask(b"#*$%&|<>@^~=+_\\/{}[]`"),
    _byte_mask(b"\n"),
    _byte_mask(bytes(range(128, 256))),
]).astype(np.float64)


def text_statistics(text: bytes) -> np.ndarray:
    """Logarithms of length and of the shares of character classes, and of how words vary."""
    counts = _CLASSES @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    n_words = len(words)
    distinct = len(set(words))
    return np.array([
        np.log1p(n_words),
        np.log((len(text) + 5) / (n_words + 1)),
        np.log((distinct + 1) / (n_words + 1) ** 0.8),
        *np.log((counts + 0.5) / (len(text) + 50)),
    ])


def document_features(docs: DataFrame) -> DataFrame:
    """doc_id and features of every whole text; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = [text_statistics(text) for text in text_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(pa.float64()))],
                                             ["doc_id", "features"])

    return (id_and_text(docs)
            .mapInArrow(run, "doc_id long, features array<double>"))


@dataclass(frozen=True)
class ClassDensity:
    """A class's share, mean and inverted Cholesky factor of its covariance."""

    log_share: float
    mean: np.ndarray
    whitener: np.ndarray

    @classmethod
    def fit(cls, share: float, n: float, total: np.ndarray, products: np.ndarray) -> ClassDensity:
        mean = total / n
        spread = products / n - np.outer(mean, mean)
        own = np.diag(np.maximum(np.diag(spread), _SMALLEST_VARIANCE))
        factor = np.linalg.cholesky((1 - SHRINKAGE) * spread + SHRINKAGE * own + _SMALLEST_VARIANCE * np.eye(len(mean)))
        return cls(np.log(share), mean, np.linalg.inv(factor))

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Log of share times density, without the constant that all classes have in common."""
        distance = (((features - self.mean) @ self.whitener.T) ** 2).sum(axis=1)
        return self.log_share + np.log(np.diag(self.whitener)).sum() - distance / 2


def fit_discriminant(examples: DataFrame) -> tuple[ClassDensity, ClassDensity] | None:
    """Densities of the labels 0 and 1 from (label, features); None if a class has under two rows.

    Tasks add up counts, sums and products, so all examples count and only
    their totals reach the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in in_slices(batches):
            labels = batch.column("label").to_numpy(zero_copy_only=False)
            for label in np.unique(labels):
                x = np.array(batch.filter(pa.array(labels == label)).column("features").to_pylist())
                x = np.hstack([np.ones((len(x), 1)), x])
                totals[int(label)] = totals.get(int(label), 0) + x.T @ x
        for label, products in totals.items():
            places = np.arange(products.size, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(np.full_like(places, label)), pa.array(places),
                                              pa.array(products.ravel())], ["label", "place", "value"])

    sums = (examples.select(F.col("label").cast("int").alias("label"), "features")
            .mapInArrow(run, "label int, place int, value double")
            .groupBy("label", "place").agg(F.sum("value").alias("value")).collect())
    moments = {}
    for label in (0, 1):
        values = [r.value for r in sorted((r for r in sums if r.label == label), key=lambda r: r.place)]
        if not values or values[0] < 2:
            return None
        side = round(len(values) ** 0.5)
        moments[label] = np.array(values).reshape(side, side)
    rows = sum(m[0, 0] for m in moments.values())
    low, high = (ClassDensity.fit(m[0, 0] / rows, m[0, 0], m[0, 1:], m[1:, 1:]) for m in (moments[0], moments[1]))
    return low, high


def score_features(features: DataFrame, densities: tuple[ClassDensity, ClassDensity] | None) -> DataFrame:
    """``features`` with a score from 0 to 1; without densities every score is 0.5."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            scores = np.full(batch.num_rows, 0.5)
            if densities and batch.num_rows:
                x = np.array(batch.column("features").to_pylist())
                low, high = (d.log_density(x) for d in densities)
                scores = 1 / (1 + np.exp(np.clip(low - high, -500, 500)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(scores)],
                                             ["doc_id", "held_out", "score"])

    return features.select("doc_id", "held_out", "features").mapInArrow(
        run, "doc_id long, held_out boolean, score double")


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, score, predicted.

    ``labels`` (doc_id, quality) marks some documents as good (1) or bad (0).  A
    fifth of the ids, chosen by hash, is held out: their labels are never
    learned from.  ``predicted`` is 1 from a score of KEEP_SCORE on.  Labels
    that are missing or neither 0 nor 1 are left out; a repeated label counts
    each time.  A row without an id is scored and held out.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_FOLDS == 0, F.lit(True))
    features = stage(document_features(docs).withColumn("held_out", held_out))
    known = labels.where("quality IN (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"),
                                                     F.col("quality").alias("label"))
    examples = features.where("not held_out").join(known, "doc_id")
    scored = score_features(features, fit_discriminant(examples))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are predicted to be good, with all their columns.

    Rows that share an id go if one of them is rejected; rows without one stay.
    """
    rejected = stage(classify_quality(docs, labels).where("predicted = 0").select("doc_id").distinct())
    return docs.join(broadcast_if_under(rejected), "doc_id", "left_anti").select(*docs.columns)
