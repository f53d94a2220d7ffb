"""Score documents for quality from statistics of their text.

Random Fourier features turn the statistics into an approximation of a Gaussian
kernel, on which a ridge regression is fitted by normal equations that each
partition sums by itself.  An isotonic fit on labelled documents kept apart turns
its output into the chance of a good document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.texts import find_words, slices
from shelfspark.llm.vectors import matrix
from shelfspark.session import materialize, ship_package

# Labelled documents that a model is fitted on at most.
SAMPLE_ROWS = 40_000
FOURIER_FEATURES = 384
KERNEL_WIDTH = 4.0
RIDGE = 1e-2
KEEP_FROM = 0.3
_PARTS = 8

_KINDS = 7
_KIND = np.full(256, 6, np.uint8)  # symbols
for _kind, _chars in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\n\x0b\x0c", b".,;:'\"?()-")):
    _KIND[list(_chars)] = _kind
_KIND[128:] = 5


def text_statistics(column: pa.Array) -> np.ndarray:
    """Statistics of each whole text: one row per text, all near 0 to 10."""
    words = find_words(column)
    data, offsets, counts = words.data, words.offsets, words.counts
    size = np.diff(offsets)
    kinds, lines = _KIND[data], data == 10
    per_text = lambda hit: np.diff(np.concatenate([[0], np.cumsum(hit, dtype=np.int64)])[offsets])
    shares = [per_text(kinds == k) / np.maximum(size, 1) for k in range(_KINDS)]
    names, rows = words.names, words.rows
    per_row = lambda values, mask=slice(None): np.bincount(rows[mask], values[mask] if values is not None else None, len(size))
    some, length = np.maximum(counts, 1), (words.ends - words.starts).astype(float)
    mean = per_row(length) / some
    order = np.lexsort((names, rows))
    fresh = np.ones(len(names), bool)
    fresh[1:] = (names[order][1:] != names[order][:-1]) | (rows[order][1:] != rows[order][:-1])
    again = np.zeros(len(names), bool)
    again[1:] = (names[1:] == names[:-1]) & (rows[1:] == rows[:-1])
    # How often the most frequent word occurs.
    first = np.flatnonzero(fresh)
    most = np.zeros(len(size))
    np.maximum.at(most, rows[order][first], np.diff(np.append(first, len(names))))
    last = kinds[words.ends - 1]
    return np.column_stack([
        np.log1p(counts) / 2,
        mean / 3,
        np.sqrt(np.maximum(per_row(length**2) / some - mean**2, 0)) / 3,
        *(10 * share for share in shares),
        np.bincount(rows[order][first], minlength=len(size)) / np.sqrt(some),
        5 * np.bincount(rows[order][first], minlength=len(size)) / some,
        10 * per_row(again.astype(float)) / some,
        10 * most / some,
        10 * per_row((last == 6).astype(float)) / some,
        10 * per_row((length == 1).astype(float)) / some,
        np.log1p(per_text(lines)),
    ]).astype(float)


def document_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` of every row; null texts count as empty."""
    ship_package(documents.sparkSession)

    def run(batches):
        for batch in slices(batches):
            values = text_statistics(batch["text"])
            lists = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], lists], ["doc_id", "statistics"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, statistics array<double>")


@dataclass
class QualityModel:
    """Everything that a score needs: scaling, random features, ridge weights and calibration."""

    mean: np.ndarray
    scale: np.ndarray
    turns: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    chances: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.mean) / self.scale, -8, 8)
        waves = np.cos(scaled @ self.turns + self.shifts) * np.sqrt(2 / len(self.shifts))
        return np.column_stack([np.ones(len(scaled)), waves])

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Chance from 0 to 1 that a document is good."""
        return np.interp(self.features(statistics) @ self.weights, self.steps, self.chances)


def rising_steps(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression: mean score and mean label of each pooled block, both rising."""
    blocks: list[list[float]] = []
    for score, label in sorted(zip(scores.tolist(), labels.tolist(), strict=True)):
        blocks.append([score, label, 1.0])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    sums = np.array(blocks)
    return sums[:, 0] / sums[:, 2], sums[:, 1] / sums[:, 2]


def fit_quality(statistics: DataFrame, labels: DataFrame, seed: int = 3) -> QualityModel:
    """Fit a model on labelled documents: ``labels`` has ``doc_id`` and ``quality`` (0 or 1).

    At most ``SAMPLE_ROWS`` of them are used, chosen by a hash of their id; a fifth of
    these is kept apart for calibration.  Ids with null or contradicting labels are left
    out.  Without any labelled document every score is 0.5.
    """
    agreed = (
        labels.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
        .where("quality = other").drop("other")
    )
    order = F.xxhash64("doc_id", F.lit(seed))
    sample = materialize(
        statistics.join(agreed, "doc_id").orderBy(order).limit(SAMPLE_ROWS)
        .select("statistics", F.col("quality").cast("double"), (F.pmod(order, F.lit(5)) == 0).alias("apart"))
        .repartition(_PARTS)
    )
    width = text_statistics(pa.array([""])).shape[1]
    rng = np.random.Generator(np.random.PCG64(seed))
    model = QualityModel(
        np.zeros(width), np.ones(width), rng.standard_normal((width, FOURIER_FEATURES)) / KERNEL_WIDTH,
        rng.uniform(0, 2 * np.pi, FOURIER_FEATURES), np.zeros(FOURIER_FEATURES + 1), np.array([0.0]), np.array([0.5]),
    )
    fitted = sample.where("not apart")
    moments = _summed(fitted, lambda x, y: np.stack([np.ones(width) * len(x), x.sum(0), (x**2).sum(0)]), (3, width))
    if not moments[0, 0]:
        return model
    model.mean = moments[1] / moments[0]
    model.scale = np.sqrt(np.maximum(moments[2] / moments[0] - model.mean**2, 1e-4))

    def products(x, y):
        z = model.features(x)
        return z.T @ np.column_stack([z, y])

    size = FOURIER_FEATURES + 1
    sums = _summed(fitted, products, (size, size + 1))
    model.weights = np.linalg.solve(sums[:, :-1] + RIDGE * np.eye(size), sums[:, -1])
    apart = sample.where("apart").select("statistics", "quality").toArrow()
    if len(apart):
        raw = model.features(matrix(apart["statistics"])) @ model.weights
        model.steps, model.chances = rising_steps(raw, apart["quality"].to_numpy())
    return model


def _summed(sample: DataFrame, part, shape: tuple[int, int]) -> np.ndarray:
    """Sum of ``part(statistics, labels)`` over the partitions of a bounded sample."""

    def run(batches):
        total = np.zeros(shape)
        for batch in batches:
            if batch.num_rows:
                total += part(matrix(batch["statistics"]), batch["quality"].to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    rows = sample.mapInArrow(run, "total binary").collect()
    return np.sum([np.frombuffer(r[0]).reshape(shape) for r in rows], axis=0)


def score_statistics(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1 of every row, higher for better documents."""

    def run(batches):
        for batch in batches:
            scores = model.score(matrix(batch["statistics"])) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], ["doc_id", "score"])

    return statistics.select("doc_id", "statistics").mapInArrow(run, "doc_id long, score double")


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a model on the labels and score every document: ``doc_id`` and ``score``.

    Needs ``doc_id`` and ``text``; other columns never enter a score.  Null and empty
    texts are scored like any other.  Repeated rows get equal scores.
    """
    statistics = materialize(document_statistics(documents))
    return score_statistics(statistics, fit_quality(statistics, labels))


def keep_good(documents: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """The documents that score at least ``keep_from``, unchanged.

    Null and empty texts are scored like any other, and repeated rows stay or go together.
    """
    model = fit_quality(document_statistics(documents), labels)

    def run(batches):
        for batch in slices(batches):
            yield batch.filter(pa.array(model.score(text_statistics(batch["text"])) >= keep_from))

    return documents.mapInArrow(run, documents.schema)
