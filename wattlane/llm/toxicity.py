"""Severity of toxic language by ordinal regression on sparse word features.

Grades are ordered, so one weight vector serves all of them: the cumulative
link model says P(grade <= k) = sigmoid(threshold_k - weights . features), and
only the thresholds differ. A document's score is its expected grade.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlane.llm.words import PUNCTUATION, TextSlice, beginnings, find_words, text_slices

TRAINING_ROWS = 8000  # labelled documents the model is fitted on, at most
FEATURE_WORDS = 200
STEM_BYTES = 6
GRADES = 4  # 0 clean, 1 to 3 toxic
TOXIC_FROM = 0.5  # expected grade from which a document counts as toxic


class SeverityModel(NamedTuple):
    """Word hashes in ascending order, a weight for presence and density of each, and the thresholds."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def expected(self, features: np.ndarray) -> np.ndarray:
        """Expected grade of each line of features: the sum of P(grade > k)."""
        return (1 - _sigmoid(self.thresholds - (features @ self.weights)[:, None])).sum(axis=1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def features_of(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Presence of each word, and its density on a logarithmic scale."""
    density = np.log1p(100 * counts / np.maximum(sizes, 1)[:, None])
    return np.hstack([counts > 0, density]).astype(np.float64)


def words_and_stems(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word and of its first six bytes, which inflected forms share, and the bounds of each text."""
    found = find_words(part, PUNCTUATION)
    return np.stack([found.hashes, beginnings(part, found, STEM_BYTES)], axis=1).ravel(), 2 * found.bounds


def text_counts(column: pa.Array, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each text has each of the words, and how many words it has in all."""
    counts, sizes = np.zeros((len(column), len(words))), np.zeros(len(column))
    # Most words are ruled out by 16 bits of their hash.
    likely = np.zeros(1 << 16, bool)
    likely[(words & np.uint64(0xFFFF)).astype(np.int64)] = True
    for part in text_slices(column):
        hashes, bounds = words_and_stems(part)
        at = np.flatnonzero(likely[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
        place = np.minimum(np.searchsorted(words, hashes[at]), max(len(words) - 1, 0))
        hit = words[place] == hashes[at] if len(words) else np.zeros(0, bool)
        line = np.searchsorted(bounds, at[hit], "right") - 1 + part.first
        np.add.at(counts, (line, place[hit]), 1)
        sizes[part.first: part.first + len(bounds) - 1] = np.diff(bounds)
    return counts, sizes


def telling_words(lists: list[np.ndarray], toxic: np.ndarray, most: int = FEATURE_WORDS) -> np.ndarray:
    """Words whose documents are toxic more or less often than by chance, by the size of the z-score."""
    every = np.concatenate([np.zeros(0, np.uint64), *lists])
    words, which = np.unique(every, return_inverse=True)
    owner = np.repeat(toxic.astype(float), [len(x) for x in lists])
    seen, bad = np.bincount(which, minlength=len(words)), np.bincount(which, owner, len(words))
    rate = toxic.mean() if len(toxic) else 0.0
    score = np.abs(bad - seen * rate) / np.sqrt(np.maximum(seen * rate * (1 - rate), 1e-9))
    keep = np.flatnonzero((seen >= 3) & (score > 4))
    return np.sort(words[keep[np.argsort(-score[keep], kind="stable")[:most]]])


def fit_cumulative_link(features: np.ndarray, grades: np.ndarray, levels: int = GRADES, steps: int = 1500,
                        rate: float = 0.05, ridge: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds by gradient steps (Adam) on the ridge-penalised likelihood."""
    # Thresholds stay ordered as a first one and positive distances.
    values = np.concatenate([np.zeros(features.shape[1]), [1.0], np.zeros(levels - 2)])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, base, gaps = values[: features.shape[1]], values[features.shape[1]], values[features.shape[1] + 1:]
        thresholds = base + np.concatenate([[0], np.cumsum(np.exp(gaps))])
        below = _sigmoid(thresholds - (features @ weights)[:, None])
        edge = np.hstack([np.zeros((len(grades), 1)), below, np.ones((len(grades), 1))])
        lines = np.arange(len(grades))
        chance = np.maximum(edge[lines, grades + 1] - edge[lines, grades], 1e-9)
        slope = edge * (1 - edge)
        upper, lower = slope[lines, grades + 1] / chance, slope[lines, grades] / chance
        by_threshold = np.zeros((len(grades), levels + 1))
        by_threshold[lines, grades + 1] -= upper
        by_threshold[lines, grades] += lower
        inner = by_threshold[:, 1:levels].mean(axis=0)
        later = np.cumsum(inner[::-1])[::-1]
        gradient = np.concatenate([features.T @ (upper - lower) / len(grades) + ridge * weights, [inner.sum()],
                                   later[1:] * np.exp(gaps)])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        values = values - rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    gaps = np.exp(values[features.shape[1] + 1:])
    return values[: features.shape[1]], values[features.shape[1]] + np.concatenate([[0], np.cumsum(gaps)])


def fit_severity(documents: DataFrame, labels: DataFrame) -> SeverityModel:
    """Fit the model on up to ``TRAINING_ROWS`` labelled documents.

    Labels only say whether a document is toxic. Toxic ones are graded 1 to 3
    by thirds of the share of their words that mark toxic documents. Rows
    without a label or a text are left out; without any toxic label every
    document scores near 0.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    rows = documents.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def distinct_words(batches):
        for batch in batches:
            for part in text_slices(batch.column(1)):
                hashes, bounds = words_and_stems(part)
                sets = [np.unique(hashes[a:b], return_counts=True)
                        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, len(sets)), pa.array([w.astype("<u8").tobytes() for w, _ in sets], pa.binary()),
                     pa.array([n.astype("<i4").tobytes() for _, n in sets], pa.binary())], ["toxic", "words", "counts"])

    got = (rows.select(F.col("toxic").cast("int"), "text").mapInArrow(distinct_words, "toxic int, words binary, counts binary")
           .toPandas().sort_values(["toxic", "words"]))
    toxic = got["toxic"].to_numpy(int) > 0
    lists = [np.frombuffer(x, "<u8") for x in got["words"]]
    numbers = [np.frombuffer(x, "<i4") for x in got["counts"]]
    words = telling_words(lists, toxic)
    if not len(words) or toxic.all() or not toxic.any():
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.full(GRADES - 1, 5.0))
    counts = np.zeros((len(lists), len(words)))
    for line, own, n in zip(counts, lists, numbers):
        at = np.minimum(np.searchsorted(own, words), len(own) - 1) if len(own) else np.zeros(0, int)
        if len(own):
            line[:] = np.where(own[at] == words, n[at], 0)
    sizes = np.array([n.sum() for n in numbers], float)
    marking = ((counts > 0)[toxic].mean(axis=0) > (counts > 0)[~toxic].mean(axis=0))
    share = counts[:, marking].sum(axis=1) / np.maximum(sizes, 1)
    cuts = np.quantile(share[toxic], np.arange(1, GRADES - 1) / (GRADES - 1))
    grades = np.where(toxic, 1 + np.searchsorted(cuts, share), 0)
    return SeverityModel(words, *fit_cumulative_link(features_of(counts, sizes), grades))


def with_severity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """``documents`` with ``severity``, the expected grade from 0 to 3; null and empty texts score like clean ones."""
    @F.arrow_udf("double")
    def severity(texts: pa.Array) -> pa.Array:
        counts, sizes = text_counts(texts, model.words)
        features = features_of(counts, sizes) if len(model.words) else np.zeros((len(sizes), 0))
        return pa.array(model.expected(features))

    return documents.withColumn("severity", severity(F.col("text").cast("string")))


def toxic_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every document, and whether it counts as toxic."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_severity(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return with_severity(documents.select("doc_id", "text"), model).select(
        "doc_id", "severity", (F.col("severity") >= TOXIC_FROM).alias("toxic"))
