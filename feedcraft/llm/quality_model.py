"""A quality classifier: gradient-boosted trees over histograms of document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedcraft.llm.labelled import MAX_LABELS, labelled_texts
from feedcraft.llm.texts import slices, small_batches
from feedcraft.llm.text_statistics import NAMES, ratios, text_counts

KEEP_SCORE = 0.3
TREES, DEPTH, BINS = 80, 4, 64
RATE, L2, MIN_ROWS = 0.15, 1.0, 10


def features(texts: list[bytes]) -> np.ndarray:
    """One row of statistics per text."""
    counts = np.array([text_counts(t) for t in texts], np.int64).reshape(-1, len(NAMES))
    distinct = counts[:, NAMES.index("n_distinct")] / np.maximum(counts[:, 0], 1)
    return np.column_stack([ratios(counts), np.log1p(counts[:, 0]), distinct])


@dataclass
class BoostedTrees:
    """Trees as heap-ordered arrays: children of node i are 2i + 1 and 2i + 2, leaves come last."""

    base: float
    feature: np.ndarray
    split: np.ndarray
    leaf: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Fit to 0/1 labels with the logistic loss."""
        edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in rows.T]
        binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, rows.T, strict=True)], axis=1)
        mean = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        base = float(np.log(mean / (1 - mean)))
        inner, leaves = (1 << DEPTH) - 1, 1 << DEPTH
        feature, split, leaf = np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf), np.zeros((TREES, leaves))
        score = np.full(len(rows), base)
        for t in range(TREES):
            p = 1 / (1 + np.exp(-score))
            slope, weight = labels - p, p * (1 - p)
            node = np.zeros(len(rows), np.int64)
            for depth in range(DEPTH):
                first, width = (1 << depth) - 1, 1 << depth
                f, b = _best_splits(binned, node - first, width, slope, weight, [len(e) for e in edges])
                for k in np.flatnonzero(f >= 0):
                    feature[t, first + k], split[t, first + k] = f[k], edges[f[k]][b[k]]
                node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[t, node]] > split[t, node])
            at = node - inner
            leaf[t] = RATE * np.bincount(at, slope, leaves) / (np.bincount(at, weight, leaves) + L2)
            score += leaf[t, at]
        return cls(base, feature, split, leaf)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1; all rows go down a tree together."""
        total, every = np.full(len(rows), self.base), np.arange(len(rows))
        for feature, split, leaf in zip(self.feature, self.split, self.leaf, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[every, feature[node]] > split[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def _best_splits(binned: np.ndarray, node: np.ndarray, width: int, slope: np.ndarray, weight: np.ndarray, edges: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Best feature and bin edge of each node of one level; feature -1 where no split helps."""
    best, feature, edge = np.full(width, 1e-6), np.full(width, -1), np.zeros(width, np.int64)
    for f, n in enumerate(edges):
        if not n:
            continue
        cell = node * (n + 1) + binned[:, f]
        g, h, c = (np.cumsum(np.bincount(cell, w, width * (n + 1)).reshape(width, n + 1), axis=1) for w in (slope, weight, None))
        gain = g[:, :-1] ** 2 / (h[:, :-1] + L2) + (g[:, -1:] - g[:, :-1]) ** 2 / (h[:, -1:] - h[:, :-1] + L2) - g[:, -1:] ** 2 / (h[:, -1:] + L2)
        gain[(c[:, :-1] < MIN_ROWS) | (c[:, -1:] - c[:, :-1] < MIN_ROWS)] = 0
        b = gain.argmax(axis=1)
        top = gain[np.arange(width), b]
        better = top > best
        best[better], feature[better], edge[better] = top[better], f, b[better]
    return feature, edge


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELS) -> BoostedTrees | None:
    """A model from at most ``max_rows`` labelled documents outside the held-out fifth; None without labels."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, texts in slices(batches):
            rows = pa.array(features(texts).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([piece.column("label"), rows], ["label", "features"])

    small_batches(docs.sparkSession)
    sample = labelled_texts(docs, labels, "quality", max_rows).mapInArrow(describe, "label int, features array<double>").toPandas()
    if not len(sample):
        return None
    rows = np.column_stack([np.stack(sample["features"]), sample["label"]])
    rows = rows[np.lexsort(rows.T)]  # the same order in every run
    return BoostedTrees.fit(rows[:, :-1], rows[:, -1])


def score_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELS) -> DataFrame:
    """Add ``quality_score``, the probability that a document is good, from its whole text.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). All columns of ``docs`` stay; one
    named ``quality_score`` is replaced. Null and blank texts are scored as texts
    without words. Without labelled documents every score is 0.5. Equal texts get
    equal scores.
    """
    model = fit_quality(docs, labels, max_rows)
    kept = docs.drop("quality_score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, texts in slices(batches):
            scores = model.scores(features(texts)) if model else np.full(len(texts), 0.5)
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(scores)], [*piece.schema.names, "quality_score"])

    small_batches(docs.sparkSession)
    return kept.mapInArrow(score, T.StructType([*kept.schema.fields, T.StructField("quality_score", T.DoubleType())]))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose quality score is at least 0.3, with the columns of ``docs``."""
    return score_quality(docs, labels).where(F.col("quality_score") >= KEEP_SCORE).select(docs.columns)
