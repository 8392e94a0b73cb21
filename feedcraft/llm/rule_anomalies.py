"""Quality rules: fixed limits first, then an isolation forest over the rules' statistics.

Each statistic counts by what it exceeds the range of good documents. A random
tree splits documents at random values of random statistics; an unusual document
is alone after few splits, so a short mean path marks an anomaly. How short is too
short is calibrated on labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from feedcraft.llm.labelled import MAX_LABELS, labelled_texts
from feedcraft.llm.texts import slices, small_batches
from feedcraft.llm.text_statistics import NAMES, ratios, text_counts

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
TREES, SAMPLE = 200, 64
DEPTH = 6
# Shares of symbols, repeated words, capitals, exclamation marks and words said twice in a row.
RULES = [0, 2, 3, 5, 7]
# The part of good labelled documents within the usual range of a statistic.
USUAL = 0.995
# Only what is rare is isolated quickly, so the forest sees one bad document to this many good ones at most.
GOOD_PER_BAD = 16
# The share of good labelled documents that the forest may reject.
MAX_LOSS = 0.002


def _usual_path(n: np.ndarray) -> np.ndarray:
    """Mean path length that remains in a leaf with ``n`` rows."""
    m = np.maximum(n, 2)
    return np.where(n > 1, 2 * (np.log(m - 1 + 1e-12) + 0.5772156649) * (m > 2) - 2 * (m - 1) / m * (m > 2) + (m == 2), 0.0)


@dataclass
class IsolationForest:
    """Trees as heap-ordered arrays: children of node i are 2i + 1 and 2i + 2."""

    feature: np.ndarray
    split: np.ndarray
    path: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, trees: int = TREES, sample: int = SAMPLE, seed: int = 3) -> IsolationForest:
        rng = np.random.default_rng(seed)
        nodes = (2 << DEPTH) - 1
        feature, split, path = np.zeros((trees, nodes), np.int64), np.full((trees, nodes), np.inf), np.zeros((trees, nodes))
        for t in range(trees):
            held = {0: rows[rng.choice(len(rows), min(sample, len(rows)), replace=False)]}
            for i in range(nodes):
                part = held.pop(i, None)
                depth = (i + 1).bit_length() - 1
                if part is None:  # below a leaf: rows go left and keep the leaf's path
                    path[t, i] = path[t, (i - 1) // 2]
                    continue
                path[t, i] = depth + _usual_path(np.array(len(part)))
                spread = np.flatnonzero(part.max(axis=0) > part.min(axis=0)) if len(part) > 1 else []
                if depth < DEPTH and len(spread):
                    f = rng.choice(spread)
                    at = rng.uniform(part[:, f].min(), part[:, f].max())
                    feature[t, i], split[t, i] = f, at
                    held[2 * i + 1], held[2 * i + 2] = part[part[:, f] <= at], part[part[:, f] > at]
        return cls(feature, split, path)

    def paths(self, rows: np.ndarray) -> np.ndarray:
        """Mean path length of each row over all trees."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for feature, split, path in zip(self.feature, self.split, self.path, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[every, feature[node]] > split[node])
            total += path[node]
        return total / len(self.feature)


def base_failed(counts: np.ndarray) -> np.ndarray:
    """Too few words, or too many of them in repeated passages."""
    words, repeated = counts[:, NAMES.index("n_words")], counts[:, NAMES.index("n_repeat_words")]
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)


@dataclass
class RuleModel:
    """The usual range of each statistic, a forest over what exceeds it, and the shortest path to keep."""

    usual: np.ndarray
    forest: IsolationForest
    limit: float = 0.0

    @classmethod
    def fit(cls, counts: np.ndarray, good: np.ndarray) -> RuleModel:
        shares = ratios(counts)[:, RULES]
        usual = np.quantile(shares[good], USUAL, axis=0)
        excess = np.maximum(shares - usual, 0)
        bad = np.random.default_rng(5).permutation(np.flatnonzero(~good))[: max(1, good.sum() // GOOD_PER_BAD)]
        model = cls(usual, IsolationForest.fit(np.concatenate([excess[good], excess[bad]])))
        model.limit = calibrate(model.paths(counts), good)
        return model

    def paths(self, counts: np.ndarray) -> np.ndarray:
        return self.forest.paths(np.maximum(ratios(counts)[:, RULES] - self.usual, 0))


def calibrate(paths: np.ndarray, good: np.ndarray, max_loss: float = MAX_LOSS) -> float:
    """The shortest mean path to keep: as high as it can be while at most ``max_loss`` of the good are lost."""
    kept = np.sort(paths[good])
    return float(kept[int(len(kept) * max_loss)]) if len(kept) else 0.0


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for piece, texts in slices(batches):
        yield piece, np.array([text_counts(t) for t in texts], np.int64)


def fit_rules(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELS) -> RuleModel | None:
    """A model from at most ``max_rows`` labelled documents that pass the fixed limits; None without good ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, counts in _counts(batches):
            yield pa.RecordBatch.from_arrays([piece.column("label"), *map(pa.array, counts.T)], ["label", *NAMES])

    small_batches(docs.sparkSession)
    rows = labelled_texts(docs, labels, "quality", max_rows).mapInArrow(count, "label int, " + ", ".join(f"{n} long" for n in NAMES)).toPandas()
    rows = rows.sort_values(list(rows.columns))
    counts = rows[list(NAMES)].to_numpy()
    passed = ~base_failed(counts)
    good = rows["label"].to_numpy()[passed] == 1
    return RuleModel.fit(counts[passed], good) if good.any() else None


def apply_quality_rules(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELS) -> DataFrame:
    """Count what the rules look at in every whole text, and decide which documents stay.

    ``labels`` has ``doc_id`` and ``quality`` (1 is good). Returns ``doc_id``, the
    counts of ``text_statistics.NAMES``, ``base_failed``, ``path`` (mean path length;
    null without labels) and ``kept``. Null and blank texts have no words and are
    not kept. Without good labelled documents only the fixed limits decide.
    Repeated rows get equal results.
    """
    model = fit_rules(docs, labels, max_rows)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, counts in _counts(batches):
            failed = base_failed(counts)
            paths = model.paths(counts) if model else np.full(len(counts), np.nan)
            kept = ~failed & ((paths >= model.limit) if model else True)
            columns = [piece.column("doc_id"), *map(pa.array, counts.T), pa.array(failed), pa.array(paths, from_pandas=True), pa.array(kept)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *NAMES, "base_failed", "path", "kept"])

    fields = [T.StructField("doc_id", docs.schema["doc_id"].dataType), *[T.StructField(n, T.LongType()) for n in NAMES]]
    fields += [T.StructField("base_failed", T.BooleanType()), T.StructField("path", T.DoubleType()), T.StructField("kept", T.BooleanType())]
    return docs.select("doc_id", "text").mapInArrow(judge, T.StructType(fields))
