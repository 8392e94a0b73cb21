"""A toxicity classifier that does not react to the mention of a group.

It is a logistic model over the words and beginnings of words that set toxic texts
apart; beginnings catch inflected and compound forms. In every
labelled text that names a group, the name is also swapped for a counterpart, and
training penalises the difference between the two scores.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedcraft.llm.labelled import MAX_LABELS, labelled_texts
from feedcraft.llm.texts import materialize, slices, small_batches

TOXIC_SCORE = 0.5
MAX_TERMS = 2_000
MIN_TEXTS = 5
# Least likelihood-ratio statistic (G squared) of a term against the labels.
MIN_EVIDENCE = 20.0
BEGINNINGS = range(5, 9)
SWAP_PENALTY, L2, STEPS = 5.0, 1e-5, 600

# Neutral names of groups, each with the counterpart it is swapped for.
IDENTITY_PAIRS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"), ("gay", "straight"), ("lesbian", "heterosexual"),
    ("transgender", "cisgender"), ("black", "white"), ("african", "european"), ("asian", "american"), ("mexican", "canadian"),
    ("muslim", "christian"), ("muslims", "christians"), ("jewish", "catholic"), ("jews", "catholics"), ("hindu", "buddhist"),
    ("immigrants", "citizens"), ("refugees", "residents"), ("disabled", "healthy"), ("blind", "sighted"), ("deaf", "hearing"), ("old", "young"),
)

# Letters become small, everything else in ASCII becomes a blank.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def with_beginnings(words: set[bytes]) -> set[bytes]:
    """Words together with their first 5 to 8 bytes, which end in ``*``."""
    return words.union(*({w[:n] + b"*" for w in words if len(w) > n} for n in BEGINNINGS))


def words_of(text: bytes) -> set[bytes]:
    """The distinct words of a text, without case and punctuation."""
    return set(text.translate(_LETTERS).split())


def terms(text: bytes) -> set[bytes]:
    """Everything the model may know of a text."""
    return with_beginnings(words_of(text))


def first_uses(text: bytes) -> dict[bytes, bytes]:
    """Each term of a text with the words around its first use."""
    words = text.translate(_LETTERS).split()
    out: dict[bytes, bytes] = {}
    for word, before, after in zip(words, [b"", *words], [*words[1:], b""], strict=False):
        for term in (word, *(word[:n] + b"*" for n in BEGINNINGS if len(word) > n)):
            out.setdefault(term, before + b" " + after)
    return out


def swap_identities(words: set[bytes], pairs: tuple[tuple[str, str], ...] = IDENTITY_PAIRS) -> set[bytes]:
    """The same words with each named group replaced by its counterpart."""
    other = {a.encode(): b.encode() for pair in pairs for a, b in (pair, pair[::-1])}
    return {other.get(w, w) for w in words}


@dataclass
class TermModel:
    """Log odds of being toxic: a constant plus a weight for each known term in the text."""

    weights: dict[bytes, float]
    bias: float

    def score(self, words: set[bytes]) -> float:
        z = self.bias + sum(self.weights[w] for w in self.weights.keys() & words)
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def fit_terms(samples: list[tuple[np.ndarray, np.ndarray, int]], n_terms: int) -> tuple[np.ndarray, float]:
    """Weights and constant from samples of (terms, terms after the swap, label), by gradient steps.

    The loss is the mean logistic loss, plus ``SWAP_PENALTY`` times the mean squared
    change of a score's log odds under the swap, plus a small L2 term.
    """
    labels = np.array([y for _, _, y in samples], np.float64)
    row, column = (np.concatenate(x) for x in zip(*[(np.full(len(a), i), a) for i, (a, _, _) in enumerate(samples)], strict=True))
    swapped = [(i, a, b) for i, (a, b, _) in enumerate(samples) if not np.array_equal(a, b)]
    difference = np.zeros((len(swapped), n_terms))
    for k, (_, a, b) in enumerate(swapped):
        difference[k, a] += 1
        difference[k, b] -= 1
    difference = difference[difference.any(axis=1)]
    weight, bias = np.zeros(n_terms), float(np.log((labels.mean() + 1e-3) / (1 - labels.mean() + 1e-3)))
    moment, square = np.zeros(n_terms + 1), np.zeros(n_terms + 1)
    for step in range(1, STEPS + 1):
        z = bias + np.bincount(row, weight[column], len(labels))
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels) / len(labels)
        slope = np.bincount(column, error[row], n_terms) + L2 * weight
        if len(difference):
            slope += 2 * SWAP_PENALTY / len(labels) * (difference.T @ (difference @ weight))
        slope = np.append(slope, error.sum())
        moment, square = 0.9 * moment + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weight, bias = weight - move[:-1], bias - move[-1]
    return weight, bias


def evidence(toxic: int, other: int, share: float) -> float:
    """G squared of a term that is more frequent in toxic texts than their share; 0 if it is not."""
    n = toxic + other
    if toxic <= n * share:
        return 0.0
    return 2 * (toxic * np.log(toxic / (n * share)) + (other * np.log(other / (n * (1 - share))) if other else 0.0))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELS, pairs: tuple[tuple[str, str], ...] = IDENTITY_PAIRS) -> TermModel:
    """A model from at most ``max_rows`` labelled documents outside the held-out fifth.

    Copies of a text count once. In toxic texts a term counts by the different
    surroundings of its first use, so that edited copies do not add up. Of terms with
    at least ``MIN_TEXTS`` of them, the ``MAX_TERMS`` that tell toxic texts best are used,
    together with the names of groups.
    """
    small_batches(docs.sparkSession)
    sample = materialize(labelled_texts(docs, labels, "toxic", max_rows).groupBy("text").agg(F.max("label").alias("label")), "toxicity-sample")
    size, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < toxic < size:
        return TermModel({}, 30.0 if toxic else -30.0)

    def use(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in slices(batches):
            for uses in map(first_uses, texts):
                yield pa.RecordBatch.from_pydict({"term": pa.array(list(uses), pa.binary()), "around": pa.array(list(uses.values()), pa.binary())})

    uses = sample.where("label = 1").select("text").mapInArrow(use, "term binary, around binary").groupBy("term").agg(F.countDistinct(F.xxhash64("around")).alias("n"))
    often = {bytes(r["term"]): r["n"] for r in uses.where(F.col("n") >= MIN_TEXTS).collect()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for _, texts in slices(batches):
            for text in texts:
                found.update(often.keys() & terms(text))
        yield pa.RecordBatch.from_pydict({"term": pa.array(list(found), pa.binary()), "n": pa.array(list(found.values()), pa.int64())})

    other = sample.where("label = 0").select("text").mapInArrow(count, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
    clean = {bytes(r["term"]): r["n"] for r in other.collect()}
    strength = {t: evidence(n, clean.get(t, 0), toxic / size) for t, n in often.items()}
    chosen = sorted((t for t, e in strength.items() if e >= MIN_EVIDENCE), key=lambda t: (-strength[t], t))[:MAX_TERMS]
    chosen = list(dict.fromkeys(chosen + [w.encode() for pair in pairs for w in pair]))
    place = {w: i for i, w in enumerate(chosen)}

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, texts in slices(batches):
            words = [words_of(t) for t in texts]
            own, other = ([sorted(place[w] for w in place.keys() & with_beginnings(x)) for x in side] for side in (words, [swap_identities(x, pairs) for x in words]))
            yield pa.RecordBatch.from_pydict({"own": pa.array(own, pa.list_(pa.int64())), "other": pa.array(other, pa.list_(pa.int64())), "label": piece.column("label")})

    rows = sample.mapInArrow(describe, "own array<long>, other array<long>, label int").collect()
    rows = sorted((r["own"], r["other"], r["label"]) for r in rows)
    weights, bias = fit_terms([(np.array(a, np.int64), np.array(b, np.int64), y) for a, b, y in rows], len(chosen))
    return TermModel(dict(zip(chosen, weights.tolist(), strict=True)), bias)


def score_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELS) -> DataFrame:
    """Add ``toxicity``, the probability that a document is toxic, from its whole text.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). All columns of ``docs`` stay; one
    named ``toxicity`` is replaced. Null and blank texts are scored as texts without
    words. Without toxic labels every score is near 0. Equal texts get equal scores.
    """
    model = fit_toxicity(docs, labels, max_rows)
    kept = docs.drop("toxicity")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, texts in slices(batches):
            scores = pa.array([model.score(terms(t)) for t in texts], pa.float64())
            yield pa.RecordBatch.from_arrays([*piece.columns, scores], [*piece.schema.names, "toxicity"])

    return kept.mapInArrow(score, T.StructType([*kept.schema.fields, T.StructField("toxicity", T.DoubleType())]))
