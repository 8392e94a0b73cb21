"""Near-duplicate documents: a Jaccard join on five-word shingles.

Documents whose MinHash values agree in a whole band are candidates. Inside a
group of candidates the remaining MinHash values are compared a few at a time;
a pair is dropped as soon as the posterior probability that its similarity
reaches the threshold falls below a tolerance. The pairs left are compared
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedcraft.llm.components import connected_components
from feedcraft.llm.texts import materialize, slices, small_batches, windows, word_hashes

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# A pair at the threshold shares no band with probability (1 - 0.8**6)**32, 6 in 100,000.
BANDS, BAND_ROWS = 32, 6
HASHES = BANDS * BAND_ROWS
STEP = 32
TOLERANCE = 1e-6
BLOCK = 512

_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(0, 1 << 63, HASHES, dtype=np.uint64)


def shingles(text: bytes) -> np.ndarray:
    """The distinct five-word shingles of a text, as sorted hashes."""
    return np.unique(windows(word_hashes(text.split()), SHINGLE_WORDS))


def minhashes(sets: list[np.ndarray]) -> np.ndarray:
    """One row of MinHash values per non-empty shingle set."""
    out = np.empty((len(sets), HASHES), np.uint32)
    at = 0
    while at < len(sets):
        to, size = at, 0
        while to < len(sets) and (to == at or size + len(sets[to]) <= 1 << 15):
            size += len(sets[to])
            to += 1
        flat = np.concatenate(sets[at:to])
        starts = np.cumsum([0] + [len(s) for s in sets[at : to - 1]])
        for k in range(HASHES):
            values = ((flat * _FACTORS[k] + _SHIFTS[k]) >> np.uint64(32)).astype(np.uint32)
            out[at:to, k] = np.minimum.reduceat(values, starts)
        at = to
    return out


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece, texts in slices(batches):
        sets = [shingles(t) for t in texts]
        kept = [i for i, s in enumerate(sets) if len(s)]
        if not kept:
            continue
        rows = minhashes([sets[i] for i in kept]).astype(np.uint64).reshape(len(kept), BANDS, BAND_ROWS)
        keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(kept), BANDS)).copy()
        for k in range(BAND_ROWS):
            keys = (keys ^ rows[:, :, k]) * np.uint64(0xD6E8FEB86659FD93)
            keys ^= keys >> np.uint64(32)
        nodes = np.repeat(piece.column("node").take(pa.array(kept)).to_numpy(), BANDS)
        yield pa.RecordBatch.from_arrays([pa.array(keys.reshape(-1).view(np.int64)), pa.array(nodes)], ["bucket", "node"])


@lru_cache
def fewest_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> tuple[int, ...]:
    """After each step, the fewest equal MinHash values with which a pair stays.

    With a uniform prior, m matches among n values leave a probability of
    P(Binomial(n + 1, threshold) <= m) that the similarity is above the threshold.
    """
    out = []
    for n in range(STEP, HASHES + 1, STEP):
        below, m = 0.0, -1
        while below < tolerance:
            m += 1
            below += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return tuple(out)


def similar_pairs(left: list[np.ndarray], right: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs with a similarity of at least the threshold.

    Pairs are taken from one list, each once, or between two lists.
    """
    a = minhashes(left)
    b = a if right is None else minhashes(right)
    i, j = np.triu_indices(len(a), 1) if right is None else (x.reshape(-1) for x in np.indices((len(a), len(b))))
    matches = np.zeros(len(i), np.int32)
    for step, least in enumerate(fewest_matches()):
        for k in range(step * STEP, (step + 1) * STEP):
            matches += a[i, k] == b[j, k]
        alive = matches >= least
        i, j, matches = i[alive], j[alive], matches[alive]
    if not len(i):
        return i, j
    sets = left if right is None else left + right
    other = j if right is None else j + len(left)
    shared = _shared_counts(sets, i, other)
    sizes = np.array([len(s) for s in sets])
    close = shared >= THRESHOLD * (sizes[i] + sizes[other] - shared) - 1e-9
    return i[close], j[close]


def _shared_counts(sets: list[np.ndarray], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Exact sizes of the intersections of pairs of sets."""
    if len(i) <= 64:
        return np.array([len(np.intersect1d(sets[x], sets[y], assume_unique=True)) for x, y in zip(i, j, strict=True)])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    total = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        lo, hi = np.searchsorted(column, [at, at + width])
        part = np.zeros((len(sets), width), np.float32)
        part[owner[lo:hi], column[lo:hi] - at] = 1
        total += part @ part.T
    return total[i, j].astype(np.int64)


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Links inside one block of a candidate group, or between two blocks of it."""
    rows = rows.drop_duplicates("node")  # a table may repeat a row
    first = rows["block"] == rows["i"]
    sides = [rows[first], rows[~first]] if rows["i"].iat[0] != rows["j"].iat[0] else [rows]
    sets = [[np.frombuffer(s, np.uint64) for s in side["shingles"]] for side in sides]
    empty = pd.DataFrame({"node": pd.Series(dtype="int64"), "links": pd.Series(dtype="int64"), "root": pd.Series(dtype="int64")})
    if not all(sets):
        return empty
    i, j = similar_pairs(*sets)
    if not len(i):
        return empty
    j = j + (len(sides[0]) if len(sides) > 1 else 0)
    node = np.concatenate([s["node"].to_numpy() for s in sides])
    copies = np.concatenate([s["copies"].to_numpy() for s in sides])
    links = np.zeros(len(node), np.int64)
    np.add.at(links, i, copies[j])
    np.add.at(links, j, copies[i])
    root = node.copy()
    while True:  # the smallest node spreads along the links
        low = np.minimum(root[i], root[j])
        before = root.copy()
        np.minimum.at(root, i, low)
        np.minimum.at(root, j, low)
        if (root == before).all():
            break
    linked = links > 0
    return pd.DataFrame({"node": node[linked], "links": links[linked], "root": root[linked]})


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece, texts in slices(batches):
        sets = pa.array([shingles(t).tobytes() for t in texts], pa.binary())
        yield pa.RecordBatch.from_arrays([piece.column(c) for c in ("node", "component", "copies", "blocks")] + [sets], ["node", "component", "copies", "blocks", "shingles"])


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The class and number of links of each document.

    Two documents are linked when their texts are equal or their sets of
    five-word shingles have a Jaccard similarity of at least 0.8. A class is
    what links connect; its id is its smallest ``doc_id``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``class_id`` and ``n_links``, one row per input row. A text of
    one to four words has no shingles and is linked to equal texts only. A null
    or blank text is linked to nothing and is a class of its own, and so is a
    row without a ``doc_id``, whose ``class_id`` is null.

    Equal texts are compared once and counted as often as they occur. A large
    group is compared block by block: each task holds two blocks at most and
    returns a row per document, never the pairs.
    """
    return _classed(docs).drop("node")


def _classed(docs: DataFrame) -> DataFrame:
    """Class and links of each row, with the hash of its text as ``node``; null where nothing can be linked."""
    small_batches(docs.sparkSession)
    whole = F.col("text").rlike(r"[^\x20\x09-\x0D]") & F.col("doc_id").isNotNull()
    rows = docs.select("doc_id", "text", F.when(whole, F.xxhash64("text")).alias("node"))
    texts = rows.where("node is not null")

    nodes = materialize(texts.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")), "texts")
    buckets = materialize(texts.select("node", "text").mapInArrow(_bands, "bucket long, node long"), "buckets")
    shared = buckets.groupBy("bucket").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    groups = materialize(connected_components(buckets.join(shared, "bucket").where("node != least").select(F.col("node").alias("a"), F.col("least").alias("b"))), "groups")

    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    wanted = groups.join(sizes, "component").join(nodes, "node").select("doc_id", "node", "component", "copies", "blocks")
    blocked = (
        texts.join(wanted.hint("shuffle_hash"), ["doc_id", "node"])
        .select("node", "component", "copies", "blocks", "text")
        .mapInArrow(_shingled, "node long, component long, copies long, blocks int, shingles binary")
        .withColumn("block", F.expr("pmod(xxhash64(node), blocks)").cast("int"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})
    )
    found = materialize(
        blocked.groupBy("component", "i", "j").applyInPandas(_compare, "node long, links long, root long"),
        "found",
    )
    classes = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    known = (
        nodes.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(classes, "node", "left")
        .select("node", "doc_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component"))
    )
    known = materialize(known, "classes")
    ids = known.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    known = known.join(ids, "component").select("node", "class_id", "n_links")
    alone = rows.where("node is null").select("node", "doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return texts.select("doc_id", "node").join(known, "node").select("node", "doc_id", "class_id", "n_links").unionByName(alone)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each class of near-duplicates: that with the smallest ``doc_id``.

    All columns stay. Blank texts and rows without a ``doc_id`` stay as well.
    Rows that repeat a ``doc_id`` and its text stay or go together; with another
    text, a row is judged by the class of its own text.
    """
    extra = _classed(docs).where("doc_id != class_id").select(F.col("doc_id").alias("_extra_id"), F.col("node").alias("_extra_text")).distinct()
    same = (F.col("doc_id") == F.col("_extra_id")) & (F.xxhash64("text") == F.col("_extra_text"))
    return docs.join(extra.hint("shuffle_hash"), same, "left_anti")
