"""Documents that share most of their four-word shingles, found with few MinHash values.

Two small collections of hashes are made for each set of shingles. Each value of the
first with each of the second forms the key of a table, so 96 MinHash values serve
256 tables. Documents that meet in a table are candidates, and a link counts only
when the whole sets confirm it.

Every member of a table bucket is compared with the bucket's first one. By the
triangle inequality, that distance rules out many of the other pairs in the bucket.
Texts that stay open are compared once per family of connected buckets, unless
links connect them already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedcraft.llm.components import connected_components
from feedcraft.llm.spread import spread_join
from feedcraft.llm.texts import materialize, slices, small_batches, windows, word_hashes

SHINGLE_WORDS = 4
PERCENT = 80
# Texts at the threshold meet in no table with a probability of 2 * (1 - 0.8**3)**16, 2 in 100,000.
COLLECTION, VALUES = 16, 3
# Shingles that a task compares with as many others.
BLOCK = 1 << 20
# Distinct texts for each file of the intermediate tables.
TEXTS_PER_FILE = 5000

_FACTORS = np.random.default_rng(12).integers(0, 1 << 63, 2 * COLLECTION * VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes) -> np.ndarray:
    """The distinct four-word shingles of a text in lower case, as sorted hashes; a shorter text is one shingle."""
    words = word_hashes(text.lower().split())
    return np.unique(windows(words, min(SHINGLE_WORDS, len(words)))) if len(words) else words


def collections(sets: list[np.ndarray]) -> np.ndarray:
    """One row per non-empty set: the hashes of both collections, the first one's in front."""
    out = np.zeros((len(sets), 2 * COLLECTION), np.uint64)
    at = 0
    while at < len(sets):
        to, size = at, 0
        while to < len(sets) and (to == at or size + len(sets[to]) <= 1 << 15):
            size += len(sets[to])
            to += 1
        flat = np.concatenate(sets[at:to])
        starts = np.cumsum([0] + [len(s) for s in sets[at : to - 1]])
        for k, factor in enumerate(_FACTORS):
            part = out[at:to, k // VALUES]
            part ^= np.minimum.reduceat(flat * factor, starts)
            part *= np.uint64(0x9E3779B97F4A7C15)
            part ^= part >> np.uint64(31)
        at = to
    return out + np.arange(2 * COLLECTION, dtype=np.uint64)


def node_of(shingles: np.ndarray) -> int:
    """A number for a set of shingles."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).view(np.int64))


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece, texts in slices(batches):
        sets = [shingle_set(t) for t in texts]
        full = [i for i, s in enumerate(sets) if len(s)]
        nodes, hashes = np.zeros(len(sets), np.int64), [None] * len(sets)
        if full:
            for i, row in zip(full, collections([sets[i] for i in full]).view(np.int64), strict=True):
                nodes[i], hashes[i] = node_of(sets[i]), row
        blank = np.fromiter((len(s) == 0 for s in sets), bool, len(sets))
        sizes = pa.array(np.fromiter(map(len, sets), np.int64, len(sets)))
        yield pa.RecordBatch.from_arrays([piece["doc_id"], sizes, pa.array(nodes, mask=blank), pa.array(hashes, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "node", "hashes"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece, texts in slices(batches):
        sets = [shingle_set(t) for t in texts]
        own = [i for i, s in enumerate(sets) if node_of(s) == piece["node"][i].as_py()]  # an id may have another text too
        yield pa.RecordBatch.from_arrays([piece["node"].take(pa.array(own, pa.int64())), pa.array([sets[i].view(np.int64) for i in own], pa.list_(pa.int64()))], ["node", "shingles"])


def _meeting(rows: DataFrame, key: str, files: int) -> DataFrame:
    """Rows whose key different nodes share, with the smallest of those nodes as ``first``."""
    buckets = rows.groupBy(key).agg(F.min("node").alias("first"), F.max("node").alias("last"), F.count("*").alias("n"))
    buckets = materialize(buckets.where("first < last"), "buckets", files)
    return spread_join(rows, buckets.select(key, "first"), key, buckets)


def _candidates(texts: DataFrame, files: int) -> DataFrame:
    """The table buckets in which texts meet: ``key``, ``node`` and the bucket's ``first`` node.

    Two texts meet in a table only if they share both hashes of its key, so hashes
    that one text has alone form no keys.
    """
    shared = _meeting(texts.select("node", F.posexplode("hashes").alias("place", "hash")), "hash", files)
    sides = [F.collect_set(F.when(side, F.col("hash"))) for side in (F.col("place") < COLLECTION, F.col("place") >= COLLECTION)]
    pairs = shared.groupBy("node").agg(sides[0].alias("a"), sides[1].alias("b"))  # 16 hashes each at most
    keys = pairs.select("node", "b", F.explode("a").alias("a")).select("node", "a", F.explode("b").alias("b"))
    return materialize(_meeting(materialize(keys.select("node", F.xxhash64("a", "b").alias("key")), "keys", files), "key", files), "candidates", files)


def _compared_with_first(candidates: DataFrame, sets: DataFrame, files: int) -> DataFrame:
    """Each pair of a node and the first of a bucket it is in, with their Jaccard ``distance`` and whether they are ``linked``."""
    pairs = materialize(candidates.where("node != first").select("first", "node").distinct(), "pairs", files)
    counts = materialize(pairs.groupBy("first").agg(F.count("*").alias("n")), "pair-counts", files)
    rows = spread_join(pairs, sets.select(F.col("node").alias("first"), F.col("shingles").alias("others")), "first", counts).join(sets, "node")
    shared, total = F.size(F.array_intersect("shingles", "others")), F.size("shingles") + F.size("others")
    rows = rows.select("first", "node", shared.alias("shared"), total.alias("total"))
    union = F.col("total") - F.col("shared")
    return materialize(rows.select("first", "node", (1 - F.col("shared") / union).alias("distance"), (100 * F.col("shared") >= PERCENT * union).alias("linked")), "compared", files)


def _open_rows(candidates: DataFrame, compared: DataFrame, components: DataFrame) -> DataFrame:
    """What is left to compare: ``key``, ``node`` and ``component``.

    Nodes of one component need no comparison. Nodes whose distances to the first node differ by
    more than a link's greatest distance cannot be linked.
    """
    reach = 1 - PERCENT / 100 + 1e-9
    of_first = components.select(F.col("node").alias("first"), F.col("component").alias("home"))
    pairs = compared.join(components, "node", "left").join(of_first, "first", "left")
    pairs = pairs.withColumn("component", F.coalesce("component", "node")).withColumn("outside", F.col("component") != F.coalesce("home", "first"))
    rows = candidates.join(pairs.select("first", "node", "distance", "component", "outside"), ["first", "node"])
    out, inside = F.when(F.col("outside"), F.col("distance")), F.when(~F.col("outside"), F.col("distance"))
    strange = F.when(F.col("outside"), F.col("component"))
    bucket = Window.partitionBy("key")
    rows = rows.withColumns({
        "nearest": F.min(out).over(bucket), "farthest": F.max(out).over(bucket), "edge": F.max(inside).over(bucket),
        "mixed": F.coalesce(F.min(strange).over(bucket) < F.max(strange).over(bucket), F.lit(False)),
    })
    rows = rows.where(F.col("mixed") | (F.col("edge") >= F.col("nearest") - reach))
    wanted = F.when(F.col("outside"), F.col("mixed") | (F.col("distance") <= F.col("edge") + reach)).otherwise(F.col("distance").between(F.col("nearest") - reach, F.col("farthest") + reach))
    return rows.where(wanted).select("key", "node", "component")


def _families(rows: DataFrame, sets: DataFrame, files: int) -> DataFrame:
    """Each open node once, in the ``family`` that shared keys connect it to.

    ``outside`` is true if it is not in the family's largest component. A family's nodes are
    dealt over ``blocks``, and those outside over ``own_blocks``, of about ``BLOCK`` shingles each.
    """
    least = F.min("node").over(Window.partitionBy("key"))
    families = connected_components(rows.select(least.alias("a"), F.col("node").alias("b")).where("a != b"), files)
    sizes = sets.groupBy("node").agg(F.max(F.size("shingles")).cast("long").alias("size"))
    nodes = rows.select("node", "component").distinct().join(families.withColumnRenamed("component", "family"), "node").join(sizes, "node")
    nodes = materialize(nodes, "families", files)
    parts = nodes.groupBy("family", "component").agg(F.sum("size").alias("size"))
    whole = parts.groupBy("family").agg(F.max_by("component", "size").alias("home"), F.sum("size").alias("all"), F.max("size").alias("largest"))
    blocks = [F.ceil((size + 1) / BLOCK).alias(name) for size, name in ((F.col("all"), "blocks"), (F.col("all") - F.col("largest"), "own_blocks"))]
    return nodes.join(whole.select("family", "home", *blocks), "family").withColumn("outside", F.col("component") != F.col("home")).drop("home", "size")


def links_between(left: list[np.ndarray], right: list[np.ndarray], left_part: np.ndarray, right_part: np.ndarray) -> list[tuple[int, int]]:
    """Links between two lists of sets that connect parts not connected yet."""
    values, codes = np.unique(np.concatenate(right), return_inverse=True)
    sizes = np.array([len(s) for s in right])
    starts = np.cumsum(sizes) - sizes
    names, parts = np.unique(np.concatenate([left_part, right_part]), return_inverse=True)
    root, found = np.arange(len(names)), []
    marked = np.zeros(len(values), np.uint8)
    for i, own in enumerate(left):
        apart = root[parts[len(left) :]] != root[parts[i]]
        if not apart.any():
            continue
        at = np.minimum(np.searchsorted(values, own), len(values) - 1)
        at = at[values[at] == own]
        marked[at] = 1
        shared = np.add.reduceat(marked[codes], starts, dtype=np.int64)
        marked[at] = 0
        for j in np.flatnonzero(apart & (100 * shared >= PERCENT * (len(own) + sizes - shared))):
            mine, other = root[parts[i]], root[parts[len(left) + j]]
            if mine != other:
                root[root == other] = mine
                found.append((i, int(j)))
    return found


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    left, right = rows[rows["asks"]], rows[~rows["asks"]]
    found = []
    if len(left) and len(right):
        sets = [[s.view(np.uint64) for s in side["shingles"]] for side in (left, right)]
        found = links_between(*sets, left["component"].to_numpy(), right["component"].to_numpy())
    i, j = np.array(found, np.int64).reshape(-1, 2).T
    return pd.DataFrame({"a": left["node"].to_numpy()[i], "b": right["node"].to_numpy()[j]})


def _open_links(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between a family's nodes outside its largest component and all its nodes, block by block."""
    zero, hashed = F.lit(0).cast("long"), F.xxhash64("node", F.lit(1))
    asking = nodes.where("outside").withColumns({"asks": F.lit(True), "x": F.pmod(hashed, "own_blocks"), "y": F.explode(F.sequence(zero, F.col("blocks") - 1))})
    asked = nodes.withColumns({"asks": F.lit(False), "y": F.pmod(hashed, "blocks"), "x": F.explode(F.sequence(zero, F.col("own_blocks") - 1))})
    names = ["family", "x", "y", "asks", "node", "component"]
    both = asking.select(names).unionByName(asked.select(names)).join(sets, "node")
    return both.groupBy("family", "x", "y").applyInPandas(_compare, "a long, b long")


def link_similar(docs: DataFrame) -> DataFrame:
    """Connect documents whose sets of four-word shingles have a Jaccard similarity of 0.8 or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Upper-case ASCII letters count as
    lower case. Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``, the smallest
    ``doc_id`` that links lead to, and ``kept``, true for that document.

    A text of one to three words is one shingle. A null or blank text has none and is linked to
    nothing; nor is a row without a ``doc_id``, whose ``component_id`` is null and which is kept.
    Texts with equal sets are compared once. No task holds more than two blocks of a family.
    """
    small_batches(docs.sparkSession)
    signed = docs.select("doc_id", "text").mapInArrow(_signed, "doc_id long, n_shingles long, node long, hashes array<long>")
    signed = materialize(signed, "signed")
    rows = signed.where("node is not null and doc_id is not null")
    nodes = materialize(rows.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n")), "nodes")
    files = nodes.count() // TEXTS_PER_FILE + 1
    texts = materialize(rows.join(nodes, ["node", "doc_id"], "left_semi").select("doc_id", "node", "hashes"), "distinct", files)

    candidates = _candidates(texts, files)
    ids = texts.join(candidates, "node", "left_semi").select("doc_id", "node")
    sets = materialize(docs.select("doc_id", "text").join(ids, "doc_id").select("node", "text").mapInArrow(_sets, "node long, shingles array<long>"), "sets", files)
    compared = _compared_with_first(candidates, sets, files)
    links = compared.where("linked").select(F.col("first").alias("a"), F.col("node").alias("b"))
    components = connected_components(links, files)
    left = materialize(_open_rows(candidates, compared, components), "open", files)
    more = materialize(_open_links(_families(left, sets, files), sets), "links", files)
    if not more.isEmpty():
        components = connected_components(links.unionByName(more), files)

    known = nodes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = known.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    known = known.join(smallest, "component").select("node", "component_id")
    linked = spread_join(rows.select("doc_id", "n_shingles", "node"), known, "node", nodes)
    alone = signed.where("node is null or doc_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    every = linked.select("doc_id", "n_shingles", "component_id").unionByName(alone)
    return every.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
