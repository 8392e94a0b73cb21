"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedcraft.llm.texts import materialize

# Links that a task joins up by itself before they are shuffled.
BLOCK = 1 << 20


def connected_components(edges: DataFrame, most_files: int | None = None) -> DataFrame:
    """Label each node of the edges (``a``, ``b``, longs) with the smallest node it is linked to.

    Returns ``node`` and ``component``, one row per node with at least one
    neighbour. Tasks first join up the links of their own block, so few steps are
    left for what connects the blocks. Each step hangs every neighbour of a node under the smallest one
    around it, first upwards and then downwards; the number of steps grows with
    the logarithm of the longest path. Minima are aggregated before the shuffle,
    so a node with very many neighbours is no bottleneck. ``most_files`` is that of
    ``materialize``.
    """
    links = materialize(edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")), "edges", most_files)
    blocks = links.count() // BLOCK + 1
    links = materialize(links.coalesce(blocks).mapInArrow(_join_up, "u long, v long"), "links")
    while not _settled(links):
        links = materialize(_fold(_hang_below(_hang_above(links))), "links", most_files)
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def smallest_linked(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of some links and, for each, the smallest node that these links lead to."""
    nodes, ends = np.unique(np.concatenate([u, v]), return_inverse=True)
    a, b = ends[: len(u)], ends[len(u) :]
    root = np.arange(len(nodes))
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return nodes, nodes[root]
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root != root[root]).any():
            root = root[root]


def _join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of each block by one from every node to the smallest it is linked to."""
    held, size = [], 0

    def joined() -> pa.RecordBatch:
        nodes, least = smallest_linked(*(np.concatenate([b.column(k).to_numpy() for b in held]) for k in (0, 1)))
        own = nodes != least
        return pa.RecordBatch.from_arrays([pa.array(nodes[own]), pa.array(least[own])], ["u", "v"])

    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= 2 * BLOCK:
            yield joined()
            held, size = [], 0
    if held:
        yield joined()


def _settled(links: DataFrame) -> bool:
    """Whether every node has one link at most, to a node that has none."""
    ends = links.select(F.col("u").alias("node"), "v").unionByName(links.select(F.col("v").alias("node"), F.col("v")))
    return ends.groupBy("node").agg(F.min("v").alias("least"), F.max("v").alias("most")).where("least < most").isEmpty()


def _fold(links: DataFrame) -> DataFrame:
    return links.where("u != v").distinct()


def _hang_above(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node in its neighbourhood."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _hang_below(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v")))
