"""Exact top-k search by inner product, block by block.

Vectors lie in blocks of consecutive ids. For each query, the greatest possible
score of a block follows from the block's extreme value in each component. Blocks
are scored from the highest bound down, until the bound falls below the query's
k-th best score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

SCALE = 1024
TOP = 10
BLOCK = 256
# A task searches this many vectors for this many queries.
RANGE, QUERIES = 16_384, 4_096


def quantized(vectors: DataFrame) -> DataFrame:
    """Vectors as whole numbers; those that are null or hold null or non-finite components are left out."""
    good = "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    return vectors.where("vec_id is not null").where(good).select("vec_id", F.expr(f"transform(embedding, x -> floor({SCALE} * double(x)))").alias("vector"))


def block_top(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int = TOP, block: int = BLOCK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best vectors of each query, ties to the smaller id; a query never finds itself.

    Returns the queries' positions, vector ids and scores. ``ids`` ascend.
    """
    starts = np.arange(0, len(ids), block)
    top, bottom = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ top.T + np.minimum(queries, 0) @ bottom.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    best = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    for turn in range(len(starts)):
        at = order[:, turn]
        open_ = np.flatnonzero(bounds[np.arange(len(queries)), at] >= best[:, -1])
        if not len(open_):
            break
        for b in np.unique(at[open_]):
            q = open_[at[open_] == b]
            part = slice(starts[b], starts[b] + block)
            scores = queries[q] @ vectors[part].T
            scores[query_ids[q][:, None] == ids[part][None, :]] = -np.inf
            scores = np.concatenate([best[q], scores], axis=1)
            names = np.concatenate([found[q], np.broadcast_to(ids[part], (len(q), len(ids[part])))], axis=1)
            first = np.lexsort((names, -scores), axis=1)[:, :k]
            best[q], found[q] = np.take_along_axis(scores, first, 1), np.take_along_axis(names, first, 1)
    row, column = np.nonzero(np.isfinite(best))
    return row, found[row, column], best[row, column].astype(np.int64)


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """For each query the ``k`` vectors with the highest integer inner product, all if there are fewer.

    Both tables have ``vec_id`` and ``embedding``; a query is not compared with the
    vector of its own id. Components are scaled by 1,024 and rounded down.
    Vectors of different lengths are compared over the shorter one's components.
    Of rows that repeat a ``vec_id``, each counts as a vector, and as a query with a ranking of its own. Scores are exact up
    to 2**53. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Vectors and queries meet in tasks of bounded size: a range of vectors with a
    group of queries.
    """
    rows, asked = quantized(vectors), quantized(queries)
    asked = asked.withColumn("copy", F.row_number().over(W.partitionBy("vec_id").orderBy("vector")))
    n_ranges = max(1, -(-rows.count() // RANGE))
    n_groups = max(1, -(-asked.count() // QUERIES))
    part, group = F.pmod(F.floor(F.col("vec_id") / BLOCK), F.lit(n_ranges)), F.pmod(F.xxhash64("vec_id"), F.lit(n_groups))
    left = rows.withColumn("range", part).withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_groups - 1).cast("long"))))
    right = asked.withColumn("group", group).withColumn("range", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_ranges - 1).cast("long"))))

    def search(own: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(wanted):
            return pd.DataFrame({"query_id": [], "copy": [], "vec_id": [], "score": []}).astype("int64")
        own = own.sort_values("vec_id")
        width = max(own["vector"].map(len).max(), wanted["vector"].map(len).max())
        row, ids, scores = block_top(wanted["vec_id"].to_numpy(), _matrix(wanted["vector"], width), own["vec_id"].to_numpy(), _matrix(own["vector"], width), k)
        query = wanted[["vec_id", "copy"]].to_numpy()[row]
        return pd.DataFrame({"query_id": query[:, 0], "copy": query[:, 1], "vec_id": ids, "score": scores})

    best = left.groupBy("range", "group").cogroup(right.groupBy("range", "group")).applyInPandas(search, "query_id long, copy long, vec_id long, score long")
    rank = F.row_number().over(W.partitionBy("query_id", "copy").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors, strict=True):
        row[: len(v)] = v
    return out
