import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedcraft.llm.centroids import Bisectors, cluster_vectors

VECTORS = "vec_id long, embedding array<float>"


def by_hand(rows):
    """All distances to all centroids, in plain whole numbers."""
    kept = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centres = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:8]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centres))

    for _ in range(10):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for k, group in groups.items():
            centres[k] = [sum(x) // len(group) for x in zip(*group, strict=True)]
    placed = [(i, *nearest(v)[::-1]) for i, v in kept]
    total = {k: sum(d for _, c, d in placed if c == k) for k in range(8)}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted((i, c, d, total[c], sum(total.values()), names[c]) for i, c, d in placed)


def vectors(n, seed=1):
    r = random.Random(seed)
    return [(i, [r.gauss(i % 5 / 4, 0.3) for _ in range(64)]) for i in range(n)]


def test_clusters_equal_all_distances_compared(spark):
    rows = vectors(400)
    same = [0.25] * 64
    rows += [(1000, same), (1001, same), (1001, same), (1002, [0.0] * 64), (1003, [-1.5] * 64)]
    rows += [(2000, None), (2001, []), (2002, [0.1] * 63), (2003, [None] + [0.1] * 63), (2004, [math.nan] * 64), (2005, [math.inf] + [0.0] * 63)]
    table = spark.createDataFrame(rows, VECTORS).withColumn("cluster", F.lit("own")).repartition(5)
    assert sorted(map(tuple, cluster_vectors(table).collect())) == by_hand(rows)


@pytest.mark.parametrize("n", [0, 1, 5])
def test_few_vectors(spark, n):
    rows = vectors(n)
    assert sorted(map(tuple, cluster_vectors(spark.createDataFrame(rows, VECTORS)).collect())) == by_hand(rows)


def test_equal_vectors_and_ties_go_to_the_first_centroid(spark):
    rows = [(i, [0.5] * 64) for i in range(20)]
    assert {r["cluster"] for r in cluster_vectors(spark.createDataFrame(rows, VECTORS)).collect()} == {0}
    planes = Bisectors(np.array([[0, 2], [4, 2], [0, -2]]))
    assert planes.nearest(np.array([[2, 2], [0, 0], [3, 0], [2, 0]])).tolist() == [0, 0, 1, 0]


def test_components_too_large_for_exact_distances_raise(spark):
    with pytest.raises(ValueError, match="exceeds"):
        cluster_vectors(spark.createDataFrame([(1, [1e30] * 64)], VECTORS))
