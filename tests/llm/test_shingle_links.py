import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedcraft.llm import shingle_links as sl
from feedcraft.llm.spread import spread_join


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def by_hand(rows):
    """All pairs compared."""
    sets = [(i, shingles(t)) for i, t in rows]
    part = {i: i for i, _ in rows}
    for (i, a), (j, b) in combinations(sets, 2):
        if a and 100 * len(a & b) >= 80 * len(a | b):
            low, high = sorted((part[i], part[j]))
            part = {k: low if p == high else p for k, p in part.items()}
    return sorted((i, len(s), part[i], part[i] == i) for i, s in sets)


def chained(text, copies, step):
    """Copies of a text in which each differs from the one before by a few words."""
    words = text.split()
    for k in range(copies):
        for s in range(step):
            words[(k * 41 + s * 17) % len(words)] = f"n{k}x{s}"
        yield " ".join(words)


@pytest.mark.parametrize("block", [1 << 20, 400])
def test_components_equal_all_pairs_compared(documents, prose, odd_rows, monkeypatch, block):
    monkeypatch.setattr(sl, "BLOCK", block)
    texts = [*chained(prose(3, 150), 25, 2), *chained(prose(4, 90), 12, 3), prose(5, 80), prose(5, 80).upper(), "one TWO three", "One two\tTHREE", "one two", "É a b c", "é a b c"]
    rows = [*dict(odd_rows).items(), *((100 + k, t) for k, t in enumerate(texts))]
    docs = documents(rows).withColumn("node", F.lit("own")).withColumn("component_id", F.lit("own"))
    got = sorted(map(tuple, sl.link_similar(docs).collect()))
    assert got == by_hand(rows)
    assert len({r[2] for r in got}) < len(got) - 20


def test_rows_without_id_repeats_and_empty_tables(documents, prose):
    a, b = prose(6, 60), prose(7, 60)
    got = sl.link_similar(documents([(None, a), (4, a), (9, a), (9, a), (4, b), (None, None)])).collect()
    assert sorted(((r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in got), key=str) == [(4, 57, 4, True)] * 2 + [(9, 57, 4, False)] * 2 + [(None, 0, None, True), (None, 57, None, True)]
    assert sl.link_similar(documents([])).count() == 0


def test_open_texts_are_found_in_one_pass_over_the_buckets(spark, capsys):
    # Bucket 1: 2 is linked to the first text, 3 may be linked to 2, and 4 is too far away. Bucket 2 has no other text.
    candidates = spark.createDataFrame([(1, 1, 1), (1, 2, 1), (1, 3, 1), (1, 4, 1), (2, 1, 1), (2, 3, 1)], "key long, node long, first long")
    compared = spark.createDataFrame([(1, 2, 0.1, True), (1, 3, 0.25, False), (1, 4, 0.6, False)], "first long, node long, distance double, linked boolean")
    components = spark.createDataFrame([(1, 1), (2, 1), (3, 3), (4, 3)], "node long, component long")
    near = sl._open_rows(candidates.where("node != 4"), compared, components)
    assert sorted(map(tuple, near.collect())) == [(1, 2, 1), (1, 3, 3)]
    far = sl._open_rows(candidates, compared, components.where("node < 3"))
    assert sorted(map(tuple, far.collect())) == [(1, 2, 1), (1, 3, 3), (1, 4, 4)]
    near.select("node").explain()
    assert len(re.findall(r"Scan ExistingRDD\[key", capsys.readouterr().out)) == 1


def test_texts_at_the_threshold_meet_in_a_table():
    rng = np.random.default_rng(0)
    for _ in range(300):
        both, a, b = (rng.integers(0, 1 << 63, n, dtype=np.uint64) for n in (80, 10, 10))
        x, y = sl.collections([np.concatenate([both, a]), np.concatenate([both, b])])
        same = x == y
        assert same[: sl.COLLECTION].any() and same[sl.COLLECTION :].any()


def test_links_connect_each_part_once():
    base = np.arange(100, dtype=np.uint64)
    sets = [base, base + np.uint64(5), base + np.uint64(10), base + np.uint64(500)]
    every = np.arange(4)
    assert len(sl.links_between(sets, sets, every, every)) == 2
    assert sl.links_between(sets[:1], sets[1:2], every[:1], every[:1]) == []


def test_a_key_with_most_rows_is_spread_and_joined_whole(spark):
    rows = spark.range(3000).select("id", F.when(F.col("id") < 2000, 7).otherwise(F.col("id")).alias("key"))
    facts = rows.select("key").distinct().withColumn("fact", F.col("key") * 2)
    joined = spread_join(rows, facts, "key", rows.groupBy("key").agg(F.count("*").alias("n")))
    assert joined.where("fact = key * 2").count() == joined.select("id").distinct().count() == 3000
