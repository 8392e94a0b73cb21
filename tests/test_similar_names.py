"""Suggested matches equal comparing every name with every other one."""

import random

import pytest
from pyspark.sql import functions as F

from feedcraft.operators.similar_names import _comparisons, _lookup_words, most_similar, name_words, suggest_matches


def by_hand(asked, catalog, least):
    out = {}
    for words in {frozenset(a) for a in asked}:
        scores = [(len(words & set(c)) / len(words | set(c)), -i) for i, c in catalog]
        best = max(scores, default=(0, 0))
        if best[0] >= least:
            out[words] = (-best[1], best[0])
    return out


@pytest.mark.parametrize("least", [0.5, 0.6, 0.8, 1.0])
def test_no_similar_name_is_missed(spark, least):
    r = random.Random(5)
    common = ["guitar", "black", "fendor"]
    words = common * 12 + [f"w{k}" for k in range(40)]
    names = [sorted({r.choice(words) for _ in range(r.randint(1, 9))}) for _ in range(500)]
    asked, catalog = names[:250], [(1000 - k, n) for k, n in enumerate(names[200:])]
    got = most_similar(spark.createDataFrame([(a,) for a in asked], "words array<string>"), spark.createDataFrame(catalog, "product_id bigint, words array<string>"), least)
    rows = got.collect()
    assert {frozenset(x["words"]): (x["product_id"], x["similarity"]) for x in rows} == by_hand(asked, catalog, least)
    assert len(rows) == len({frozenset(x["words"]) for x in rows})


def test_names_that_differ_in_rare_words_are_compared_as_one(spark):
    names = [(None if k % 2 else k, ["black", "drum", "kit", f"model{k}"], k % 2 == 1) for k in range(200)]
    entries = _lookup_words(spark.createDataFrame(names, "product_id bigint, words array<string>, asked boolean"), 0.5)
    unmatched = entries.where("asked").select("words", "rest", F.col("size").alias("own_size"))
    pairs = _comparisons(unmatched, entries.where("not asked"), 0.5).collect()
    assert 1 <= len(pairs) <= 3  # not 100 * 100
    assert {r["product_id"] for r in pairs} == {0}


def test_words_ignore_case_order_repeats_and_kinds_of_space(spark):
    rows = spark.createDataFrame([("  Zeta alpha ALPHA\tbeta, ",)], "name string")
    assert rows.select(name_words(F.col("name"))).first()[0] == ["alpha", "beta,", "zeta"]


def test_nothing_asked_or_nothing_known(spark):
    one = spark.createDataFrame([(1, ["a"])], "product_id bigint, words array<string>")
    assert most_similar(one.limit(0), one).count() == 0
    assert most_similar(one, one.limit(0)).count() == 0


def test_offers_without_key_or_name_and_repeated_offers(spark):
    offers = spark.createDataFrame(
        [("a", 1, "f", None, "Drum kit red"), ("a", 2, "f", "k", None), ("a", 3, "f", "k", "kit RED drum"), ("a", 3, "f", "k", "kit RED drum"),
         ("a", 4, "f", "k", "drum"), ("a", 5, "f", None, ""), ("a", 6, None, "k", "drum kit blue")],
        "file string, line_no bigint, feed string, key string, name string")
    catalog = spark.createDataFrame([(7,), (8,), (9,), (None,)], "product_id bigint")
    texts = spark.createDataFrame(
        [(8, 1, "red drum kit"), (7, 1, "red drum kit"), (7, 1, "red drum kit"), (9, 1, None), (9, 2, "drum"), (6, 1, "drum"), (None, 1, "drum")],
        "product_id bigint, language_id int, name string")
    rows = suggest_matches(offers, catalog, texts).select("line_no", "feed", "key", "product_id", "similarity").collect()
    assert sorted(map(tuple, rows), key=lambda r: r[0]) == [
        (1, "f", None, 7, 1.0), (3, "f", "k", 7, 1.0), (3, "f", "k", 7, 1.0), (6, None, "k", 7, 0.5)]
