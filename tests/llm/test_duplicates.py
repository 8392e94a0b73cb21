import hashlib
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedcraft.llm import components
from feedcraft.llm import near_duplicates as nd
from feedcraft.llm import repeated_spans as rs
from feedcraft.llm.components import connected_components
from feedcraft.llm.texts import materialize
from tests.test_plans import formatted


def test_components_of_chains_stars_and_pairs(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, k) for k in range(20, 60)] + [(3, 2), (2, 3), (5, 5)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 141)}, 7: 7, **{k: 7 for k in range(20, 60)}, 2: 2, 3: 2}


def test_components_that_span_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(components, "BLOCK", 10)
    edges = [(i, (i * 7 + 1) % 50 + 50 * (i // 50)) for i in range(200)] + [(49, 50), (149, 150)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long").repartition(8)).collect()}
    nodes, least = components.smallest_linked(*np.array(edges).T)
    assert got == dict(zip(nodes.tolist(), least.tolist(), strict=True))


def test_small_tables_are_written_in_few_files(spark):
    assert len(materialize(spark.range(0, 1000, 1, 50), "few", 3).inputFiles()) <= 3


def linked(a, b):
    """Equal texts with a word, or a Jaccard similarity of 0.8 on five-word shingles."""
    a, b = (a or "").encode(), (b or "").encode()
    x, y = ({tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (a.split(), b.split()))
    return bool(a.split()) and a == b or bool(x and y) and len(x & y) >= 0.8 * len(x | y)


def test_near_duplicates_equal_all_pairs_compared(documents, prose, odd_rows):
    rows = [r for r in dict(odd_rows).items()]
    base = prose(3, 200).split()
    for k in range(12):  # each copy changes one word more than the one before
        base[(k * 37) % 200] = f"w{k}"
        rows.append((100 + k, " ".join(base)))
    links, parent = Counter(), {i: i for i, _ in rows}
    for (i, a), (j, b) in combinations(rows, 2):
        if linked(a, b):
            links.update((i, j))
            low, high = sorted((parent[i], parent[j]))
            parent = {k: low if p == high else p for k, p in parent.items()}
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in nd.near_duplicates(documents(rows)).collect()}
    assert got == {i: (parent[i], links[i]) for i, _ in rows}
    assert len(set(parent.values())) < len(rows)


def test_large_groups_are_compared_block_by_block(documents, prose, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 4)
    text = prose(4, 150)
    rows = [(k, f"{text} end{k}") for k in range(15)]
    got = nd.near_duplicates(documents(rows)).collect()
    assert {(r["class_id"], r["n_links"]) for r in got} == {(0, 14)} and len(got) == 15


def test_one_of_each_class_stays_with_its_columns(documents, odd_rows, prose):
    docs = documents([*odd_rows, (None, prose(9, 20))]).withColumn("class_id", F.lit("own")).withColumn("node", F.lit(1))
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 7, 7, 8]
    assert nd.drop_near_duplicates(docs.limit(0)).count() == 0


def test_each_class_keeps_a_row_when_an_id_has_two_texts(documents, prose):
    a, b = prose(13, 60), prose(14, 60)
    kept = nd.drop_near_duplicates(documents([(5, a), (7, a), (5, b), (3, b)])).collect()
    assert sorted((r["doc_id"], r["text"]) for r in kept) == [(3, b), (5, a)]


def test_posterior_pruning_keeps_pairs_at_the_threshold():
    assert list(nd.fewest_matches()) == sorted(nd.fewest_matches())
    rng = np.random.default_rng(0)
    shared, a, b = (np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64)) for n in (800, 100, 100))
    sets = [np.union1d(shared, a), np.union1d(shared, b), np.union1d(shared[:300], a)]
    assert [tuple(map(int, p)) for p in zip(*nd.similar_pairs(sets), strict=True)] == [(0, 1)]


def brute_removal(texts):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    out = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - 199):
            if count[d[i : i + 200]] > 1:
                gone[i : i + 200] = True
        out.append((hashlib.sha256(bytes(np.frombuffer(d, np.uint8)[~gone])).hexdigest(), int(gone.sum())))
    return sorted(out)


@pytest.mark.parametrize("group, batches", [(5_000, 2), (3, 5)])
def test_repeated_spans_equal_every_window_counted(documents, prose, monkeypatch, group, batches):
    monkeypatch.setattr(rs, "GROUP_SPANS", group)  # with 3, grams are compared by single windows
    passage, other = prose(5, 60), prose(6, 45)
    texts = [None, "", "short", "é" * 250, "ab " * 200, passage[:199], passage[:200], f"{prose(7, 40)} {passage} {prose(8, 40)}", f"x{passage}y{other}",
             f"{other[:250]}{passage[100:]}", f"{other} {other}", prose(10, 300), prose(10, 300), prose(11, 300), prose(11, 150)]
    texts += [f"{prose(20 + k, 10)} {passage[k * 7 :]} {prose(40 + k, 12)}" for k in range(12)]
    got = rs.remove_repeated_spans(documents(list(enumerate(texts))), batches).select(F.sha2("kept", 256).alias("h"), "removed").collect()
    assert sorted((r["h"], sum(s["end"] - s["start"] for s in r["removed"])) for r in got) == brute_removal(texts)


def shuffled(df):
    """The columns of each shuffle that a table took when it was collected, without those used again."""
    df.collect()
    plan = formatted(df)
    ran = plan.split("== Initial Plan ==")[0]
    return [re.search(rf"^\({k}\) Exchange\nInput \[\d+\]: (.*)", plan, re.M)[1] for k in re.findall(r" Exchange \((\d+)\)", ran)]


def test_whole_texts_and_beginnings_are_shuffled_once(documents, prose, monkeypatch):
    inputs = []

    def noted(df, name):
        inputs.extend(shuffled(df))
        return materialize(df, name)

    monkeypatch.setattr(rs, "materialize", noted)
    passage = prose(50, 60)
    cut = rs.remove_repeated_spans(documents([(k, f"{prose(51 + k, 30)} {passage[k:]}") for k in range(8)]), 2)
    inputs.extend(shuffled(cut))
    assert all(r["removed"] for r in cut.collect())
    assert len([i for i in inputs if "text#" in i and "span#" not in i]) == 1
    assert len([i for i in inputs if i.startswith("[gram#") and "min#" in i and "max#" in i]) == 2  # one for each batch


def test_new_batches_are_matched_with_every_level(documents, prose):
    passage = prose(60, 60)
    texts = [f"{prose(61 + k, 30)} {passage if k in (0, 6) else prose(80 + k, 60)}" for k in range(7)]
    batches = [rs.keyed(documents([(k, text)])) for k, text in enumerate(texts)]
    family = rs.SuffixFamily()
    for batch in batches[:6]:
        family.add(rs.index_suffixes(batch))
    assert family.repeated().isEmpty()
    family.add(rs.index_suffixes(batches[6]))
    assert not family.repeated().isEmpty()  # the last batch meets the first, in the highest level
    assert sorted(family.levels) == [0, 1, 2]
    keys = {level: {r[0] for r in rows.select(rs.KEY).distinct().collect()} for level, rows in family.levels.items()}
    expected = [b.first()[rs.KEY] for b in batches]
    assert keys == {2: set(expected[:4]), 1: set(expected[4:6]), 0: {expected[6]}}


def test_cut_texts_stay_valid_and_emptied_ones_go(documents, prose):
    passage = "ž" * 3 + prose(12, 60)
    docs = documents([(1, "é" + passage + "ü"), (2, "è" + passage), (3, passage), (4, ""), (5, None), (6, "clean text")]).withColumn("removed", F.lit(1))
    cut = rs.drop_repeated_spans(docs)
    assert cut.columns == docs.columns
    got = {r["doc_id"]: r["text"] for r in cut.collect()}
    assert got == {1: "éü", 2: "è", 4: "", 5: None, 6: "clean text"}
    assert rs.drop_repeated_spans(docs.limit(0)).count() == 0


def test_intermediate_tables_are_packed_tightly(spark):
    files = materialize(spark.range(1000), "packed").inputFiles()
    assert files and all(f.endswith(".zstd.parquet") for f in files)
