import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedcraft.llm import mixing, packing, sharding, token_files, vector_search
from feedcraft.llm.texts import scratch_path
from feedcraft.llm.tokens import WordEncoder, default_tokenizer
from feedcraft.llm.wavelet import WaveletMatrix


def encoded(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer())
    return [e.ids + [2] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_word_encoder_equals_the_tokenizer(prose):
    texts = ["", " ", "It's  5th of May; don't!\r\n\x1c x", "<|endoftext|> a<|startoftext|>b", "é ́x ÀÉ ΑΣ", "한글 하", "a\x85b\x0bc\x0cd", prose(1, 500),
             "5.5% of it... (İZMİR, '88)?! x.'s a.\u0338b <|ENDOFTEXT|> &&a&&b'll;c e\u0301. Ⅳ.½, ａ."]
    ids, counts, _ = WordEncoder(default_tokenizer()).encode(pa.array(texts))
    assert [p.tolist() + [2] for p in np.split(ids, np.cumsum(counts)[:-1])] == encoded(texts)


def test_wavelet_matrix_reads_counts_and_finds():
    ids = np.random.default_rng(1).integers(0, 50, 200_000).astype(np.uint16)
    m = WaveletMatrix.of(ids, 16)
    assert (m.ids() == ids).all()
    assert [m.access(i) for i in (0, 7, 65_536, 199_999)] == [int(ids[i]) for i in (0, 7, 65_536, 199_999)]
    places = np.flatnonzero(ids == 17)
    assert m.count(17) == len(places) and m.count(51) == 0
    assert [m.find(17, k) for k in (0, 5, len(places) - 1)] == [int(places[k]) for k in (0, 5, -1)]
    with pytest.raises(IndexError):
        m.find(51, 0)


def test_token_files_round_trip(spark, documents, odd_rows, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_BYTES", 100_000)
    rows = [*odd_rows, (None, "no id")]
    path = scratch_path(spark, "test-tokens")
    token_files.write_token_files(documents(rows), path)
    got = sorted(token_files.read_tokens(spark, path).collect(), key=lambda r: r["start"])
    kept = sorted(odd_rows, key=lambda r: r[0])
    assert [r["doc_id"] for r in got] == [i for i, _ in kept]
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in got] == encoded([t for _, t in kept])
    assert [r["start"] for r in got] == [0, *np.cumsum([r["n_tokens"] for r in got])[:-1].tolist()]
    ends = token_files.find_token(spark, path, 2).collect()
    assert sorted((r["doc_id"], r["place"]) for r in ends) == sorted((r["doc_id"], r["n_tokens"] - 1) for r in got)
    empty = scratch_path(spark, "test-tokens")
    token_files.write_token_files(documents([]), empty)
    assert token_files.read_tokens(spark, empty).count() == 0


def test_reading_token_files_shuffles_no_ids(spark, documents, prose, capsys):
    path = scratch_path(spark, "test-tokens")
    token_files.write_token_files(documents([(1, prose(1, 50)), (2, prose(2, 50))]), path)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with files that are many and large
    try:
        token_files.read_tokens(spark, path).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning(shard" not in plan


def test_token_files_hold_ids_of_a_large_vocabulary(spark, documents, tmp_path):
    from tokenizers import Tokenizer, models, pre_tokenizers

    # A made-up vocabulary in which word wN has the id N.
    tokenizer = Tokenizer(models.WordLevel({f"w{k}": k for k in range(70_000)}, unk_token="w0"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "words.json"))
    path = scratch_path(spark, "test-tokens")
    token_files.write_token_files(documents([(1, "w69999 w5 w65541"), (2, "w65536")]), path, str(tmp_path / "words.json"))
    got = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in token_files.read_tokens(spark, path).collect()}
    assert got == {1: [69_999, 5, 65_541, 2], 2: [65_536, 2]}
    assert [tuple(r) for r in token_files.find_token(spark, path, 5).collect()] == [(1, 1)]
    assert token_files.find_token(spark, path, (1 << 17) + 5).count() == 0


@pytest.mark.parametrize("length", [64, 4096])
def test_packing_keeps_every_token_once(documents, odd_rows, length, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK", 20_000)
    rows = dict(odd_rows)
    pieces = packing.pack_documents(documents(list(rows.items())), length=length).collect()
    for (i, _), ids in zip(rows.items(), encoded(rows.values()), strict=True):
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        assert np.concatenate([np.frombuffer(p["ids"], "<u4") for p in own]).tolist() == ids
        assert {p["doc_tokens"] for p in own} == {len(ids)}
        assert [p["start"] for p in own] == [0, *np.cumsum([p["length"] for p in own])[:-1].tolist()]
    padding = total = 0
    for s in {p["sequence_id"] for p in pieces}:
        own = sorted((p for p in pieces if p["sequence_id"] == s), key=lambda p: p["offset"])
        n = sum(p["length"] for p in own)
        assert n <= length and [p["offset"] for p in own] == [0, *np.cumsum([p["length"] for p in own])[:-1].tolist()]
        padding, total = padding + (length - n if n & (n - 1) else 0), total + n
    assert padding <= 0.1 * total


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(2)
    for _ in range(20):
        places = np.concatenate([[0], np.cumsum(rng.integers(1, 9, 12))])
        costs = rng.integers(0, 5, 13).astype(float)
        best = np.full(13, np.inf)
        best[0] = 0
        for j in range(1, 13):
            best[j] = min(best[i] + 12 - (places[j] - places[i]) + costs[j] for i in range(j) if places[j] - places[i] <= 12)
        cuts = packing.choose_cuts(places, costs, 12)
        spent = sum(12 - (b - a) + costs[np.searchsorted(places, b)] for a, b in zip(cuts, cuts[1:]))
        assert places[-1] - cuts[-1] <= 12
        assert spent == min(best[i] for i in range(12) if places[-1] - places[i] <= 12)


def test_equal_texts_share_a_shard_if_they_fit(documents, prose):
    copies = {"few": 41, "many": 250, "most": 900}  # the last ones hold more bytes than a shard
    rows = [(k, prose(k, 40)) for k in range(1200)]
    rows += [(10_000 * n + k, prose(90_000 + n, 40)) for n, c in enumerate(copies.values(), 1) for k in range(c)]
    placed = sharding.shard_documents(documents(rows)).collect()
    spread = [len({r["shard"] for r in placed if r["doc_id"] // 10_000 == n}) for n in (1, 2, 3)]
    total = sum(r["size"] for r in placed)
    share = [sum(r["size"] for r in placed if r["doc_id"] // 10_000 == n) * 8 / total for n in (1, 2, 3)]
    assert spread[:2] == [1, 1] and 1 < spread[2] <= -(-share[2] // 1)
    size = [sum(r["size"] for r in placed if r["shard"] == s) for s in range(8)]
    assert max(size) < 1.02 * min(size)


def test_shards_hold_equal_bytes_and_all_rows(documents, prose, odd_rows):
    rows = [*odd_rows, *[(k, prose(k, 50 + k % 90)) for k in range(100, 900)], *[(k, prose(0, 200)) for k in range(1000, 1400)], (None, "x")]
    placed = sharding.shard_documents(documents(rows).withColumn("shard", F.lit("old"))).collect()
    assert len(placed) == len(rows)
    size, slots = [0] * 8, [[] for _ in range(8)]
    for r in placed:
        assert r["size"] == len((r["text"] or "").encode()) + 1
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    largest = max(len((t or "").encode()) for _, t in rows)
    assert max(size) - min(size) <= largest
    assert sharding.shard_documents(documents([])).count() == 0


def test_mix_meets_targets_and_repeats(documents, prose):
    rows = [(k, prose(k, 20 + k % 300), f"s{k % 4}" if k % 5 else None) for k in range(600)] + [(900, None, "s1"), (901, "", None)]
    first = mixing.mix_sources(documents(rows)).collect()
    assert sorted(first) == sorted(mixing.mix_sources(documents(rows[::-1])).collect())
    total, taken, target = {}, {}, {}
    for r in first:
        s = r["source"] or "~"
        assert 0 <= r["copies"] <= 2
        total[s], taken[s], target[s] = total.get(s, 0) + r["size"], taken.get(s, 0) + r["size"] * r["copies"], r["target"]
    assert abs(sum(target.values()) - 1.5 * sum(total.values())) < 1e-3 * sum(total.values())
    for s, weight in zip(sorted(total), (3, 1, 2, 3, 1), strict=True):
        assert abs(taken[s] - target[s]) <= 0.005 * target[s] and target[s] <= 2 * total[s] + 1e-6
        level = max(target[x] / w for x, w in zip(sorted(total), (3, 1, 2, 3, 1), strict=True))
        assert target[s] == pytest.approx(min(2 * total[s], weight * level), rel=1e-6)
    assert mixing.mix_sources(documents([])).count() == 0


def test_mixed_corpus_keeps_columns(documents, prose, odd_rows):
    docs = documents([*odd_rows, (None, prose(3, 30))]).withColumn("copies", F.lit(5))
    mixed = mixing.repeat_by_mix(docs)
    assert mixed.columns == docs.columns and mixed.where("doc_id is null").count() == 1


def test_top_matches_equal_all_scores(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "RANGE", 100)
    rng = np.random.default_rng(5)
    rows = [(k, rng.normal(size=8).astype(float).tolist()) for k in range(500)] + [(500 + k, [0.5] * 8) for k in range(20)]
    odd = [(600, None), (601, [1.0, float("nan")] * 4), (602, [float("inf")] * 8), (603, [None] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in vector_search.top_matches(table, table.where("vec_id % 100 = 0")).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    matrix = np.floor(1024 * np.array([v for _, v in rows], np.float32).astype(float)).astype(int)
    assert sorted(got) == [0, 100, 200, 300, 400, 500]
    for q, found in got.items():
        scores = matrix @ matrix[q]
        want = sorted((-s, k) for k, s in enumerate(scores.tolist()) if k != q)[:10]
        assert [found[k + 1] for k in range(10)] == [(k, -s) for s, k in want]
    few = table.where("vec_id < 3")
    assert vector_search.top_matches(few, few.where("vec_id = 0")).count() == 2
    assert vector_search.top_matches(few.limit(0), few).count() == 0


def test_repeated_query_rows_have_rankings_of_their_own(spark):
    rows = [(k, [k / 8, 1.0]) for k in range(8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    asked = spark.createDataFrame([(0, [1.0, 0.0]), (0, [1.0, 0.0]), (0, [-1.0, 0.0])], table.schema)
    got = sorted((r["rank"], r["vec_id"]) for r in vector_search.top_matches(table, asked, 2).collect())
    assert got == [(1, 1), (1, 7), (1, 7), (2, 2), (2, 6), (2, 6)]


def test_tokenizer_folder_is_set():
    assert os.path.exists(default_tokenizer())
