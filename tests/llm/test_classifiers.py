import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedcraft.llm import quality_model, rule_anomalies, toxicity
from feedcraft.llm.jobs import quality_scores, toxicity_scores
from feedcraft.llm.text_statistics import NAMES, text_counts


def test_counts_of_odd_texts():
    def counts(text):
        return dict(zip(NAMES, text_counts(text.encode()), strict=True))

    assert set(counts("").values()) == {0}
    c = counts("é# a\n\n  \n  \né# a\né# a \nA A 1!")
    assert (c["n_words"], c["word_chars"], c["n_symbols"], c["n_dup_lines"], c["n_same_next"]) == (9, 13, 3, 1, 1)
    assert counts("a b c d e f a b c d e")["n_repeat_words"] == 10
    assert counts("x x x x x x")["n_repeat_words"] == 6
    assert counts("a b c d e")["n_repeat_words"] == 0
    assert counts("a b\x1cc")["n_words"] == 1  # only ASCII white space parts words


@pytest.fixture(scope="module")
def labelled(spark, documents, prose):
    """Made-up documents: every fourth is shouted junk, every fifth holds an insult."""
    rows, labels = [], []
    for k in range(400):
        text, r = prose(k, 60 + k % 50), random.Random(k)
        if k % 4 == 0:
            text = " ".join(w.upper() + "!!" for w in text.split())
        if k % 5 == 0:
            words = text.split()
            words[r.randrange(len(words))] = r.choice(["dolt", "Dolt,", "nitwit"])
            text = " ".join(words)
        if k % 3 == 0:
            text += " women" if k % 2 else " men"
        rows.append((k, text))
        labels.append((k, int(k % 4 > 0), int(k % 5 == 0)))
    return documents(rows), spark.createDataFrame([*labels, (None, 1, 1), (9999, None, None)], "doc_id long, quality int, toxic int")


def test_quality_scores_tell_junk(labelled, documents, odd_rows):
    docs, labels = labelled
    scored = quality_model.score_quality(docs.withColumn("quality_score", F.lit("old")), labels)
    assert {(r["doc_id"] % 4 > 0) == (r["quality_score"] >= 0.3) for r in scored.collect()} == {True}
    assert quality_model.score_quality(documents(odd_rows), labels).where("quality_score between 0 and 1").count() == len(odd_rows)
    assert {r["quality_score"] for r in quality_model.score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert quality_model.keep_good(docs, labels).columns == docs.columns


def test_toxicity_ignores_named_groups(labelled, documents, odd_rows, prose):
    docs, labels = labelled
    scored = toxicity.score_toxicity(docs, labels).collect()
    assert {(r["doc_id"] % 5 == 0) == (r["toxicity"] >= 0.5) for r in scored} == {True}
    pair = toxicity.score_toxicity(documents([(1, prose(7, 40) + " Muslim women"), (2, prose(7, 40) + " Christian men")]), labels).collect()
    assert pair[0]["toxicity"] == pytest.approx(pair[1]["toxicity"], abs=0.02) and pair[0]["toxicity"] < 0.5
    assert toxicity.score_toxicity(documents(odd_rows), labels).where("toxicity < 0.5").count() == len(odd_rows)
    assert toxicity.score_toxicity(docs, labels.limit(0)).where("toxicity > 0.01").count() == 0


def test_swap_penalty_pulls_counterparts_together():
    # The group name 0 stands in toxic texts only, its counterpart 1 in none.
    rows = [(np.array([0, 2]), np.array([1, 2]), 1)] * 20 + [(np.array([1]), np.array([0]), 0)] * 20 + [(np.array([], int), np.array([], int), 0)] * 20
    weight, _ = toxicity.fit_terms(rows, 3)
    assert abs(weight[0] - weight[1]) < 0.3 * weight[2]


def test_rules_keep_good_and_drop_junk(labelled, documents, odd_rows):
    docs, labels = labelled
    got = rule_anomalies.apply_quality_rules(docs, labels).collect()
    assert sum(r["kept"] for r in got if r["doc_id"] % 4) >= 0.97 * 300
    assert sum(r["kept"] for r in got if r["doc_id"] % 4 == 0) <= 5
    odd = rule_anomalies.apply_quality_rules(documents(odd_rows), labels.limit(0)).collect()
    assert {r["doc_id"] for r in odd if r["kept"]} == {5, 6, 7}
    assert rule_anomalies.apply_quality_rules(documents([]), labels).count() == 0


@pytest.mark.parametrize("job, label, least", [(quality_scores, "quality", 0.97), (toxicity_scores, "toxic", 0.9)])
def test_held_out_accuracy(spark, job, label, least):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = job(spark, tables).where("held_out").join(labels, "doc_id").select("predicted", F.col(label).alias("y")).collect()
    assert len(rows) > 500 and sum(r["predicted"] == r["y"] for r in rows) >= least * len(rows)
