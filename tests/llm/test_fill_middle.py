import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from feedcraft.llm.fill_middle import cut_points, fill_in_middle, original_text


def by_hand(doc_id, text):
    """One document, token by token."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_and_put_together_as_token_by_token(documents, prose, odd_rows):
    odd = ["é", "a", "a" * 50_000, "@[`{az AZ", "x<P>y", "<S", "S> <P", "日本語 abc 🎸🎸x", "\x00a\x7f\x80b", "\n\r\n", "ab1cd", "ü" * 7 + "a" * 9]
    rows = [*odd_rows, *((100 + k, t) for k, t in enumerate(odd * 6)), *((500 + k, prose(k, k % 40)) for k in range(120))]
    docs = documents(rows).withColumn("form", F.lit("own")).withColumn("n", F.lit("own"))
    made = fill_in_middle(docs).withColumn("back", original_text(F.col("output"), F.col("form"))).collect()
    got = sorted(((r["doc_id"], r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) for r in made), key=str)
    assert got == sorted(((i, *by_hand(i, t)) for i, t in rows), key=str)
    assert {r["form"] for r in made} == {"plain", "psm", "spm"}
    texts = {i: t or "" for i, t in rows}
    assert all(r["back"] == texts[r["doc_id"]] for r in made)


def test_rows_without_id_and_empty_tables(documents):
    made = fill_in_middle(documents([(None, "some words here"), (None, None)])).collect()
    assert [r["n"] for r in made] == [5, 0]
    assert fill_in_middle(documents([])).count() == 0


def test_every_cut_of_a_text_is_found():
    text = "añb 12 xyzzy, 漢字ok 🎸 end"
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    k = np.arange(len(units) + 1)
    n, prefix, middle = cut_points(pa.array([text] * len(k)), k, np.full(len(k), len(units)))
    assert set(n) == {len(units)}
    assert [text[:p] for p in prefix] == ["".join(units[:c]) for c in k]
    assert (prefix + middle == len(text)).all()
