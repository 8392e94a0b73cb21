"""Landed CSV files; the texts are made up for these tests."""

import csv
import io
import os

import pytest

from feedcraft.plans import feed_files
from feedcraft.sources import csv_files as C


@pytest.mark.parametrize("text,quote,records", [
    ("a;b\n1;2\n", '"', [["a", "b"], ["1", "2"]]),
    ("\ufeffa;b\r\n1;2", '"', [["a", "b"], ["1", "2"]]),
    ('a;b\n"x;y\r\nz";2\n', '"', [["a", "b"], ["x;y\r\nz", "2"]]),
    ('"say ""hi""";""\n', '"', [['say "hi"', ""]]),
    ('12" shell;a"b"\n', '"', [['12" shell', 'a"b"']]),
    ('"a"b;c\n', '"', [["ab", "c"]]),
    ("'it''s;';\"x\"\n", "'", [["it's;", '"x"']]),
    ('"a;b"\n', "", [['"a', 'b"']]),
    ("a\n\n\r\nb\n", '"', [["a"], ["b"]]),
    ('a\n""\n', '"', [["a"], [""]]),
    ("a;\n;\n", '"', [["a", ""], ["", ""]]),
    ("a\rb;c\n", '"', [["a\rb", "c"]]),
    ("a;", '"', [["a", ""]]),
    ("", '"', []), ("\ufeff", '"', []), ("\n", '"', []),
    (f'"{chr(34) * 200_000}";1', '"', [['"' * 100_000, "1"]]),
])
def test_records(text, quote, records):
    assert list(C.csv_records(text, ";", quote)) == records


@pytest.mark.parametrize("text", ['a\n"b', '"', '"a""', 'x;"y\nz;1\n'])
def test_a_quote_that_is_never_closed(text):
    with pytest.raises(C.UnclosedQuote):
        list(C.csv_records(text, ";"))


def test_fields_and_files_set_aside(spark):
    rows = [
        ("f/1.csv", "feed", "f", "A,B,A\n1,2,3,4\n5\n"), ("f/2.csv", "feed", "f", "A,B\n"), ("f/3.csv", "feed", "f", 'A\n"x'),
        ("g/1.csv", "feed", "g", "A\n1\n"), ("h/1.csv", "feed", None, "A\n1\n"), ("f/4.csv", "feed", "f", None), ("p.png", "photo", "f", "A\n1\n"),
    ]
    files = spark.createDataFrame(rows, "path string, type string, feed string, body string")
    config = spark.createDataFrame([("f", ",", None)], "name string, delimiter string, quote_char string")
    read = C.read_feed_files(files, config)
    assert sorted(map(tuple, C.feed_records(read).collect())) == [("f/1.csv", 1, "f", {"A": "1", "B": "2"}), ("f/1.csv", 2, "f", {"A": "5"})]
    assert sorted(map(tuple, C.set_aside(read).collect())) == [("f/3.csv", "f", "unclosed_quote"), ("g/1.csv", "g", "unknown_feed"), ("h/1.csv", None, "unknown_feed")]
    assert {r["file"]: r["records"] for r in C.records_per_file(read, files).collect()} == {"f/1.csv": 2, "f/2.csv": 0, "f/3.csv": 0, "f/4.csv": 0, "g/1.csv": 0, "h/1.csv": 0}


def test_landed_files_equal_another_csv_reader(spark, sf001, duck001, tmp_path):
    path = os.path.join(sf001, "landed_file.parquet")
    sql = f"""SELECT f.path, f.body, c.delimiter, coalesce(c.quote_char, '"') FROM read_parquet('{path}') f LEFT JOIN feed_config c ON c.name = f.feed
              WHERE f.type = 'feed' AND f.body IS NOT NULL"""
    want, aside = {}, set()
    for file, body, delimiter, quote in duck001.execute(sql).fetchall():
        if delimiter is None:
            aside.add((file, "unknown_feed"))
            continue
        how = {"quotechar": quote} if quote else {"quoting": csv.QUOTE_NONE}
        lines = [x for x in csv.reader(io.StringIO(body.removeprefix("\ufeff") + "\nend", newline=""), delimiter=delimiter, **how) if x]
        if lines[-1] != ["end"]:  # an open quote swallowed it
            aside.add((file, "unclosed_quote"))
        else:
            want |= {(file, n): dict(reversed(list(zip(lines[0], x)))) for n, x in enumerate(lines[1:-1], 1)}
    got = {(r["file"], r["record_no"]): r["fields"] for r in feed_files.ingest_feed_files(spark, sf001).collect()}
    assert got == want and len(got) > 100

    feed_files.run_feed_file_ingest(spark, sf001, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out/records")).count() == len(got)
    written = spark.read.parquet(str(tmp_path / "out/set_aside")).collect()
    assert {(r["file"], r["reason"]) for r in written} == aside
