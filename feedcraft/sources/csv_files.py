"""Supplier CSV files, landed whole, read with each feed's own delimiter and quotes.

Quotes decide where a record ends, so a file is read from front to back by one task;
files are spread over all tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedcraft.sources.registry import bounded_broadcast

RECORDS_PER_BATCH = 5000
RECORD = pa.schema([("file", pa.string()), ("record_no", pa.int64()), ("feed", pa.string()), ("fields", pa.map_(pa.string(), pa.string())), ("reason", pa.string())])
RECORD_DDL = "file string, record_no bigint, feed string, fields map<string, string>, reason string"


class UnclosedQuote(ValueError):
    """A quoted cell runs to the end of the file."""


@lru_cache
def _patterns(delimiter: str, quote: str) -> tuple[re.Pattern | None, re.Pattern]:
    """A quoted cell's text, and plain text up to the delimiter or line end that follows."""
    d, q = re.escape(delimiter), re.escape(quote)
    quoted = re.compile(f"{q}([^{q}]*+(?:{q}{q}[^{q}]*+)*+){q}") if quote else None
    return quoted, re.compile(rf"((?:[^{d}\r\n]++|\r(?!\n))*+)({d}|\r?\n|\Z)")


def csv_records(text: str, delimiter: str, quote: str = '"') -> Iterator[list[str]]:
    """The records of a CSV text; ``quote`` may be empty.

    A cell that starts with the quote character runs to the closing one; quotes elsewhere are
    plain text. Records end at LF or CRLF outside quotes; empty lines are no records.
    """
    quoted, plain = _patterns(delimiter, quote)
    at, record = int(text.startswith("\ufeff")), []
    while at < len(text) or record:
        start, inner = at, ""
        if quote and text.startswith(quote, at):
            closed = quoted.match(text, at)
            if not closed:
                raise UnclosedQuote
            inner, at = closed[1].replace(quote * 2, quote), closed.end()
        rest = plain.match(text, at)
        record.append(inner + rest[1])
        at = rest.end()
        if rest[2] != delimiter:
            if len(record) > 1 or rest.start(2) > start:
                yield record
            record = []


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All records of all files; one row with a reason for a file that cannot be read."""
    rows = []
    for batch in batches:
        for file in batch.to_pylist():
            path, feed = file["path"], file["feed"]
            try:
                records = list(csv_records(file["body"], file["delimiter"], file["quote"]))
            except UnclosedQuote:
                rows.append((path, None, feed, None, "unclosed_quote"))
                continue
            for number, cells in enumerate(records[1:], 1):
                # Reversed, so that of equal headers the first one's cell stays.
                fields = dict(reversed(list(zip(records[0], cells, strict=False))))
                rows.append((path, number, feed, list(fields.items()), None))
                if len(rows) >= RECORDS_PER_BATCH:
                    yield _batch(rows)
                    rows = []
    if rows:
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), RECORD, strict=True)], schema=RECORD)


def read_feed_files(landed_file: DataFrame, feed_config: DataFrame) -> DataFrame:
    """Every record of the landed feed files, and a row with a ``reason`` for each file set aside.

    Columns: ``file``, ``record_no`` (from 1, after the headers), ``feed``, ``fields`` (header to cell
    text) and ``reason``: ``unknown_feed`` if the registry lacks the file's feed, ``unclosed_quote`` if a
    quoted cell never ends. Short records lack the last headers, and surplus cells are dropped.
    Files without a body, and files that hold only headers, give no row.
    """
    config = bounded_broadcast(feed_config.select(F.col("name").alias("feed"), "delimiter", F.coalesce("quote_char", F.lit('"')).alias("quote")))
    files = landed_file.where((F.col("type") == "feed") & F.col("body").isNotNull()).select("path", "feed", "body").join(config, "feed", "left")
    known = files.where("delimiter is not null").mapInArrow(_read, RECORD_DDL)
    unknown = files.where("delimiter is null").select(
        F.col("path").alias("file"), F.lit(None).cast("bigint").alias("record_no"), "feed",
        F.lit(None).cast("map<string, string>").alias("fields"), F.lit("unknown_feed").alias("reason"),
    )
    return known.unionByName(unknown)


def feed_records(read: DataFrame) -> DataFrame:
    """The records that ``read_feed_files`` found."""
    return read.where("reason is null").drop("reason")


def set_aside(read: DataFrame) -> DataFrame:
    """The files that ``read_feed_files`` could not read, each with its reason."""
    return read.where("reason is not null").select("file", "feed", "reason")


def records_per_file(read: DataFrame, landed_file: DataFrame) -> DataFrame:
    """Each landed feed file with its number of records: zero if it has only headers or was set aside."""
    counts = feed_records(read).groupBy("file").agg(F.count(F.lit(1)).alias("records"))
    files = landed_file.where("type = 'feed'").select(F.col("path").alias("file"), "feed")
    return files.join(counts, "file", "left").fillna(0, ["records"])
