"""Passages that occur more than once in a corpus, found with a family of suffix arrays.

A suffix array of every byte would be many times the size of the corpus. This
one is sparse: of all suffixes it holds those that start at the least gram hash
of some window of ``LENGTH`` bytes. Equal windows choose the same place, so a
repeated passage always meets in the array. Suffixes stand in the order of a
hash of their first bytes, which puts equal beginnings next to each other.

New batches get an array of their own, which is matched with itself and with the
array of every level; texts that came before are not indexed again. Then arrays of
equal size are merged, so a corpus of n batches has log2(n) levels at most, and a
suffix is rewritten as often at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedcraft.llm.texts import materialize, scratch_path, slices, small_batches

LENGTH = 200
GRAM = 48
WIDTH = LENGTH - GRAM + 1
PIECE = 1 << 20
KEY = "_text_key"
GROUP_SPANS = 5_000
SPAN_NAMES = ["gram", "span", KEY, "start", "text"]
SPAN_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
_POSITION_BITS = np.uint64(22)

_rng = np.random.default_rng(8)
_BYTES = _rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, 2 * PIECE + LENGTH)
        _powers[:] = [np.cumprod(np.append(np.uint64(1), np.full(size - 1, b, np.uint64)), dtype=np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64))]
    return _powers[0][:n], _powers[1][:n]


class _Hashes:
    """Hashes of any substrings of some bytes, from running sums."""

    def __init__(self, data: np.ndarray):
        up, self.down = _power_tables(len(data) + 1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * up[:-1], dtype=np.uint64)])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * self.down[start]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        h ^= h >> np.uint64(32)
        return h


def _least_in_window(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` keys."""
    n = len(keys) - width + 1
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(keys)] = keys
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).reshape(-1)
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def _pieces(texts: list[bytes]) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Join short texts and cut long ones, so that each piece has a bounded size.

    Yields the bytes with, for each text part in them, its text's number, its
    first byte in the piece and its first byte in the text. Parts of one text
    overlap by one window less one byte, so each window lies in one part.
    """
    parts, size = [], 0
    for i, text in enumerate(texts):
        for at in range(0, max(1, len(text) - LENGTH + 1), PIECE):
            part = text[at : at + PIECE + LENGTH - 1]
            if parts and size + len(part) > PIECE + LENGTH:
                yield _joined(parts)
                parts, size = [], 0
            parts.append((i, at, part))
            size += len(part)
    if parts:
        yield _joined(parts)


def _joined(parts: list[tuple[int, int, bytes]]):
    starts = np.cumsum([0] + [len(p) for _, _, p in parts])
    return b"".join(p for _, _, p in parts), np.array([i for i, _, _ in parts]), starts, np.array([a for _, a, _ in parts])


def suffixes(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The suffixes to index, one for each run of windows that choose the same place.

    ``text`` is the number of the text, ``start`` the first window of the run and
    ``windows`` how many there are; ``gram`` is the hash of the suffix's first
    bytes and ``span`` that of all bytes which the run covers. Where a text
    repeats itself without a break, ``n`` equal runs in a row are given as one.
    """
    found = []
    for data, owner, starts, offsets in _pieces(texts):
        if len(data) < LENGTH:
            continue
        hashes = _Hashes(np.frombuffer(data, np.uint8))
        n = len(data) - GRAM + 1
        grams = hashes.of(slice(0, n), slice(GRAM, GRAM + n))
        keys = (grams >> _POSITION_BITS << _POSITION_BITS) | np.arange(n, dtype=np.uint64)
        chosen = (_least_in_window(keys, WIDTH) & np.uint64((1 << int(_POSITION_BITS)) - 1)).astype(np.int64)
        part = np.repeat(np.arange(len(owner)), np.diff(starts))[: len(chosen)]
        inside = np.arange(len(chosen)) + LENGTH <= starts[part + 1]
        first = inside.copy()
        first[1:] &= (chosen[1:] != chosen[:-1]) | (part[1:] != part[:-1])
        last = inside.copy()
        last[:-1] &= first[1:] | ~inside[1:]
        a, b = np.flatnonzero(first), np.flatnonzero(last)
        found.append((owner[part[a]], offsets[part[a]] + a - starts[part[a]], b - a + 1, grams[chosen[a]], hashes.of(a, b + LENGTH)))
    if not found:
        return {}
    text, start, windows, gram, span = (np.concatenate(c) for c in zip(*found, strict=True))
    same = (text[1:] == text[:-1]) & (gram[1:] == gram[:-1]) & (span[1:] == span[:-1]) & (start[1:] == start[:-1] + windows[:-1])
    first = np.flatnonzero(np.concatenate([[True], ~same]))
    n = np.diff(np.append(first, len(text)))
    return {"text": text[first], "start": start[first], "windows": np.add.reduceat(windows, first), "n": n, "gram": gram[first], "span": span[first]}


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece, texts in slices(batches):
        if s := suffixes(texts):
            key = piece.column(KEY).to_numpy()[s["text"]]
            yield pa.RecordBatch.from_pydict({KEY: key, "start": s["start"], "windows": s["windows"], "n": s["n"], "gram": s["gram"].view(np.int64), "span": s["span"].view(np.int64)})


def keyed(docs: DataFrame) -> DataFrame:
    """Rows with the key that joins them to their suffixes: a hash of id and text."""
    return docs.withColumn(KEY, F.xxhash64("doc_id", "text"))


def index_suffixes(docs: DataFrame) -> DataFrame:
    """The suffix rows of keyed documents."""
    small_batches(docs.sparkSession)
    return docs.select(KEY, "text").mapInArrow(_index, f"{KEY} long, start long, windows long, n long, gram long, span long")


@dataclass
class SuffixFamily:
    """Suffix arrays whose sizes double from one level to the next.

    A row is a suffix: its text's key, where it starts, and the hashes of its
    first bytes (``gram``) and of what it covers (``span``).
    """

    levels: dict[int, DataFrame] = field(default_factory=dict)
    matches: list[DataFrame] = field(default_factory=list)

    def add(self, array: DataFrame) -> None:
        """Match a new batch's array with itself and with every level, then merge arrays of equal size."""
        new = _beginnings(array)
        self.matches.append(new)
        for older in self.levels.values():
            old = _beginnings(older).select("gram", *(F.col(c).alias(f"old_{c}") for c in ("n", "low", "high")))
            both = new.join(old.hint("merge"), "gram")
            self.matches.append(both.select("gram", (F.col("n") + F.col("old_n")).alias("n"), F.least("low", "old_low").alias("low"), F.greatest("high", "old_high").alias("high")))
        level = 0
        while level in self.levels:
            array = array.unionByName(self.levels.pop(level))
            level += 1
        self.levels[level] = materialize(array.sortWithinPartitions("gram"), f"suffixes-{level}") if level else array

    def suffixes(self) -> DataFrame:
        """The suffixes of all levels."""
        return reduce(DataFrame.unionByName, self.levels.values())

    def repeated(self) -> DataFrame:
        """Beginnings found more than once; ``mixed`` if their suffixes do not all cover the same bytes."""
        found = reduce(DataFrame.unionByName, self.matches).where("n > 1")
        return found.groupBy("gram").agg((F.min("low") != F.max("high")).alias("mixed"))


def _beginnings(array: DataFrame) -> DataFrame:
    """Per beginning: how many suffixes have it, and the least and greatest hash of what they cover.

    An array is matched several times but shuffled once for that: all matches read the
    same columns and, as joins do, only rows with a beginning.
    """
    return array.where("gram is not null").groupBy("gram").agg(F.sum("n").alias("n"), F.min("span").alias("low"), F.max("span").alias("high"))


def batch_arrays(docs: DataFrame, batches: int) -> list[DataFrame]:
    """The suffix arrays of keyed documents dealt over some batches, all written in one pass."""
    path = scratch_path(docs.sparkSession, "suffixes")
    rows = index_suffixes(docs).withColumn("batch", F.expr(f"pmod(hash({KEY}), {batches})"))
    rows.sortWithinPartitions("batch", "gram").write.partitionBy("batch").option("compression", "zstd").parquet(path)
    written = docs.sparkSession.read.schema(rows.schema).parquet(path)
    return [written.where(F.col("batch") == k).drop("batch") for k in range(batches)]


def _span_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted spans of each text."""
    for piece, texts in slices(batches):
        rows = [
            (s["gram"], s["span"], key, s["start"], text[s["start"] : s["start"] + s["windows"] + LENGTH - 1])
            for text, key, spans in zip(texts, piece.column(KEY).to_pylist(), piece.column("_spans").to_pylist(), strict=True)
            for s in spans
        ]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), SPAN_TYPES, strict=True)], SPAN_NAMES)


def _windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each window of each text: the text's number, the window's place in it, and its hash."""
    sizes = np.array([len(t) for t in texts])
    counts = sizes - LENGTH + 1
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), counts)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at = place + (np.cumsum(sizes) - sizes)[owner]
    return owner, place, _Hashes(np.frombuffer(b"".join(texts), np.uint8)).of(at, at + LENGTH)


def _shared_windows(rows: pd.DataFrame) -> pd.DataFrame:
    """Runs of windows that some other span of the group has too, a few grams at a time."""
    rows = rows.sort_values("gram", kind="stable")
    grams = rows["gram"].to_numpy()
    ends = np.append(np.flatnonzero(np.diff(grams)) + 1, len(grams))
    parts, at = [], 0
    for end, after in zip(ends, np.append(ends[1:], len(grams) + GROUP_SPANS), strict=True):
        if after - at > GROUP_SPANS // 2:
            parts.append(_shared_in(rows.iloc[at:end]))
            at = end
    return pd.concat(parts)


def _shared_in(rows: pd.DataFrame) -> pd.DataFrame:
    owner, place, hashes = _windows(rows["text"].tolist())
    order = np.argsort(hashes, kind="stable")
    spans = rows["span"].to_numpy()[owner[order]]
    first = np.flatnonzero(np.append(True, np.diff(hashes[order]) != 0))
    several = np.minimum.reduceat(spans, first) != np.maximum.reduceat(spans, first)
    shared = np.zeros(len(order), bool)
    shared[order] = np.repeat(several, np.diff(np.append(first, len(order))))
    owner, place = owner[shared], place[shared]
    if not len(owner):
        return pd.DataFrame({KEY: [], "start": [], "windows": []}).astype("int64")
    first = np.flatnonzero(np.append(True, (np.diff(owner) != 0) | (np.diff(place) != 1)))
    return pd.DataFrame({KEY: rows[KEY].to_numpy()[owner[first]], "start": rows["start"].to_numpy()[owner[first]] + place[first], "windows": np.diff(np.append(first, len(owner)))})


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece, texts in slices(batches):
        owner, place, hashes = _windows(texts)
        key, start, span = (piece.column(c).to_numpy()[owner] for c in (KEY, "start", "span"))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (hashes.view(np.int64), key, start + place, span)], ["window", KEY, "start", "span"])


def span_texts(spans: DataFrame, docs: DataFrame) -> DataFrame:
    """The spans with their bytes, cut out of the keyed documents.

    All columns of the documents stay until then, so that a query which joins them
    by key once more can use the same shuffle of the texts.
    """
    wanted = spans.groupBy(KEY).agg(F.collect_set(F.struct("start", "windows", "gram", "span")).alias("_spans"))
    return docs.join(wanted.hint("shuffle_hash"), KEY).mapInArrow(_span_texts, f"gram long, span long, {KEY} long, start long, text binary")


def shared_windows(spans: DataFrame, docs: DataFrame) -> DataFrame:
    """Runs of windows found in more than one distinct span; equal windows have equal grams.

    Spans of the same gram meet in groups of a few thousand. A gram with more
    spans than a task should hold is compared by single windows instead, which
    spreads it over all tasks.
    """
    counts = materialize(spans.groupBy("gram").agg(F.count("*").alias("n")), "grams")
    groups = (counts.where(f"n <= {GROUP_SPANS}").agg(F.sum("n")).first()[0] or 0) // max(1, GROUP_SPANS // 4) + 1
    large = counts.where(f"n > {GROUP_SPANS}").select("gram")
    together = span_texts(spans.join(large, "gram", "left_anti"), docs).groupBy(F.pmod("gram", F.lit(groups)).alias("group")).applyInPandas(_shared_windows, f"{KEY} long, start long, windows long")
    single = span_texts(spans.join(large, "gram"), docs).select("text", KEY, "start", "span").mapInArrow(_window_rows, f"window long, {KEY} long, start long, span long")
    common = single.groupBy("window").agg(F.min("span").alias("a"), F.max("span").alias("b")).where("a != b").select("window")
    return together.unionByName(single.join(common, "window").select(KEY, "start", F.lit(1).cast("long").alias("windows")))


def _cut(batches: Iterator[pa.RecordBatch], characters: bool) -> Iterator[pa.RecordBatch]:
    for piece, texts in slices(batches):
        kept, removed = [], []
        for text, spans in zip(texts, piece.column("_spans").to_pylist(), strict=True):
            runs = merge_runs([(s["start"], s["start"] + s["windows"] + LENGTH - 1) for s in spans or []])
            if characters:
                runs = [r for r in (_whole_characters(text, *r) for r in runs) if r[0] < r[1]]
            out, at = [], 0
            for a, b in runs:
                out.append(text[at:a])
                at = b
            kept.append(b"".join([*out, text[at:]]))
            removed.append([{"start": a, "end": b} for a, b in runs])
        spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        columns = {c: piece.column(c) for c in piece.schema.names if c not in (KEY, "_spans")}
        yield pa.RecordBatch.from_pydict(columns | {"kept": pa.array(kept, pa.binary()), "removed": pa.array(removed, spans_type)})


def merge_runs(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join runs of bytes that overlap or touch."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(runs):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _whole_characters(text: bytes, a: int, b: int) -> tuple[int, int]:
    """Shrink a run of UTF-8 bytes until it holds whole characters only."""
    while a < b and text[a] & 0xC0 == 0x80:
        a += 1
    while b > a and b < len(text) and text[b] & 0xC0 == 0x80:
        b -= 1
    return a, b


def remove_repeated_spans(docs: DataFrame, batches: int = 3, characters: bool = False) -> DataFrame:
    """Cut out of each text every byte that lies in a 200-byte string found elsewhere too.

    "Elsewhere" is any other start, in another text or the same one; strings do
    not reach across texts, may overlap, and are judged on the texts as given,
    so all copies of a passage go. Returns the columns of ``docs`` with ``kept``
    (the bytes left, joined) and ``removed`` (runs of bytes as ``start`` and
    ``end``). With ``characters`` no run cuts a character in two.

    Columns of ``docs`` with these two names are replaced.

    A null text counts as empty; texts under 200 bytes stay whole; a repeated
    row counts as another text. The documents come in ``batches`` parts, each
    with a suffix array that is matched with those before it.
    """
    spark = docs.sparkSession
    small_batches(spark)
    rows = keyed(docs.drop("kept", "removed"))
    family = SuffixFamily()
    for array in batch_arrays(rows, batches):
        family.add(array)

    matched = materialize(family.suffixes().join(family.repeated(), "gram"), "matches")
    whole = matched.where("not mixed").select(KEY, "start", "windows")
    # Where equal beginnings go on differently, spans that recur as a whole are
    # repeats; of the others, single windows may be.
    mixed = matched.where("mixed")
    mixed = materialize(mixed.join(mixed.groupBy("gram", "span").agg(F.sum("n").alias("all"), F.min(KEY).alias("first")), ["gram", "span"]), "mixed")
    again = mixed.where("all > 1").select(KEY, "start", "windows")
    open_ = mixed.where(f"all = 1 or {KEY} = first").select("gram", "span", KEY, "start", F.expr("windows div n").alias("windows"))
    partly = shared_windows(open_, rows)

    runs = whole.unionByName(again).unionByName(partly).groupBy(KEY).agg(F.collect_list(F.struct("start", "windows")).alias("_spans"))
    joined = rows.join(runs.hint("shuffle_hash"), KEY, "left")
    schema = docs.drop("kept", "removed").schema
    schema = T.StructType([*schema.fields, T.StructField("kept", T.BinaryType()), T.StructField("removed", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])))])
    return joined.mapInArrow(lambda b: _cut(b, characters), schema)


def drop_repeated_spans(docs: DataFrame) -> DataFrame:
    """The documents without the passages they share; those with nothing left go.

    All columns stay. Documents that were blank before stay as they are.
    """
    cut = remove_repeated_spans(docs, characters=True)
    left = F.when(F.size("removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    return cut.withColumn("text", left).where("size(removed) = 0 or text rlike '[^\\\\x20\\\\x09-\\\\x0D]'").select(docs.columns)
