"""Fill-in-the-middle training texts: a document's middle part moves behind its rest.

Texts are cut between units: a run of ASCII letters is one unit, and so is every
other character. Units are found eight bytes at a time: the UTF-8 bytes are read
as 64-bit words, and a few arithmetic steps set the top bit of each byte that ends
a unit. Counting those bits leads to the word that holds a wanted cut, and then to
the byte in it.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedcraft.llm.texts import pieces

MARKS = r"<[PSM]>"
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20

ONES = np.uint64(0x0101010101010101)
TOPS = ONES * np.uint64(0x80)
BYTE = np.uint64(8)


def _letters(words: np.ndarray) -> np.ndarray:
    """The top bit of each byte that is an ASCII letter."""
    low = (words | ONES * np.uint64(0x20)) & ~TOPS
    from_a = low + ONES * np.uint64(0x80 - ord("a"))
    past_z = low + ONES * np.uint64(0x80 - ord("z") - 1)
    return from_a & ~past_z & ~words & TOPS


def _continued(words: np.ndarray) -> np.ndarray:
    """The top bit of each byte that continues a character."""
    return words & ~(words << np.uint64(1)) & TOPS


def _next_byte(marks: np.ndarray) -> np.ndarray:
    """Each byte's mark moved to the byte before it."""
    out = marks >> BYTE
    out[:-1] |= marks[1:] << np.uint64(56)
    return out


class Marks:
    """Marked bytes in an array of 64-bit words, counted so that they can be found by number."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    def rank(self, at: np.ndarray) -> np.ndarray:
        """How many marked bytes lie before each byte position."""
        word, byte = at >> 3, (at & 7).astype(np.uint64)
        part = self.words[word] & ((np.uint64(1) << (byte * BYTE)) - np.uint64(1))
        return self.before[word] + np.bitwise_count(part)

    def select(self, number: np.ndarray) -> np.ndarray:
        """The position of the marked byte with each number, counted from 1."""
        word = np.searchsorted(self.before, number) - 1
        left, bits = number - self.before[word], self.words[word].copy()
        for k in range(1, 8):
            bits = np.where(left > k, bits & (bits - np.uint64(1)), bits)
        lowest = bits & (~bits + np.uint64(1))
        return (word << 3) + (np.bitwise_count(lowest - np.uint64(1)) >> 3)


def cut_points(texts: pa.StringArray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text its number of units, and the characters in its prefix and middle.

    With n units, the prefix ends after the smaller of ``first % (n + 1)`` and
    ``second % (n + 1)`` units, the middle after the larger. No text is null.
    """
    raw = texts.cast(pa.binary()).to_pylist()
    sizes = np.fromiter(map(len, raw), np.int64, len(raw))
    ends = np.cumsum(sizes)
    starts = ends - sizes
    data = b"".join(raw)
    words = np.frombuffer(data + bytes(16 - len(data) % 8), "<u8")
    letters, continued = _letters(words), _continued(words)
    unit_ends = TOPS & ~_next_byte(continued) & ~(letters & _next_byte(letters))
    unit_ends.view(np.uint8)[ends[sizes > 0] - 1] = 0x80
    units, characters = Marks(unit_ends), Marks(TOPS & ~continued)

    done = units.rank(starts)
    n = units.rank(ends) - done
    a, b = first % (n + 1), second % (n + 1)
    cuts = [np.where(c > 0, units.select(np.maximum(done + c, 1)) + 1, starts) for c in (np.minimum(a, b), np.maximum(a, b))]
    at = [characters.rank(p) for p in (starts, *cuts)]
    return n, at[1] - at[0], at[2] - at[1]


CUT = T.StructType([T.StructField(c, T.LongType()) for c in ("n", "prefix_chars", "middle_chars")])


@F.arrow_udf(CUT)
def _cuts(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    rows = pa.RecordBatch.from_arrays([text, first, second], ["text", "first", "second"])
    found = [cut_points(p["text"], p["first"].to_numpy(), p["second"].to_numpy()) for p in pieces([rows], 2 << 20)]
    return pa.StructArray.from_arrays([pa.array(np.concatenate([f[k] for f in found]) if found else [], pa.int64()) for k in range(3)], CUT.names)


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """Turn each document into a fill-in-the-middle text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns per row
    ``doc_id``, the number of units ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``:

    - ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
    - ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
    - ``plain``: the text as it is, for ``plain_percent`` of the documents, for empty
      texts and for those that contain a mark; the two lengths are null then

    Cuts and form follow from ``seed`` and ``doc_id`` alone, so reruns agree and rows that
    repeat a document come out alike. A null text is empty; rows without a ``doc_id`` share one draw.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"h{k + 1}") for k in range(4)]
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *draws).withColumn("cut", _cuts("text", "h1", "h2"))

    plain = (F.col("text") == "") | F.col("text").rlike(MARKS) | (F.col("h3") % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(F.col("h4") % 100 < suffix_first_percent, "spm").otherwise("psm")
    prefix_end, middle_end = F.col("cut.prefix_chars").cast("int"), (F.col("cut.prefix_chars") + F.col("cut.middle_chars")).cast("int")
    prefix = F.substr("text", F.lit(1), prefix_end)
    middle = F.substr("text", prefix_end + 1, middle_end - prefix_end)
    suffix = F.substr("text", middle_end + 1)
    output = (
        F.when(F.col("form") == "plain", F.col("text"))
        .when(F.col("form") == "psm", F.concat(F.lit("<P>"), prefix, F.lit("<S>"), suffix, F.lit("<M>"), middle))
        .otherwise(F.concat(F.lit("<S>"), suffix, F.lit("<P>"), prefix, F.lit("<M>"), middle))
    )
    lengths = [F.when(F.col("form") != "plain", F.col(f"cut.{c}")).alias(c) for c in ("prefix_chars", "middle_chars")]
    return rows.withColumn("form", form).select("doc_id", F.col("cut.n").alias("n"), "form", *lengths, output.alias("output"))


def original_text(output: Column, form: Column) -> Column:
    """The document that a fill-in-the-middle text was made from."""
    parts = F.split(output, MARKS, -1)
    in_order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    rebuilt = {f: F.concat(*(F.get(parts, F.lit(k)) for k in order)) for f, order in in_order.items()}
    return reduce(lambda column, f: column.when(form == f, rebuilt[f]), rebuilt, F.when(form == "plain", output))
