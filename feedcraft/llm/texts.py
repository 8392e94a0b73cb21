"""Document texts inside Python tasks: words, bounded slices of Arrow batches, and scratch tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession

from feedcraft.session import ensure_checkpoint_dir

# A word is a run of characters other than ASCII white space. ``bytes.split()``
# cuts UTF-8 text at exactly those characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

TEXTS_PER_BATCH = 1000
SLICE_BYTES = 2 << 20


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of a thousand, so that long texts fit a worker's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))


def pieces(batches: Iterable[pa.RecordBatch], max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut batches with a ``text`` column into pieces of about ``max_bytes`` of text.

    A text longer than the limit comes alone and whole.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(at, to - at)
            at = to


def slices(batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Pieces of about ``max_bytes`` of text, each with its texts as UTF-8 bytes; a null text is empty."""
    for piece in pieces(batches, max_bytes):
        yield piece, [t or b"" for t in piece.column("text").cast(pa.binary()).to_pylist()]


def joined(batches: Iterable[pa.RecordBatch], max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Pieces as by ``pieces``, but with small ones put together until they hold half of ``max_bytes`` or more."""
    held, size = [], 0
    for piece in pieces(batches, max_bytes // 2):
        held.append(piece)
        size += pc.sum(pc.binary_length(piece.column("text"))).as_py() or 0
        if size >= max_bytes // 2:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash per word, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` words; none when there are fewer words."""
    n = len(hashes) - width + 1
    if n <= 0:
        return hashes[:0]
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = (out ^ hashes[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder name under the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str, most_files: int | None = None) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    It cuts lineage, and what was written survives the loss of any executor. ``most_files``
    keeps a small table from being written as very many tiny files.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    (df.coalesce(most_files) if most_files else df).write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
