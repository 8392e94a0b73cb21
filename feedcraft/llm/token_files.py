"""Token ids in searchable compressed files, one wavelet matrix per file.

A file is Parquet with zstd compression. Its rows are pieces of bit-planes
(``plane`` from 0, the highest bit; ``block``; ``ones`` before the block; ``bits``)
and two pieces with the ids and token counts of its documents (``plane`` -2 and
-1). There are as many planes as the tokenizer's highest id has bits. Any Spark reader opens it, from any file system that Spark reaches.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from feedcraft.llm.texts import joined, small_batches
from feedcraft.llm.tokens import ENCODED_BYTES, default_tokenizer, encoder, with_end
from feedcraft.llm.wavelet import BLOCK, WaveletMatrix

END_ID = 2
SHARD_BYTES = 16 << 20
DOC_IDS, DOC_TOKENS = -2, -1
SCHEMA = "shard long, plane int, block long, ones long, tokens long, bits binary"


def _id_bits(tokenizer: str) -> int:
    """Bits that hold every id of a tokenizer."""
    return max(END_ID, *encoder(tokenizer).tokenizer.get_vocab().values()).bit_length()


def _shard_rows(shard: int, doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray, bits: int) -> Iterator[pa.RecordBatch]:
    matrix = WaveletMatrix.of(ids, bits)
    rows = [(DOC_IDS, 0, 0, doc_ids.astype("<i8").tobytes()), (DOC_TOKENS, 0, 0, counts.astype("<i8").tobytes())]
    for level, (plane, ones) in enumerate(zip(matrix.planes, matrix.ones, strict=True)):
        rows += [(level, k, int(ones[k]), plane[k * BLOCK // 8 : (k + 1) * BLOCK // 8].tobytes()) for k in range(len(ones) - 1)]
    plane, block, ones, packed = zip(*rows, strict=True)
    yield pa.RecordBatch.from_pydict({
        "shard": pa.array([shard] * len(rows), pa.int64()), "plane": pa.array(plane, pa.int32()), "block": pa.array(block, pa.int64()),
        "ones": pa.array(ones, pa.int64()), "tokens": pa.array([len(ids)] * len(rows), pa.int64()), "bits": pa.array(packed, pa.binary()),
    })


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Encode all texts and write them to ``path`` in ascending ``doc_id`` order.

    Each document's ids are followed by the end id; a null text is empty. Rows
    without a ``doc_id`` are left out, and repeated rows are written as often as
    they occur. Files hold about 16 MB of text each, or one longer document.
    """
    tokenizer = tokenizer or default_tokenizer()
    small_batches(docs.sparkSession)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, counts, tokens = [], [], []
        bits = _id_bits(tokenizer)
        for piece in joined(batches, ENCODED_BYTES):
            ids, per_text, _ = encoder(tokenizer).encode(piece.column("text"))
            ids, per_text = with_end(ids, per_text, END_ID)
            doc_ids.append(piece.column("doc_id").to_numpy())
            counts.append(per_text)
            tokens.append(ids.astype(np.uint16 if bits <= 16 else np.uint32))
        if tokens:
            yield from _shard_rows(TaskContext.get().partitionId(), np.concatenate(doc_ids), np.concatenate(counts), np.concatenate(tokens), bits)

    (
        docs.where("doc_id is not null").select("doc_id", "text")
        .repartitionByRange(int(total // SHARD_BYTES) + 1, "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(encode, SCHEMA)
        .write.option("compression", "zstd").parquet(path)
    )


def open_file(content: bytes) -> tuple[int, np.ndarray, np.ndarray, WaveletMatrix] | None:
    """Shard number, document ids, their token counts and the matrix of one file; None if it is empty."""
    rows = pq.read_table(io.BytesIO(content)).to_pandas().sort_values(["plane", "block"])
    if not len(rows):
        return None
    of = {p: part for p, part in rows.groupby("plane")}
    n = int(rows["tokens"].iat[0])
    planes = [np.frombuffer(b"".join(of[p]["bits"]), np.uint8) for p in range(max(of) + 1)]
    ones = [np.append(of[p]["ones"], np.bitwise_count(plane).sum(dtype=np.int64)) for p, plane in enumerate(planes)]
    doc_ids, counts = (np.frombuffer(of[p]["bits"].iat[0], "<i8") for p in (DOC_IDS, DOC_TOKENS))
    return int(rows["shard"].iat[0]), doc_ids, counts, WaveletMatrix(n, planes, ones)


def _files(spark: SparkSession, path: str) -> DataFrame:
    """One row per token file, with its bytes; a file is never split."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path).select("content")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the files: ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.
    """

    def decode(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in frames:
            for content in batch.column("content"):
                if not (found := open_file(content.as_py())):
                    continue
                shard, doc_ids, counts, matrix = found
                ids, ends = matrix.ids().astype("<u4"), np.cumsum(counts)
                for at in range(0, len(doc_ids), 1000):
                    to = min(at + 1000, len(doc_ids))
                    edges = np.concatenate([[ends[at] - counts[at]], ends[at:to]])
                    yield pa.RecordBatch.from_pydict({
                        "shard": np.full(to - at, shard), "doc_id": doc_ids[at:to], "in_shard": edges[:-1], "n_tokens": counts[at:to],
                        "ids": pa.array([ids[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary()),
                    })

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")  # a row is a whole file
    sizes = spark.read.schema(SCHEMA).parquet(path).where(f"plane = {DOC_IDS}").select("shard", "tokens")
    before = sizes.select("shard", (F.sum("tokens").over(W.orderBy("shard")) - F.col("tokens")).alias("before"))
    docs = _files(spark, path).mapInArrow(decode, "shard long, doc_id long, in_shard long, n_tokens long, ids binary")
    return docs.join(F.broadcast(before), "shard").select("doc_id", (F.col("before") + F.col("in_shard")).alias("start"), "n_tokens", "ids")


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every occurrence of an id: ``doc_id`` and ``place`` in the document, found without unpacking the files."""

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for content in frame["content"]:
                if found := open_file(content):
                    _, doc_ids, counts, matrix = found
                    places = np.array([matrix.find(token, k) for k in range(matrix.count(token))], np.int64)
                    ends = np.cumsum(counts)
                    doc = np.searchsorted(ends, places, side="right")
                    yield pd.DataFrame({"doc_id": doc_ids[doc], "place": places - (ends - counts)[doc]})

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    return _files(spark, path).mapInPandas(search, "doc_id long, place long")
