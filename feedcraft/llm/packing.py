"""Packing documents into sequences of a fixed length, in the order they come.

Sequences are cut at ends of documents or sentences where that costs little. The
cuts minimise padding plus a penalty for each cut inside a document, by dynamic
programming over the possible cuts.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from feedcraft.llm.texts import joined, small_batches
from feedcraft.llm.tokens import ENCODED_BYTES, default_tokenizer, encoder, with_end

LENGTH = 4096
END_ID = 2
# What a cut costs, in tokens of padding.
SENTENCE_CUT, INNER_CUT = 2.0, 12.0
# Inside a sentence a cut is possible every so many tokens.
GRID = 16
BLOCK = 1 << 20


def choose_cuts(places: np.ndarray, costs: np.ndarray, length: int = LENGTH) -> list[int]:
    """Cut a stream at some of ``places`` so that padding plus the costs of the cuts is least.

    ``places`` ascend from 0 to the stream's end and lie at most ``length``
    apart. Returns the chosen places from 0 to the beginning of the last
    sequence, which may be short and whose padding does not count.

    With ``cost[j] = min(cost[i] + length - (p[j] - p[i])) + costs[j]``, the best
    ``i`` is the least ``cost[i] + p[i]`` in a sliding window; a queue in ascending
    order keeps it at its head.
    """
    at, cut = places.tolist(), costs.tolist()
    total, previous = [0.0] * len(at), [0] * len(at)
    queue: deque[tuple[float, int]] = deque([(0.0, 0)])
    for j in range(1, len(at)):
        p = at[j]
        while at[queue[0][1]] < p - length:
            queue.popleft()
        least, i = queue[0]
        previous[j] = i
        total[j] = least + length - p + cut[j]
        key = total[j] + p
        while queue and queue[-1][0] > key:
            queue.pop()
        queue.append((key, j))
    first = int(np.searchsorted(places, at[-1] - length))
    j = min(range(first, len(at) - 1), key=total.__getitem__, default=0)
    out = [at[j]]
    while j:
        j = previous[j]
        out.append(at[j])
    return out[::-1]


def tail_lengths(n: int) -> list[int]:
    """Powers of two that add up to what is left at the end of a stream, so that it needs no padding."""
    return [1 << k for k in range(n.bit_length() - 1, -1, -1) if n >> k & 1]


class _Stream:
    """Documents of one task as one run of ids, packed as they come."""

    def __init__(self, task: int, length: int):
        self.sequence, self.length = task << 32, length
        self.ids = np.zeros(0, np.uint32)
        # Of each document that has ids in the stream: id, length, and where it begins (before 0 if partly packed).
        self.docs: list[tuple[int | None, int, int]] = []
        self.stops = np.zeros(0, np.int64)

    def add(self, doc_ids: list, ids: np.ndarray, counts: np.ndarray, stops: np.ndarray) -> None:
        begins = len(self.ids) + np.cumsum(counts) - counts
        self.docs += zip(doc_ids, counts.tolist(), begins.tolist(), strict=True)
        self.stops = np.concatenate([self.stops, stops + len(self.ids)])
        self.ids = np.concatenate([self.ids, ids])

    def pack(self, last: bool) -> pa.RecordBatch | None:
        n = len(self.ids)
        if not n:
            return None
        begins = np.array([b for _, _, b in self.docs])
        ends = np.append(begins[1:], n)
        places = np.unique(np.concatenate([[0, n], ends, self.stops, np.arange(0, n, GRID)]))
        costs = np.full(len(places), INNER_CUT)
        costs[np.isin(places, self.stops)] = SENTENCE_CUT
        costs[np.isin(places, ends)] = 0
        cuts = choose_cuts(places, costs, self.length)
        if last:
            cuts += np.cumsum([cuts[-1], *tail_lengths(n - cuts[-1])]).tolist()[1:]
        if len(cuts) < 2:
            return None
        return self._emit(np.array(cuts), begins)

    def _emit(self, cuts: np.ndarray, begins: np.ndarray) -> pa.RecordBatch:
        end = cuts[-1]
        starts = np.unique(np.concatenate([cuts[:-1], begins[(begins > 0) & (begins < end)]]))
        doc = np.searchsorted(begins, starts, side="right") - 1
        sequence = np.searchsorted(cuts, starts, side="right") - 1
        edges = np.append(starts, end)
        offsets = pa.py_buffer((edges * 4).astype(np.int32))
        ids = pa.Array.from_buffers(pa.binary(), len(starts), [None, offsets, pa.py_buffer(self.ids[:end].astype("<u4"))])
        out = pa.RecordBatch.from_pydict({
            "doc_id": pa.array([self.docs[d][0] for d in doc], pa.int64()), "start": starts - begins[doc], "length": np.diff(edges), "ids": ids,
            "doc_tokens": np.array([self.docs[d][1] for d in doc], np.int64), "sequence_id": self.sequence + sequence, "offset": starts - cuts[sequence],
        })
        self.sequence += len(cuts) - 1
        kept = int(np.searchsorted(begins, end, side="right")) - 1 if end < len(self.ids) else len(begins)
        self.docs = [(d, n, b - int(end)) for d, n, b in self.docs[kept:]]
        self.stops = self.stops[self.stops > end] - end
        self.ids = self.ids[end:]
        return out


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = LENGTH) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens.

    Returns one row per piece of a document: ``doc_id``, ``start`` (its tokens
    before the piece), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Every token is in
    exactly one piece. A document's ids are followed by the end id; a null text
    is empty. Repeated rows are separate documents, and a null ``doc_id`` stays null.

    Documents stay in the order of the input and never move between tasks. Each
    task's remainder is packed into sequences whose lengths are powers of two.
    """
    tokenizer = tokenizer or default_tokenizer()
    small_batches(docs.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = _Stream(TaskContext.get().partitionId(), length)
        for piece in joined(batches, ENCODED_BYTES):
            ids, counts, stops = encoder(tokenizer).encode(piece.column("text"))
            stops = stops + np.searchsorted(np.cumsum(counts), stops, side="right")  # end ids before them
            ids, counts = with_end(ids, counts, END_ID)
            stream.add(piece.column("doc_id").to_pylist(), ids, counts, stops)
            if len(stream.ids) >= BLOCK and (out := stream.pack(last=False)):
                yield out
        if out := stream.pack(last=True):
            yield out

    return docs.select("doc_id", "text").mapInArrow(
        pack, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
