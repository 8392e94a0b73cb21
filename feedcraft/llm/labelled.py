"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_LABELS = 20_000


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A fixed fifth of all documents, kept from training to measure a model on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, max_rows: int = MAX_LABELS) -> DataFrame:
    """Texts with their label, of at most ``max_rows`` labelled documents outside the held-out fifth.

    The sample is the same in every run. Only ids and labels are broadcast, and
    their number is bounded. Rows with a null id, label or text are left out.
    """
    chosen = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out()).groupBy("doc_id").agg(F.max(label).cast("int").alias("_label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("_label").alias("label"))
