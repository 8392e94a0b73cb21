"""Balanced shards by vector bin packing.

Groups of equal texts are placed one after another, each in the shard where the
dot product of its needs (bytes, words, rows) with the shard's residual capacity
is highest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from feedcraft.llm.texts import WORD_PATTERN, materialize

SHARDS = 8
# Small groups are placed in this many bundles; a group above 1/LARGE of a shard is placed by itself.
BUNDLES = 8192
LARGE = 64
SLOT_ROWS = 50_000
# Bytes count most: shards are read and stored by the byte.
WEIGHTS = np.array([1.0, 0.05, 0.05])


def place(needs: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each unit; ``needs`` has a row per unit: bytes, words and rows."""
    share = needs / np.maximum(needs.sum(axis=0), 1)
    residual = np.full((shards, needs.shape[1]), 1 / shards)
    out = np.zeros(len(needs), np.int64)
    for u in np.lexsort((np.arange(len(needs)), -share[:, 0])):
        out[u] = np.argmax(residual @ (share[u] * WEIGHTS))
        residual[out[u]] -= share[u]
    return out


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Give every row a shard and a slot in it, such that shards hold about equally many bytes.

    Returns the columns of ``docs`` with ``shard`` (from 0), ``slot`` (gapless from
    0 in each shard) and ``size`` (UTF-8 bytes of ``text`` plus one separator; a
    null text is empty). Columns of these names are replaced. Equal texts go to
    one shard, unless they hold more bytes than a shard does; such a group is
    split by ``doc_id`` into as few pieces as fit. Null ids and repeated rows are ordinary
    rows.

    What the placing step sees is bounded: small groups are bundled by hash.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    words = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    key, row = F.xxhash64("text"), F.xxhash64("doc_id")
    needs = materialize(docs.select(key.alias("key"), row.alias("row"), size.alias("size"), words.alias("words")), "needs")

    sums = [F.sum("size").alias("size"), F.sum("words").alias("words"), F.count("*").alias("rows")]
    total = needs.agg(*sums).first()
    part = F.greatest(*[F.col(c) / F.lit(max(total[c] or 0, 1)) for c in ("size", "words", "rows")]) * shards * LARGE
    pieces = F.ceil(F.col("size") * shards / F.lit(max(total["size"] or 0, 1)))
    # At most 3 * shards * LARGE groups can be this large.
    large = {r["key"]: r["pieces"] for r in needs.groupBy("key").agg(*sums).where(part > 1).select("key", pieces.cast("int").alias("pieces")).collect()}
    spark = docs.sparkSession
    pieces = F.broadcast(spark.createDataFrame(list(large.items()), "_key long, _pieces int"))

    def unit(key: F.Column, row: F.Column) -> F.Column:
        return F.when(F.col("_pieces").isNull(), F.pmod(key, F.lit(BUNDLES))).otherwise(F.xxhash64(key, F.pmod(row, F.col("_pieces"))))

    units = needs.join(pieces, F.col("key") == F.col("_key"), "left").groupBy(unit(F.col("key"), F.col("row")).alias("unit")).agg(*sums).orderBy("unit").collect()
    where = place(np.array([[u["size"], u["words"], u["rows"]] for u in units], np.float64).reshape(-1, 3), shards)
    placed = F.broadcast(spark.createDataFrame([(u["unit"], int(s)) for u, s in zip(units, where, strict=True)], "_unit long, shard int"))

    groups = max(1, -(-(total["rows"] or 0) // (SLOT_ROWS * shards)))
    kept = docs.drop("shard", "slot", "size")
    rows = (
        kept.withColumns({"size": size, "_text": key, "_row": row})
        .join(pieces, F.col("_text") == F.col("_key"), "left")
        .withColumn("_unit", unit(F.col("_text"), F.col("_row")))
        .join(placed, "_unit")
        .withColumn("_part", F.pmod(F.col("_row"), F.lit(groups)))
    )
    counted = (
        needs.join(pieces, F.col("key") == F.col("_key"), "left")
        .withColumn("_unit", unit(F.col("key"), F.col("row")))
        .join(placed, "_unit")
        .groupBy("shard", F.pmod("row", F.lit(groups)).alias("_part"))
        .agg(F.count("*").alias("n"))
    )
    before = counted.select("shard", "_part", (F.sum("n").over(W.partitionBy("shard").orderBy("_part")) - F.col("n")).alias("_before"))
    slot = F.row_number().over(W.partitionBy("shard", "_part").orderBy("_row", "_text")) - 1
    return rows.withColumn("_in_part", slot).join(before, ["shard", "_part"]).withColumn("slot", F.col("_before") + F.col("_in_part")).select(*kept.columns, "shard", "slot", "size")
