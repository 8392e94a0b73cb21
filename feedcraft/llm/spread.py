"""Joins in which one key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more than one in so many of all rows is dealt over several tasks.
SHARES = 1000


def spread_join(rows: DataFrame, facts: DataFrame, key: str, counts: DataFrame) -> DataFrame:
    """Inner join of ``rows`` with the one row per key in ``facts``.

    ``counts`` is a written table that tells the number ``n`` of rows for each key. Fewer than
    ``SHARES`` keys can have more than their share; they are broadcast, their rows are dealt
    over parts of about one share each, and their facts are copied to each part.
    """
    total = counts.agg(F.sum("n")).first()[0] or 1
    parts = F.ceil(F.col("n") * SHARES / F.lit(total)).cast("int")
    frequent = F.broadcast(counts.select(key, parts.alias("_parts")).where("_parts > 1"))
    number = F.coalesce("_parts", F.lit(1))
    left = rows.join(frequent, key, "left").withColumn("_part", F.pmod(F.xxhash64(*rows.columns), number).cast("int")).drop("_parts")
    right = facts.join(frequent, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), number - 1))).drop("_parts")
    return left.join(right, [key, "_part"]).drop("_part")
