"""Global ranks and ids without a single-partition window.

A window with no PARTITION BY moves every row into one task. Instead the
rows are range-partitioned on the sort key, numbered within each partition,
and shifted by the row count of all earlier partitions (a table with one row
per partition, broadcast back). The result equals ``row_number() OVER
(ORDER BY key)`` for distinct keys.

Spark picks the limits of the ranges from a sample, which may differ between two
evaluations. The ranged rows are therefore checkpointed, and the numbers and the
counts are taken from the same copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedcraft.session import ensure_checkpoint_dir


def global_row_number(df: DataFrame, order: list[Column | str], name: str = "rank", partitions: int | None = None,
                      start: int | Column = 1) -> DataFrame:
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(n, *cols).withColumn("_pid", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*cols)))
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a tiny table, so this ordered window is cheap.
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    base = start if isinstance(start, Column) else F.lit(start)
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + F.col("_local") + base - 1).cast("bigint"))
        .drop("_pid", "_local", "_off")
    )
