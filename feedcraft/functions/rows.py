"""Row-level helpers over whole DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, for tables whose rows with equal keys are copies.

    Any one of the copies is kept whole (its columns are taken together). The
    aggregation combines map-side before the shuffle, so repeated deliveries
    cost little network. Written as an explicit aggregation rather than a
    subset ``dropDuplicates``, whose rewrite some downstream set operations
    (``exceptAll``) fail to plan in Spark 4.1.
    """
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    return df.groupBy(*keys).agg(F.any_value(F.struct(*rest)).alias("_row")).select(
        *[F.col(k) if k in keys else F.col(f"_row.{k}").alias(k) for k in df.columns])
