"""Listings of landed files (names only; contents are not read)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """One row per file under ``root`` matching ``glob``: ``path`` and ``rel`` (path below ``root``).

    Uses the binary-file source with only the path selected, so file contents
    are never read; the listing itself is distributed by Spark's file index.
    """
    df = (spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
          .load(root).select("path"))
    base = root.rstrip("/").split("://", 1)[-1]
    return df.select("path", F.regexp_extract("path", r"^(?:[a-z]+:)?/*" + _escape(base.lstrip("/")) + r"/(.*)$", 1)
                     .alias("rel"))


def _escape(s: str) -> str:
    out = []
    for ch in s:
        out.append("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch)
    return "".join(out)
