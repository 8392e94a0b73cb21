"""A shop's own listing rules, given as data and checked in one pass over the catalog."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A product breaks the rule if ``condition``, a SQL expression on its listing, is true; NULL is not true."""

    code: str
    severity: str
    condition: str


def _broken(rules: Sequence[Rule]) -> Column:
    codes = [r.code for r in rules]
    if len(set(codes)) < len(codes):
        raise ValueError(f"two rules have the same code: {sorted(codes)}")
    found = [F.when(F.expr(r.condition), F.struct(F.lit(r.code).alias("code"), F.lit(r.severity).alias("severity"))) for r in rules]
    return F.array_compact(F.array(*found)) if found else F.array().cast("array<struct<code:string,severity:string>>")


def broken_rules(listings: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``product_id``, ``code`` and ``severity`` for each product and rule that it breaks."""
    return listings.select("product_id", F.inline(_broken(rules)))


def products_per_rule(listings: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``code``, ``severity`` and the number of ``products`` that break each rule, zero included."""
    known = listings.sparkSession.createDataFrame([(r.code, r.severity) for r in rules], "code string, severity string")
    counts = broken_rules(listings, rules).groupBy("code").agg(F.count(F.lit(1)).alias("products"))
    return known.join(counts, "code", "left").fillna(0, ["products"])
