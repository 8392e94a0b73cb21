"""Matching offers to catalog products, and the stock that results.

All four match modes run as one equi-join on ``(match_by, key)`` against a
key table: the catalog unpivoted to ``('sku'|'model'|'ean', key, product_id)``
plus the legacy path ``('old_sku', old code, product_id)`` resolved through
the old shop's model. Blank keys are removed on both sides before the join,
so NULL/blank keys never form a hot partition. AQE's skew-join handling
splits any key that still turns out hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedcraft.functions.numbers import MONEY
from feedcraft.functions.text import trimmed_or_null

DIRECT_MODES = ["sku", "model", "ean"]


def catalog_keys(catalog_product: DataFrame, legacy_sku: DataFrame | None = None) -> DataFrame:
    """Distinct (match_by, key, product_id) over all catalog products, any status."""
    direct = catalog_product.select(
        "product_id",
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("match_by"), trimmed_or_null(F.col(m)).alias("key")) for m in DIRECT_MODES
        ])).alias("k"),
    ).select("k.match_by", "k.key", "product_id").where(F.col("key").isNotNull())
    if legacy_sku is None:
        return direct
    models = direct.where(F.col("match_by") == "model").select(F.col("key").alias("model"), "product_id")
    legacy = (
        legacy_sku.select("old_sku", trimmed_or_null(F.col("model")).alias("model"))
        .where(F.col("model").isNotNull() & (F.col("old_sku") != "") & F.col("old_sku").isNotNull())
        .join(models, "model")
        .select(F.lit("old_sku").alias("match_by"), F.col("old_sku").alias("key"), "product_id")
    )
    return direct.unionByName(legacy).distinct()


def key_matches(offers: DataFrame, keys: DataFrame) -> DataFrame:
    """One row per offer and matched product with ``n_matches`` per offer.

    ``n_matches`` is the number of products sharing the key, counted on the
    key table: the window is partitioned by the join key, so it reuses the
    join's shuffle instead of adding one.
    """
    counted = keys.withColumn("n_matches", F.count(F.lit(1)).over(Window.partitionBy("match_by", "key")))
    return offers.where(F.col("key").isNotNull()).join(counted, ["match_by", "key"])


def match_direct(offers: DataFrame, keys: DataFrame) -> DataFrame:
    return key_matches(offers.where(F.col("match_by").isin(DIRECT_MODES)), keys).select(
        "file", "line_no", "feed", "match_by", "key", "product_id", F.col("n_matches").cast("bigint")
    )


def match_via_legacy(offers: DataFrame, keys: DataFrame) -> DataFrame:
    return key_matches(offers.where(F.col("match_by") == "old_sku"), keys).select(
        "file", "line_no", "feed", "key", "product_id", F.col("n_matches").cast("bigint")
    )


def matched_key_summary(keys: DataFrame) -> DataFrame:
    """Distinct (match_by, key) with the number of products behind it."""
    return keys.groupBy("match_by", "key").agg(F.count(F.lit(1)).alias("n_matches"))


def unmatched_offers(offers: DataFrame, keys: DataFrame) -> DataFrame:
    """Offers reaching no product: blank key or no key match (an anti-join)."""
    blank = offers.where(F.col("key").isNull()).withColumn("reason", F.lit("blank_key"))
    missing = (
        offers.where(F.col("key").isNotNull())
        .join(keys.select("match_by", "key"), ["match_by", "key"], "left_anti")
        .withColumn("reason", F.lit("no_match"))
    )
    return blank.unionByName(missing).select("file", "line_no", "feed", "key", "name", "brand", "price", "reason")


def supplier_stock(offers: DataFrame, keys: DataFrame) -> DataFrame:
    """One row per (product_id, warehouse_id, feed); the last row, by (file, line_no), wins."""
    matched = key_matches(offers, keys)
    last = F.max_by(
        F.struct("quantity", "quantity_raw", "price", "snapshot_ts"), F.struct("file", "line_no")
    )
    return (
        matched.groupBy("product_id", "warehouse_id", "feed")
        .agg(last.alias("v"))
        .select("product_id", "warehouse_id", "feed", "v.quantity", "v.quantity_raw",
                F.col("v.price").cast(MONEY).alias("price"), "v.snapshot_ts")
    )


def warehouse_stock(stock: DataFrame, mode: str = "max") -> DataFrame:
    if mode not in ("max", "sum"):
        raise ValueError(f"unknown mode {mode!r}")
    qty = F.max("quantity") if mode == "max" else F.sum("quantity")
    return stock.groupBy("product_id", "warehouse_id").agg(
        qty.cast("bigint").alias("quantity"), F.count(F.lit(1)).alias("feeds")
    )


def match_coverage(offers: DataFrame, keys: DataFrame, feed_config: DataFrame) -> DataFrame:
    """Per enabled feed: offers, matched, blank keys, multi-matches and percent matched; zeros for a feed without offers."""
    summary = matched_key_summary(keys)
    tagged = offers.join(summary, ["match_by", "key"], "left")
    per = tagged.groupBy("feed", "match_by").agg(
        F.count(F.lit(1)).alias("offers"),
        F.count_if(F.col("n_matches").isNotNull()).alias("matched"),
        F.count_if(F.col("key").isNull()).alias("blank_keys"),
        F.count_if(F.col("n_matches") > 1).alias("multi"),
    )
    enabled = feed_config.where("enabled").select(F.col("name").alias("feed"), "match_by")
    per = enabled.join(per.drop("match_by"), "feed", "left").fillna(0, ["offers", "matched", "blank_keys", "multi"])
    a = F.col("matched") * 2000 + F.col("offers")
    b = F.col("offers") * 2
    pct = F.when(F.col("offers") == 0, F.lit(0.0)).otherwise(((a - a % b) / b).cast("bigint") / 10.0)
    return per.select("feed", "match_by", "offers", "matched", "blank_keys", "multi", pct.alias("pct_matched"))
