"""Supplier feed jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``run_stock_import`` is the full import: it reads the registry, rejects
feeds with missing headers, quarantines unmatched offers, writes the stock
table partitioned by feed and returns per-feed counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcraft.operators import feeds as FD
from feedcraft.operators import matching as M
from feedcraft.operators import similar_names as SN
from feedcraft.sources.registry import scan_feed_registry as _registry
from feedcraft.sources.tables import Tables

FEED_ROW_COLUMNS = ["feed", "file", "line_no", "snapshot_ts", "landed_at", "fields"]
CATALOG_KEY_COLUMNS = ["product_id", "sku", "model", "ean"]


def _t(spark, tables_dir):
    return Tables(spark, tables_dir)


def _offers(spark, tables_dir, latest_only=False) -> DataFrame:
    t = _t(spark, tables_dir)
    return FD.normalize_feed_rows(t("feed_row", *FEED_ROW_COLUMNS), t("feed_config"), latest_only)


def _keys(spark, tables_dir, legacy=True) -> DataFrame:
    t = _t(spark, tables_dir)
    return M.catalog_keys(t("catalog_product", *CATALOG_KEY_COLUMNS), t("legacy_sku") if legacy else None)


def scan_feed_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _registry(_t(spark, tables_dir)("feed_config"))


def normalize_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _offers(spark, tables_dir).select(*FD.OFFER_COLUMNS)


def rejected_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return FD.rejected_feeds(t("feed_row", "feed", "fields"), t("feed_config"))


def match_direct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.match_direct(_offers(spark, tables_dir), _keys(spark, tables_dir, legacy=False))


def match_via_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.match_via_legacy(_offers(spark, tables_dir), _keys(spark, tables_dir))


def unmatched_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.unmatched_offers(_offers(spark, tables_dir), _keys(spark, tables_dir))


def suggest_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each unmatched offer, the catalog product whose name shares most words with the offer's."""
    t = _t(spark, tables_dir)
    texts = t("product_text", "product_id", "language_id", "name")
    return SN.suggest_matches(unmatched_offers(spark, tables_dir), t("catalog_product", "product_id"), texts)


def import_supplier_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.supplier_stock(_offers(spark, tables_dir, latest_only=True), _keys(spark, tables_dir))


def warehouse_stock(spark: SparkSession, tables_dir: str, mode: str = "max") -> DataFrame:
    return M.warehouse_stock(import_supplier_stock(spark, tables_dir), mode)


def match_coverage_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.match_coverage(_offers(spark, tables_dir, latest_only=True), _keys(spark, tables_dir), _t(spark, tables_dir)("feed_config"))


def feed_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return FD.feed_stats(t("feed_row", *FEED_ROW_COLUMNS), t("feed_config"))


def profile_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.profile_feed_files(_t(spark, tables_dir)("feed_row", *FEED_ROW_COLUMNS))


def suggest_column_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return FD.suggest_column_roles(t("feed_row", *FEED_ROW_COLUMNS), t("feed_config"))


def net_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.net_prices(_offers(spark, tables_dir), _t(spark, tables_dir)("feed_config"))


def late_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.late_snapshots(_t(spark, tables_dir)("feed_row", "feed", "snapshot_ts", "landed_at"))


def stock_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.stock_changes(_offers(spark, tables_dir))


def normalize_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return FD.normalize_quantities(t("feed_row", *FEED_ROW_COLUMNS), t("feed_config"))


def stock_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return FD.stock_from_text(t("feed_row", *FEED_ROW_COLUMNS), t("feed_config"))


def normalize_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return FD.normalize_prices(t("feed_row", *FEED_ROW_COLUMNS), t("feed_config"))


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return FD.clean_text(t("feed_row", *FEED_ROW_COLUMNS), t("feed_config"))


def run_stock_import(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Import every enabled feed's latest snapshot and write the results.

    Writes ``stock`` (partitioned by feed), ``rejected_feeds``,
    ``quarantine`` (offers with blank or unmatched keys, with reason) and
    ``feed_counts``. The offers are written once to a work table under
    ``out_dir`` and re-read, which cuts the lineage so a lost executor does
    not recompute the scan and dedup.
    """
    t = _t(spark, tables_dir)
    feed_row = t("feed_row", *FEED_ROW_COLUMNS)
    cfg = t("feed_config")
    FD.rejected_feeds(feed_row.select("feed", "fields"), cfg).write.mode("overwrite").parquet(f"{out_dir}/rejected_feeds")
    work = f"{out_dir}/_offers"
    FD.normalize_feed_rows(feed_row, cfg, latest_only=True).write.mode("overwrite").parquet(work)
    offers = spark.read.parquet(work)
    keys = _keys(spark, tables_dir)
    stock = M.supplier_stock(offers, keys)
    stock.write.mode("overwrite").partitionBy("feed").parquet(f"{out_dir}/stock")
    M.unmatched_offers(offers, keys).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    # Rows read: counted per snapshot first (a map-side partial count), so only
    # one small row per snapshot meets the newest-snapshot table.
    per_snapshot = feed_row.groupBy("feed", "snapshot_ts").agg(F.count(F.lit(1)).alias("rows_read"))
    read = per_snapshot.join(FD.latest_snapshots(per_snapshot), ["feed", "snapshot_ts"], "left_semi").select(
        "feed", "rows_read")
    kept = offers.groupBy("feed").agg(F.count_if(F.col("key").isNotNull()).alias("kept"))
    matched = M.key_matches(offers, keys).select("feed", "file", "line_no").distinct().groupBy("feed").agg(
        F.count(F.lit(1)).alias("matched"))
    counts = (read.join(kept, "feed", "left").join(matched, "feed", "left")
              .na.fill(0, ["kept", "matched"]))
    counts.write.mode("overwrite").parquet(f"{out_dir}/feed_counts")
    return spark.read.parquet(f"{out_dir}/feed_counts")
