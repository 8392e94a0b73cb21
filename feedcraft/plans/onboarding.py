"""Onboarding jobs: unmatched dealer-feed products → planned catalog inserts.

Query functions take ``(spark, tables_dir)``. ``plan_onboarding`` works on
DataFrames so a plan can run against any catalog snapshot, and
``run_onboarding`` writes the six change tables and, when committing, a new
catalog snapshot; a second run against that snapshot plans nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcraft.functions.ranking import global_row_number
from feedcraft.operators import changes as CH
from feedcraft.operators import feeds as FD
from feedcraft.operators import matching as M
from feedcraft.operators import products as PR
from feedcraft.plans.product_records import SHEET_PRODUCTS_SQL
from feedcraft.session import ensure_checkpoint_dir
from feedcraft.sources.tables import Tables

FEED_ROW_COLUMNS = ["feed", "file", "line_no", "snapshot_ts", "landed_at", "fields"]


def _t(spark, d):
    return Tables(spark, d)


def _staged_all(spark, d) -> DataFrame:
    dealer = PR.dealer_rows(_t(spark, d)("feed_row", *FEED_ROW_COLUMNS))
    return CH.prepare_products(PR.products_from_feed(PR.select_brand_rows(dealer)))


def prepare_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _staged_all(spark, tables_dir).select(
        "file", "line_no", "sku", "model", "name", "price", "quantity", "meta_title", "meta_description",
        F.col("status").cast("int"), F.col("stock_status_id").cast("int"))


def new_products(spark: SparkSession, tables_dir: str, limit: int = 0) -> DataFrame:
    catalog = _t(spark, tables_dir)("catalog_product", "sku")
    return CH.new_products(_staged_all(spark, tables_dir), catalog, limit).select("sku", "file", "line_no", "name")


def _max_id(df: DataFrame, col: str) -> int:
    row = df.agg(F.max(col).alias("m")).first()
    return int(row["m"] or 0)


def max_id(df: DataFrame, col: str) -> Column:
    """The table's largest id (0 when empty) as a scalar subquery, computed inside the plan."""
    return df.agg(F.coalesce(F.max(col), F.lit(0)).cast("bigint").alias("m")).scalar()


def resolve_manufacturers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    maker = t("maker", "manufacturer_id", "name")
    rows = CH.new_products(_staged_all(spark, tables_dir), t("catalog_product", "sku"))
    return CH.resolve_manufacturers(rows, maker, max_id(maker, "manufacturer_id"))


def assign_unique_slugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    rows = CH.new_products(_staged_all(spark, tables_dir), t("catalog_product", "sku"))
    return CH.assign_unique_slugs(rows, t("url_alias", "keyword")).select("sku", "slug", "clash")


def plan_onboarding(feed_row: DataFrame, feed_config: DataFrame, catalog_product: DataFrame, legacy_sku: DataFrame,
                    url_alias: DataFrame, maker: DataFrame, limit: int = 0) -> tuple[DataFrame, DataFrame]:
    """(product plan, resolved brands) for unmatched dealer offers of feeds with a brand role."""
    offers = FD.normalize_feed_rows(feed_row, feed_config)
    keys = M.catalog_keys(catalog_product.select("product_id", "sku", "model", "ean"), legacy_sku)
    branded = FD.feed_settings(feed_config).where(F.col("brand_header").isNotNull()).select("feed")
    unmatched = M.unmatched_offers(offers.join(branded, "feed", "left_semi"), keys).select("file", "line_no")
    dealer = PR.dealer_rows(feed_row).join(unmatched, ["file", "line_no"], "left_semi")
    staged = CH.prepare_products(PR.products_from_feed(PR.select_brand_rows(dealer)))
    # The new rows feed three branches (brands, slugs, plan); a reliable
    # checkpoint in the session's shared checkpoint folder computes them once
    # and survives executor loss.
    ensure_checkpoint_dir(feed_row.sparkSession)
    rows = CH.new_products(staged, catalog_product, limit).checkpoint()
    brands = CH.resolve_manufacturers(rows, maker, max_id(maker, "manufacturer_id"))
    slugs = CH.assign_unique_slugs(rows, url_alias)
    plan = CH.plan_inserts(rows, brands, slugs, max_id(catalog_product, "product_id"))
    return plan, brands


def onboard_new_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    plan, _ = plan_onboarding(t("feed_row", *FEED_ROW_COLUMNS), t("feed_config"), t("catalog_product"),
                              t("legacy_sku"), t("url_alias"), t("maker"))
    return plan.select("product_id", "sku", "model", "name", "price", "quantity", "manufacturer_id", "keyword",
                       "status", "stock_status_id")


def run_onboarding(spark: SparkSession, tables_dir: str, out_dir: str, commit: bool = False,
                   catalog_dir: str | None = None, run_ts: dt.datetime | None = None) -> int:
    """Plan inserts; write the six change tables (and a new catalog snapshot when committing).

    ``catalog_dir`` points at a catalog snapshot folder, as a committed run writes it, to
    plan against instead of the tables folder.
    Returns the number of planned products. A dry run only writes the plan.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    t = _t(spark, tables_dir)
    cat = _t(spark, catalog_dir) if catalog_dir else t
    plan, brands = plan_onboarding(t("feed_row", *FEED_ROW_COLUMNS), t("feed_config"), cat("catalog_product"),
                                   t("legacy_sku"), cat("url_alias"), cat("maker"))
    plan.write.mode("overwrite").parquet(f"{out_dir}/plan")
    plan = spark.read.parquet(f"{out_dir}/plan")
    n = plan.count()
    if commit:
        write_changes(cat, plan, brands, out_dir, run_ts)
    return n


def write_changes(catalog: Tables, plan: DataFrame, brands: DataFrame, out_dir: str, run_ts: dt.datetime) -> None:
    """Write a plan's six change tables, then a new catalog snapshot that holds them."""
    for name, df in CH.change_tables(plan, brands, run_ts).items():
        df.write.mode("overwrite").parquet(f"{out_dir}/changes/{name}")

    def change(name: str) -> DataFrame:
        return catalog.spark.read.parquet(f"{out_dir}/changes/{name}")

    alias = catalog("url_alias")
    slugs = global_row_number(change("slug"), ["query"], "seo_url_id", start=_max_id(alias, "seo_url_id") + 1)
    snapshot = {
        "catalog_product": CH.commit_snapshot(catalog("catalog_product"), change("product"), "product_id"),
        "product_text": _appended(catalog("product_text"), change("description")),
        "product_image": _appended(catalog("product_image"), change("image")),
        "url_alias": _appended(alias, slugs),
        "maker": _appended(catalog("maker"), change("manufacturer")),
    }
    for name, df in snapshot.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/catalog/{name}.parquet")


def _appended(table: DataFrame, rows: DataFrame) -> DataFrame:
    return table.unionByName(rows.select(*[F.col(f.name).cast(f.dataType) for f in table.schema]))


def explode_gallery(spark: SparkSession, tables_dir: str) -> DataFrame:
    from feedcraft.plans.product_records import products_from_sheets

    return CH.explode_gallery(products_from_sheets(spark, tables_dir))


# Reference SQL (DuckDB): main image and gallery rows of the first sheet record per SKU.
GALLERY_ROWS_SQL = f"""
WITH p AS ({SHEET_PRODUCTS_SQL}),
first AS (SELECT sku, [image_1, image_2, image_3] AS slots FROM p
          QUALIFY row_number() OVER (PARTITION BY sku ORDER BY file, row_no) = 1),
kept AS (SELECT sku, list_filter(slots, lambda x: coalesce(trim(x), '') <> '') AS l FROM first)
SELECT sku, CAST(unnest(range(0, len(l))) AS INTEGER) AS sort_order, unnest(l) AS image,
       unnest(range(0, len(l))) = 0 AS is_main
FROM kept
"""
