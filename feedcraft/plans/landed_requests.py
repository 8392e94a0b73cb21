"""Jobs on lists and pages that people or a fetcher hand in: prices, photos, reports and a brand's site."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcraft.functions.slugs import guess_slug
from feedcraft.operators import changes, descriptions, pages, search, sheets
from feedcraft.operators.audit import main_texts
from feedcraft.operators.products import search_terms
from feedcraft.plans.product_records import products_from_sheets
from feedcraft.sources.report_files import report_issues
from feedcraft.sources.tables import Tables

PHOTO_PATTERN = r"/photos/([0-9/]+)/full\.png"


def apply_price_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spec-sheet products with the prices of the override list."""
    listed = Tables(spark, tables_dir)("price_override", "pos", "sku", "price").withColumnRenamed("sku", "key")
    priced = sheets.apply_price_overrides(products_from_sheets(spark, tables_dir), listed)
    return priced.select("file", "row_no", "sku", "price", "price_source")


def attach_image_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spec-sheet products with the photos that landed for their SKUs."""
    photos = Tables(spark, tables_dir)("landed_file", "type", "path").where("type = 'photo'").select(F.col("path").alias("rel"), "path")
    found = sheets.attach_image_files(products_from_sheets(spark, tables_dir), photos)
    return found.select("file", "row_no", "sku", "image_1", "image_2", "image_3", "files_found")


def replace_images(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """The image changes that the landed requests ask for, one row per change."""
    t = Tables(spark, tables_dir)
    planned = changes.replace_images(
        t("catalog_product", "product_id", "sku"), t("product_image", "product_id", "image", "sort_order"), t("image_request", "pos", "sku", "images"),
        run_ts or dt.datetime.now(dt.timezone.utc),
    )
    return changes.image_change_log(planned)


def scan_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every issue in the stored reports of past runs."""
    return report_issues(Tables(spark, tables_dir)("landed_file", "type", "path", "body").where("type = 'report'"))


def _resolved(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Catalog products that were searched for or whose guessed page answered, with the page found for each; and the page fetches."""
    t = Tables(spark, tables_dir)
    fetches = t("brand_page", "url", "term", "status", "body", "fetched_at")
    makers = t("maker", "manufacturer_id", "name").withColumnRenamed("name", "brand")
    named = main_texts(t("product_text")).select("product_id", "name").join(t("catalog_product", "product_id", "manufacturer_id"), "product_id")
    named = named.join(makers, "manufacturer_id", "left").select(F.col("product_id").alias("product_key"), "name", F.coalesce("brand", F.lit("")).alias("brand"))
    terms = named.select("product_key", F.posexplode(search_terms(F.col("name"), F.col("brand"))).alias("p", "term"))
    searched = fetches.where("term is not null").select(F.lit("").alias("site"), "url", "term", "status", "body", "fetched_at")
    asked = terms.join(searched.select("term").distinct(), "term").select("product_key", F.lit("").alias("site"), (F.col("p") + 1).alias("rank"), "term")
    landed = fetches.where("term is null").withColumn("site", F.lit(""))
    guessed = search.guessed_urls(named.select("product_key", guess_slug(F.col("name")).alias("slug")), landed)
    found = search.resolve_product_urls(asked, search.search_links(searched), guessed)
    return named.join(found, "product_key"), landed


def resolve_product_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The brand's page for each catalog product: the first search result that fits, else its guessed URL.

    Products that were searched for without either have a null URL.
    """
    return _resolved(spark, tables_dir)[0].select("product_key", "name", "url", "source", "term_rank")


def products_from_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product records read off the brand's pages, with a reason for each product that has none."""
    resolved, fetches = _resolved(spark, tables_dir)
    records = pages.products_from_pages(resolved.select("product_key", "name", "brand", "url"), fetches, PHOTO_PATTERN)
    return descriptions.describe_from_specs(records).select(
        "product_key", "name", "url", "model", "color", "image_1", "image_2", "image_3",
        F.when(F.col("reject_reason").isNull(), F.col("description")).alias("description"), "reject_reason",
    )
