"""Crawled supplier page jobs: each takes ``(spark, tables_dir)``.

``export_crawl_stock`` writes one semicolon stock file per site and returns
per-site counts of rows and of pages that gave no SKU.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcraft.functions.text import strip_ws
from feedcraft.operators import descriptions as DS
from feedcraft.operators import page_profiles as PP
from feedcraft.operators import pages as PG
from feedcraft.operators import sitemaps as SM
from feedcraft.sources.tables import Tables

PAGE_COLUMNS = ["site", "url", "final_url", "status", "body", "fetched_at"]


def _pages(spark, tables_dir) -> DataFrame:
    return Tables(spark, tables_dir)("crawled_page", *PAGE_COLUMNS)


def _profile(name: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return PG.extract_products(_pages(spark, tables_dir), name).select(
            "url", "sku", "name", "quantity", *(["price"] if name == "priced_stock" else [])
        )

    job.__name__ = f"extract_{name}"
    job.__doc__ = f"Stock rows of the sites laid out as '{name}'."
    return job


extract_table_cell = _profile("table_cell")
extract_pattern_sku = _profile("pattern_sku")
extract_icon_stock = _profile("icon_stock")
extract_microdata = _profile("microdata")
extract_delivery_phrase = _profile("delivery_phrase")
extract_first_strong = _profile("first_strong")
extract_labelled_code = _profile("labelled_code")
extract_embedded_json = _profile("embedded_json")
extract_priced_stock = _profile("priced_stock")


def site_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = _pages(spark, tables_dir)
    return PG.detect_site_profiles(pages.where((F.col("status") == 200) & (F.length("body") > 0)))


def crawl_stock_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per supplier site: stock rows its pages give and good pages that gave no SKU."""
    rows = PG.crawl_stock(_pages(spark, tables_dir), keep_empty=True)
    has_sku = F.col("sku").isNotNull() & (F.col("sku") != "")
    return rows.groupBy("site").agg(
        F.count_if(has_sku).alias("rows"), F.count_if(~F.coalesce(has_sku, F.lit(False))).alias("pages_without_sku"))


def crawl_stock_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PG.crawl_stock(_pages(spark, tables_dir)).select("site", "url", "sku", "name", "quantity", "price")


def extract_image_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PG.extract_image_urls(_pages(spark, tables_dir))


def extract_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PG.extract_specs(_pages(spark, tables_dir))


def export_crawl_stock(spark: SparkSession, tables_dir: str, out_dir: str) -> list:
    """Write each site's rows as one semicolon CSV with a header under ``<out_dir>/<kind>/site=<site>/``.

    ``kind`` is ``priced`` for sites whose rows carry a price, else ``plain``.
    Sites with no rows get no folder. Returns, per site (a few rows), the rows
    written and the pages that gave no SKU.
    """
    from feedcraft.sinks.files import write_stock_csv

    rows = PG.crawl_stock(_pages(spark, tables_dir), keep_empty=True).persist()
    try:
        good = rows.where(F.col("sku").isNotNull() & (F.col("sku") != ""))
        write_stock_csv(good, out_dir)
        return rows.groupBy("site").agg(
            F.count_if(F.col("sku").isNotNull() & (F.col("sku") != "")).alias("rows"),
            F.count_if(F.col("sku").isNull() | (F.col("sku") == "")).alias("pages_without_sku"),
        ).collect()
    finally:
        rows.unpersist()


def extract_sitemap_urls(spark: SparkSession, tables_dir: str, mode: str = "default") -> DataFrame:
    """URLs listed in the landed sitemaps (last fetch of each), in document order."""
    pages = _pages(spark, tables_dir)
    docs = PG.newest_fetches_where(pages, SM.is_sitemap(F.col("status"), F.col("body")))
    return SM.sitemap_urls(docs, mode)


def filter_urls(spark: SparkSession, tables_dir: str, blacklist: tuple[str, ...] = (), required: str | None = None,
                suffix: str | None = None) -> DataFrame:
    """Crawl list: sitemap URLs without blacklisted substrings, with optional required parts.

    The defaults are a crawl's defaults: an empty blacklist and no required
    substring or suffix.
    """
    return SM.filter_urls(extract_sitemap_urls(spark, tables_dir), blacklist, required, suffix)


# Reference SQL (DuckDB): default-mode sitemap URLs of the newest sitemap
# fetch of each document URL, 1-based position within the document.
SITEMAP_URLS_SQL = r"""
WITH docs AS (
  SELECT url, body FROM crawled_page
  WHERE status = 200 AND regexp_matches(body, '^\s*(<\?[^>]*\?>\s*)*<(urlset|sitemapindex)[\s/>]')
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) = 1),
entries AS (SELECT url, body, regexp_extract_all(body, '<url>(.*?)</url>', 1) AS ents FROM docs),
locs AS (
  SELECT url, CASE WHEN len(ents) > 0
      THEN list_transform(ents, lambda e: regexp_extract(e, '^\s*<loc>(.*?)</loc>', 1))
      ELSE regexp_extract_all(body, '<loc>(.*?)</loc>', 1) END AS l
  FROM entries)
SELECT url AS sitemap, CAST(unnest(range(1, len(l) + 1)) AS INTEGER) AS pos, trim(unnest(l)) AS loc FROM locs
"""


def product_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest good fetch of each supplier product page, whole (bodies included), with its profile."""
    pages = PG.good_pages(_pages(spark, tables_dir))
    return pages.join(PG.detect_site_profiles(pages), "site")


def describe_from_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Description per supplier product page from its specs, heading, color line and images.

    The brand is the heading's first word and the model the rest of it.
    """
    recs = PG.page_records(PG.supplier_fetches(_pages(spark, tables_dir)))
    heading = strip_ws(F.col("h1"))
    brand = F.substring_index(heading, " ", 1)
    model = F.when(heading.contains(" "), F.expr("substr(h1_t, instr(h1_t, ' ') + 1)")).otherwise(heading)
    rows = recs.withColumn("h1_t", heading).select(
        "url", brand.alias("brand"), model.alias("model"), F.coalesce("h2", F.lit("")).alias("color"),
        "image_1", "image_2", "image_3", "specs")
    return DS.describe_from_specs(rows).select("url", "brand", "model", "pickup_class", "description")


# Reference SQL (DuckDB): per URL's newest good fetch, the first three distinct
# image ids in first-seen order; empty slots repeat the first, or ''.
IMAGE_SLOTS_SQL = r"""
WITH p AS (
  SELECT url, body FROM crawled_page WHERE status = 200 AND length(body) > 0
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) = 1),
m AS (SELECT url, regexp_extract_all(body, '/i/([^"''\s<>]+?)\.jpg', 1) AS l FROM p),
d AS (SELECT url, list_filter(l, lambda x, i: list_position(l, x) = i) AS u FROM m)
SELECT url, coalesce(u[1], '') AS image_1, coalesce(u[2], u[1], '') AS image_2, coalesce(u[3], u[1], '') AS image_3
FROM d
"""


# The brand site's product pages: article number, heading and stock note.
BRAND_SITE = PP.PageProfile.from_dict({
    "sku": [{"tag": "span", "attribute": "class", "value": "article-no"}],
    "name": [{"tag": "h1"}],
    "stock": [{"tag": "span", "attribute": "class", "value": "stock-note"}],
})


def _profiled_pages(spark: SparkSession, tables_dir: str, profile: PP.PageProfile) -> DataFrame:
    fetches = Tables(spark, tables_dir)("brand_page", "url", "term", "status", "body", "fetched_at")
    return PP.read_pages(fetches.where("term is null"), profile)


def extract_with_profile(spark: SparkSession, tables_dir: str, profile: PP.PageProfile = BRAND_SITE) -> DataFrame:
    """Stock rows of a brand site's product pages, read as the profile says."""
    return PP.stock_rows(_profiled_pages(spark, tables_dir, profile))


def profile_page_counts(spark: SparkSession, tables_dir: str, profile: PP.PageProfile = BRAND_SITE) -> DataFrame:
    """How many of a brand site's product pages a profile reads, and how many give no SKU."""
    return PP.page_counts(_profiled_pages(spark, tables_dir, profile))
