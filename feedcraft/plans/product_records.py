"""Product record jobs (dealer feeds, catalog names, spec sheets).

Each takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcraft.operators import audit as A
from feedcraft.operators import feeds as FD
from feedcraft.operators import products as PR
from feedcraft.operators import sheets as SH
from feedcraft.functions.slugs import guess_slug, slugify
from feedcraft.sources.tables import Tables
from feedcraft.functions.rows import one_per_key

FEED_ROW_COLUMNS = ["feed", "file", "line_no", "snapshot_ts", "landed_at", "fields"]


def _t(spark, d):
    return Tables(spark, d)


def _dealer(spark, d):
    return PR.dealer_rows(_t(spark, d)("feed_row", *FEED_ROW_COLUMNS))


def _enriched_names(spark, d) -> DataFrame:
    t = _t(spark, d)
    products = t("catalog_product", "product_id", "manufacturer_id", "status").where(F.col("status") == 1)
    names = A.main_texts(t("product_text")).select("product_id", "name")
    makers = one_per_key(t("maker", "manufacturer_id", "name").withColumnRenamed("name", "manufacturer"),
                         ["manufacturer_id"])
    return products.join(names, "product_id", "left").join(makers, "manufacturer_id", "left").select(
        "product_id", "name", F.coalesce("manufacturer", F.lit("")).alias("manufacturer"))


def select_brand_rows(spark: SparkSession, tables_dir: str, brands: list[str] | None = None,
                      include_discontinued: bool = False) -> DataFrame:
    return PR.select_brand_rows(_dealer(spark, tables_dir), brands, include_discontinued).select(
        "file", "line_no", "sku", "brand", "name")


def products_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.products_by_brand(_dealer(spark, tables_dir))


def products_from_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.products_from_feed(PR.select_brand_rows(_dealer(spark, tables_dir)))


def exclude_by_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    offers = FD.normalize_feed_rows(t("feed_row", *FEED_ROW_COLUMNS), t("feed_config"))
    return PR.exclude_by_keywords(offers).select("file", "line_no", "feed", "key", "name")


def infer_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    offers = FD.normalize_feed_rows(t("feed_row", *FEED_ROW_COLUMNS), t("feed_config"))
    return PR.infer_brands(offers, PR.maker_prefixes(t("maker")))


def split_model_color(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = _enriched_names(spark, tables_dir).where(F.col("name").isNotNull())
    return PR.with_model_color(e, "name", "manufacturer").select("product_id", "model", "color")


def search_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = _enriched_names(spark, tables_dir).where(F.coalesce(F.col("name"), F.lit("")) != "")
    terms = PR.search_terms(F.col("name"), F.col("manufacturer"))
    return e.select("product_id", F.posexplode(terms).alias("p", "term")).select(
        "product_id", (F.col("p") + 1).cast("int").alias("rank"), "term")


def guess_url_slugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = _enriched_names(spark, tables_dir).where(F.col("name").isNotNull())
    return e.select("product_id", guess_slug(F.col("name")).alias("slug"))


def slugify_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return one_per_key(t("product_text", "product_id", "language_id", "name"), ["product_id", "language_id"]).select(
        "product_id", "language_id", slugify(F.col("name")).alias("slug"))


def _sheets(spark, d):
    return SH.scan_spec_sheets(_t(spark, d)("spec_sheet_row"))


def scan_spec_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sheets(spark, tables_dir).drop("copy_raw")


def default_brand(spark: SparkSession, tables_dir: str) -> str:
    """The first maker name (smallest id): one scalar read from the maker table."""
    row = _t(spark, tables_dir)("maker", "manufacturer_id", "name").agg(
        F.min_by("name", "manufacturer_id").alias("n")).first()
    return (row["n"] if row else None) or ""


def products_from_sheets(spark: SparkSession, tables_dir: str, brand: str | None = None) -> DataFrame:
    b = brand if brand is not None else default_brand(spark, tables_dir)
    return SH.products_from_sheets(_sheets(spark, tables_dir), b)


def segment_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SH.segment_features(_sheets(spark, tables_dir))


def format_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SH.format_specs(_sheets(spark, tables_dir)).select(
        "file", "row_no", F.array_join("group_1", "\n").alias("group_1"), F.array_join("group_2", "\n").alias("group_2"))


def describe_from_sheets(spark: SparkSession, tables_dir: str, brand: str | None = None) -> DataFrame:
    """HTML description per sheet row, with the SKU the sheet product gets."""
    b = brand if brand is not None else default_brand(spark, tables_dir)
    sheets = _sheets(spark, tables_dir)
    described = SH.describe_from_sheets(sheets, SH.segment_features(sheets), SH.format_specs(sheets), b)
    skus = SH.products_from_sheets(sheets, b).select("file", "row_no", "sku")
    return described.join(skus, ["file", "row_no"]).select("file", "row_no", "sku", "model", "description")


def _dealer_cells_sql() -> str:
    from feedcraft.plans.feed_sql import trim

    return f"""
WITH feeds AS (
  SELECT feed FROM feed_row GROUP BY feed
  HAVING bool_or(list_has_all(map_keys(fields), ['Item ID', 'Značka', 'Popis', 'Ukončené']))),
rows AS (
  SELECT file, line_no, fields FROM feed_row WHERE feed IN (SELECT feed FROM feeds)
  QUALIFY row_number() OVER (PARTITION BY file, line_no) = 1),
c AS (
  SELECT file, line_no, {trim("fields['Item ID']")} AS sku, {trim("fields['Značka']")} AS brand,
         {trim("fields['Popis']")} AS name, {trim("fields['Ukončené']")} AS disc
  FROM rows)"""


# Reference SQL (DuckDB): dealer rows with SKU and name, discontinued ones skipped, all brands.
SELECTED_DEALER_ROWS_SQL = _dealer_cells_sql() + """
SELECT file, line_no, sku, brand, name FROM c
WHERE coalesce(sku, '') <> '' AND coalesce(name, '') <> '' AND coalesce(disc, '') <> '1'
"""

# Reference SQL (DuckDB): selected records and skipped discontinued rows per brand as written.
RECORDS_PER_BRAND_SQL = _dealer_cells_sql() + """
, per AS (
  SELECT brand, count(*) FILTER (WHERE coalesce(disc, '') <> '1') AS records,
         count(*) FILTER (WHERE disc = '1') AS discontinued_skipped
  FROM c WHERE coalesce(sku, '') <> '' AND coalesce(name, '') <> '' GROUP BY brand)
SELECT brand, records, discontinued_skipped, CAST(row_number() OVER (ORDER BY brand NULLS FIRST) AS INTEGER) AS rank
FROM per WHERE records > 0
"""


def _clean_sheets_sql() -> str:
    from feedcraft.plans.feed_sql import trim

    def collapse(x: str) -> str:
        return f"regexp_replace({trim(x)}, '[\\s\\pZ]+', ' ', 'g')"

    value = collapse("e.value")
    return f"""
WITH r AS (
  SELECT file, row_no, attrs FROM spec_sheet_row QUALIFY row_number() OVER (PARTITION BY file, row_no) = 1),
e AS (SELECT file, row_no, list_transform(map_entries(attrs), lambda e: {{'key': {collapse('e.key')},
        'value': CASE WHEN {value} IN ('', 'N/A', '-', '—', 'TBA', 'null') THEN NULL ELSE {value} END}}) AS es FROM r),
k AS (SELECT file, row_no, es, list_transform(es, lambda x: x.key) AS ks FROM e),
m AS (SELECT file, row_no,
        map_from_entries(list_filter(list_filter(es, lambda x, i: list_position(ks, x.key) = i),
                                     lambda x: x.value IS NOT NULL)) AS attrs FROM k),
s AS (SELECT file, row_no, attrs['MODEL'] AS model, attrs['COLOR'] AS color, attrs['Color Name'] AS color_name,
             attrs['Grade'] AS grade, attrs['EAN'] AS ean, attrs FROM m WHERE attrs['MODEL'] IS NOT NULL)"""


# Reference SQL (DuckDB): cleaned spec sheet rows with their key fields.
CLEAN_SHEETS_SQL = _clean_sheets_sql() + """
SELECT file, row_no, model, color, color_name, grade, ean, attrs FROM s
"""


def sheet_products_sql(brand_sql: str) -> str:
    """Reference SQL (DuckDB): product records of the cleaned sheet rows; ``brand_sql`` is the brand as SQL."""
    return _clean_sheets_sql() + f"""
SELECT file, row_no, CASE WHEN color IS NOT NULL THEN model || '-' || color ELSE model END AS sku, model,
       coalesce(color_name, color) AS color,
       concat_ws(' ', {brand_sql}, model, grade, color_name)
         || CASE WHEN contains(upper(coalesce(attrs['Description'], '')), 'CASE') THEN ' (with Case)' ELSE '' END AS name,
       '0.00' AS price, CAST(0 AS BIGINT) AS quantity, ean,
       coalesce(attrs['Product Image_1'], '') AS image_1, coalesce(attrs['Product Image_2'], '') AS image_2,
       coalesce(attrs['Product Image_3'], '') AS image_3
FROM s
"""


# Reference SQL (DuckDB): sheet products under the default brand, the first maker name by id.
SHEET_PRODUCTS_SQL = sheet_products_sql("(SELECT arg_min(name, manufacturer_id) FROM maker)")
