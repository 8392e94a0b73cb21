"""Supplier export jobs (XML and SOAP documents): each takes ``(spark, tables_dir)``.

``run_pricelist_ingest`` writes the rows, per-document counts and the
documents the parser rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcraft.functions.ranking import global_row_number
from feedcraft.operators import ingest as I
from feedcraft.plans import feed_sql as Q
from feedcraft.sources import xml_docs as X
from feedcraft.sources.tables import Tables

PAGE_COLUMNS = ["site", "url", "final_url", "status", "body", "fetched_at"]


def _pages(spark, tables_dir):
    return Tables(spark, tables_dir)("crawled_page", *PAGE_COLUMNS)


def ingest_xml_pricelist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.pricelist_rows(X.pricelist_records(_pages(spark, tables_dir)))


def ingest_xml_utf16(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.shop_item_rows(X.shop_item_records(_pages(spark, tables_dir)))


def ingest_xml_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.dealer_product_rows(X.product_records(_pages(spark, tables_dir)))


def expand_b_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.expand_b_stock(ingest_xml_products(spark, tables_dir)).select(
        "url", "pos", F.col("grade").cast("int"), "id", "name", "quantity", "price",
        F.col("discontinued").cast("int"))


def _soap(spark, tables_dir, marker):
    return X.documents(_pages(spark, tables_dir), marker)


def extract_article_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.article_ids(_soap(spark, tables_dir, "ListResponse")).select("url", "pos", "article")


def extract_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.availability(_soap(spark, tables_dir, "AvailabilityResponse")).select(
        "url", "pos", "article", "available", "mismatched")


def distinct_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.article_ids(_soap(spark, tables_dir, "ListResponse")).select("article").distinct()


def article_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    stock = I.article_stock(I.article_ids(_soap(spark, tables_dir, "ListResponse")),
                            I.availability(_soap(spark, tables_dir, "AvailabilityResponse")))
    return global_row_number(stock, ["article"], "rank").select("article", "quantity", "rank")


def run_pricelist_ingest(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    parsed = X.pricelist_records(_pages(spark, tables_dir))
    rows = I.pricelist_rows(parsed)
    rows.write.mode("overwrite").parquet(f"{out_dir}/rows")
    I.document_counts(parsed, spark.read.parquet(f"{out_dir}/rows")).write.mode("overwrite").parquet(
        f"{out_dir}/document_counts")
    I.rejected_documents(parsed).write.mode("overwrite").parquet(f"{out_dir}/rejects")


def ingest_csv_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide stock CSV feeds → code, EAN, SKU and stock per record."""
    return I.csv_stock_rows(Tables(spark, tables_dir)("feed_row", "file", "line_no", "fields"))


# Reference SQL (DuckDB): wide stock CSV records of files having both the
# code and the stock header, one per file and line, with a code or an EAN.
CSV_STOCK_SQL = f"""
WITH files AS (
  SELECT file FROM feed_row GROUP BY file
  HAVING bool_or(list_contains(map_keys(fields), 'Code')) AND bool_or(list_contains(map_keys(fields), 'StockQTY'))),
rows AS (
  SELECT file, line_no, fields FROM feed_row WHERE file IN (SELECT file FROM files)
  QUALIFY row_number() OVER (PARTITION BY file, line_no) = 1),
cells AS (
  SELECT file, line_no, {Q.blank_null("fields['Code']")} AS code, {Q.blank_null("fields['EAN']")} AS ean,
         {Q.blank_null("fields['SKU']")} AS sku, {Q.quantity("fields['StockQTY']")} AS quantity
  FROM rows)
SELECT * FROM cells WHERE code IS NOT NULL OR ean IS NOT NULL
"""


# Reference SQL (DuckDB) for the SOAP article jobs. A reply document is the
# newest status-200 fetch of its URL whose body carries the reply element.
def _soap_docs_sql(marker: str) -> str:
    return (f"SELECT url, fetched_at, body FROM crawled_page WHERE status = 200 AND contains(body, '{marker}') "
            "QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) = 1")


def _tag_values_sql(tag: str) -> str:
    """Text of every element with the tag (any prefix; self-closing gives ''), entities decoded once."""
    found = rf"regexp_extract_all(body, '(?s)<(?:\w+:)?{tag}(?:\s[^>]*)?(?:/>|>(.*?)</(?:\w+:)?{tag}\s*>)', 1)"
    decoded = ("replace(replace(replace(replace(replace(replace(coalesce(v, ''), '&lt;', '<'), '&gt;', '>'), "
               "'&quot;', '\"'), '&#39;', ''''), '&apos;', ''''), '&amp;', '&')")
    return f"list_transform({found}, lambda v: {decoded})"


ARTICLE_IDS_SQL = rf"""
WITH docs AS ({_soap_docs_sql('ListResponse')}),
v AS (
  SELECT url,
    list_filter(list_transform({_tag_values_sql('ccgart')}, lambda x: trim(x)), lambda x: x <> '' AND x <> 'null') AS cc,
    list_filter(list_transform(regexp_extract_all(body, '(?s)<(?:\w+:)?(?:artnr|ordernr)>(.*?)</', 1),
                               lambda x: trim(x)), lambda x: x <> '' AND x <> 'null') AS fb
  FROM docs),
p AS (SELECT url, CASE WHEN len(cc) > 0 THEN cc ELSE fb END AS l FROM v)
SELECT url, CAST(unnest(range(1, len(l) + 1)) AS INTEGER) AS pos, unnest(l) AS article FROM p
"""

DISTINCT_ARTICLES_SQL = f"SELECT DISTINCT article FROM ({ARTICLE_IDS_SQL})"

_ANSWERS_SQL = f"""
WITH docs AS ({_soap_docs_sql('AvailabilityResponse')}),
z AS (SELECT url, fetched_at, {_tag_values_sql('artnr')} AS ids, {_tag_values_sql('availability')} AS flags FROM docs),
r AS (SELECT url, fetched_at, ids, flags, unnest(range(1, greatest(len(ids), len(flags)) + 1)) AS i FROM z)
SELECT url, fetched_at, CAST(i AS INTEGER) AS pos, ids[i] AS article,
       coalesce(lower(trim(flags[i])) IN ('true', 'y'), false) AS available, len(ids) <> len(flags) AS mismatched
FROM r WHERE ids[i] IS NOT NULL
"""

AVAILABILITY_SQL = f"SELECT url, pos, article, available, mismatched FROM ({_ANSWERS_SQL})"

ARTICLE_STOCK_SQL = f"""
WITH a AS (SELECT DISTINCT article FROM ({ARTICLE_IDS_SQL})),
last AS (SELECT article, available FROM ({_ANSWERS_SQL})
         QUALIFY row_number() OVER (PARTITION BY article ORDER BY fetched_at DESC, pos DESC) = 1)
SELECT a.article, CAST(CASE WHEN coalesce(l.available, false) THEN 1 ELSE 0 END AS INTEGER) AS quantity,
       row_number() OVER (ORDER BY a.article) AS rank
FROM a LEFT JOIN last l USING (article)
"""


def _field_sql(tag: str) -> str:
    """Text of the record's first element with the tag (CDATA unwrapped, entities decoded); NULL when absent."""
    raw = rf"regexp_extract(it, '(?s)<(?:\w+:)?{tag}(?:\s[^>]*)?>(.*?)</(?:\w+:)?{tag}\s*>', 1)"
    unwrapped = rf"regexp_replace({raw}, '<!\[CDATA\[(.*?)\]\]>', '\1', 'g')"
    decoded = (f"replace(replace(replace(replace(replace(replace({unwrapped}, '&lt;', '<'), '&gt;', '>'), "
               "'&quot;', '\"'), '&#39;', ''''), '&apos;', ''''), '&amp;', '&')")
    return rf"CASE WHEN regexp_matches(it, '<(?:\w+:)?{tag}[\s>/]') THEN {decoded} END"


# Price-list items of the newest status-200 fetch of each price-list document.
PRICELIST_ROWS_SQL = rf"""
WITH docs AS ({_soap_docs_sql('VOPriceListItem')}),
items AS (SELECT url, regexp_extract_all(body, '(?s)<(?:\w+:)?VOPriceListItem(?:\s[^>]*)?>(.*?)</(?:\w+:)?VOPriceListItem\s*>', 1) AS its
          FROM docs),
recs AS (SELECT url, CAST(unnest(range(1, len(its) + 1)) AS INTEGER) AS pos, unnest(its) AS it FROM items),
f AS (SELECT url, pos, {_field_sql('ProductCode')} AS code_raw, {_field_sql('ProductName')} AS name_raw,
             {_field_sql('AvailableVolume')} AS qty_raw, {_field_sql('RetailPriceWithVAT')} AS price_raw,
             {_field_sql('InStock')} AS stock_raw FROM recs)
SELECT url, pos, {Q.trim('code_raw')} AS code,
       replace(regexp_replace({Q.trim('name_raw')}, '[\s\pZ]+', ' ', 'g'), ';', ',') AS name,
       {Q.quantity('qty_raw')} AS quantity, {Q.price('price_raw')} AS price,
       coalesce(lower({Q.trim('stock_raw')}) = 'true', false) AS in_stock
FROM f WHERE coalesce({Q.trim('code_raw')}, '') <> ''
"""


# Shop items of the newest status-200 fetch of each shop-item export; the price
# is formatted with two decimals when it parses, else passed through.
SHOP_ITEM_ROWS_SQL = rf"""
WITH docs AS ({_soap_docs_sql('SHOP_ITEM')}),
items AS (SELECT url, regexp_extract_all(body, '(?s)<(?:\w+:)?SHOP_ITEM(?:\s[^>]*)?>(.*?)</(?:\w+:)?SHOP_ITEM\s*>', 1) AS its
          FROM docs),
recs AS (SELECT url, CAST(unnest(range(1, len(its) + 1)) AS INTEGER) AS pos, unnest(its) AS it FROM items),
f AS (SELECT url, pos, {Q.trim(_field_sql('ITEM_ID'))} AS item_id, {Q.trim(_field_sql('EAN'))} AS ean,
             {_field_sql('AVAILABILITY')} AS qty_raw, {Q.trim(_field_sql('PRODUCTNAME'))} AS name,
             {Q.trim(_field_sql('RETAIL_PRICE'))} AS price_t FROM recs),
g AS (SELECT *, regexp_replace(price_t, '[\s\pZ€]', '', 'g') AS p FROM f)
SELECT url, pos, item_id, nullif(ean, '') AS ean, {Q.quantity('qty_raw')} AS quantity, replace(name, ';', ',') AS name,
       CASE WHEN regexp_full_match(p, '{Q.NUMBER}')
            THEN CAST(CAST(round(TRY_CAST(p AS DECIMAL(30,8)), 2) AS DECIMAL(15,2)) AS VARCHAR) ELSE price_t END AS price
FROM g WHERE coalesce(item_id, '') <> ''
"""


def _loose_field_sql(tag: str) -> str:
    """Trimmed text of the record's first element with the tag in any case; '' when absent.

    CDATA content is taken as written; other text has its entities decoded once.
    """
    raw = rf"regexp_extract(it, '(?is)<(?:\w+:)?{tag}(?:\s[^>]*)?>(.*?)</(?:\w+:)?{tag}\s*>', 1)"
    cdata = rf"regexp_extract({raw}, '(?s)^\s*<!\[CDATA\[(.*?)\]\]>\s*$', 1)"
    decoded = (f"replace(replace(replace(replace(replace(replace({raw}, '&lt;', '<'), '&gt;', '>'), "
               "'&quot;', '\"'), '&#39;', ''''), '&apos;', ''''), '&amp;', '&')")
    value = rf"CASE WHEN regexp_matches({raw}, '(?s)^\s*<!\[CDATA\[') THEN {cdata} ELSE {decoded} END"
    return f"coalesce({Q.trim(value)}, '')"


# Dealer products of the newest status-200 fetch of each product export.
DEALER_PRODUCTS_SQL = rf"""
WITH docs AS ({_soap_docs_sql('<product>')}),
items AS (SELECT url, regexp_extract_all(body, '(?s)<product(?:\s[^>]*)?>(.*?)</product\s*>', 1) AS its FROM docs),
recs AS (SELECT url, CAST(unnest(range(1, len(its) + 1)) AS INTEGER) AS pos, unnest(its) AS it FROM items),
f AS (SELECT url, pos, {", ".join(f"{_loose_field_sql(t)} AS {t}" for t in X.PRODUCT_FIELDS)} FROM recs)
SELECT * FROM f WHERE item <> ''
"""


# Each dealer product as a first-grade row, plus a second-grade twin when it offers a B-stock price.
B_STOCK_ROWS_SQL = f"""
WITH p AS ({DEALER_PRODUCTS_SQL})
SELECT url, pos, 1 AS grade, item AS id, description AS name, coalesce(TRY_CAST(nullif(stock, '') AS BIGINT), 0) AS quantity,
       dealer AS price, CASE WHEN discontinued = '1' THEN 1 ELSE 0 END AS discontinued FROM p
UNION ALL
SELECT url, pos, 2, '2' || substr(item, 2), description || ' [B-Stock]', coalesce(TRY_CAST(nullif(bstock, '') AS BIGINT), 0),
       btrade, CASE WHEN discontinued = '1' THEN 1 ELSE 0 END FROM p WHERE btrade <> ''
"""
