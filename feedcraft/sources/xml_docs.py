"""Supplier XML exports and SOAP replies landed as fetched documents.

Documents come from the fetch table (last fetch per URL, status 200). Flat
record exports are parsed with Spark's XML parser (``from_xml``), which
ignores namespaces, unwraps CDATA and decodes entities exactly once. SOAP
replies whose meaning is positional (the i-th id pairs with the i-th flag)
are read as ordered tag scans with ``regexp_extract_all``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedcraft.functions.html import decode
from feedcraft.operators.pages import last_fetches

PRICELIST_ITEM = "STRUCT<ProductCode: STRING, ProductName: STRING, AvailableVolume: STRING, " \
                 "RetailPriceWithVAT: STRING, InStock: STRING>"
SHOP_ITEM = "STRUCT<ITEM_ID: STRING, EAN: STRING, AVAILABILITY: STRING, PRODUCTNAME: STRING, RETAIL_PRICE: STRING>"
PRODUCT_FIELDS = ["item", "brand", "description", "stock", "dealer", "ean", "eta", "discontinued", "bstock", "btrade"]
PRODUCT_ITEM = "STRUCT<" + ", ".join(f"{f}: STRING" for f in PRODUCT_FIELDS) + ">"


def documents(crawled_page: DataFrame, marker: str) -> DataFrame:
    """Per URL, the newest fetch that answered 200 with a body containing ``marker``.

    Both conditions are applied in the scan, so only matching documents reach
    the per-URL shuffle.
    """
    pages = crawled_page.where((F.col("status") == 200) & F.col("body").contains(marker))
    return last_fetches(pages).select("url", "fetched_at", "body")


def parse_records(docs: DataFrame, schema: str, path: list[str], options: dict | None = None) -> DataFrame:
    """(url, fetched_at, parsed, items) where items is the record array at ``path``.

    ``parsed`` is NULL for a document the parser rejects.
    """
    opts = {"ignoreNamespace": "true", "mode": "PERMISSIVE"}
    opts.update(options or {})
    nested = f"ARRAY<{schema}>"
    for p in reversed(path[1:]):
        nested = f"STRUCT<{p}: {nested}>"
    full = f"{path[0]} {nested}"
    parsed = F.from_xml(F.col("body"), full, opts)
    items = parsed[path[0]]
    for p in path[1:]:
        items = items[p]
    return docs.select("url", "fetched_at", parsed.alias("parsed"), items.alias("items"))


def explode_records(parsed: DataFrame) -> DataFrame:
    """One row per record with its 1-based position in the document."""
    return parsed.select("url", "fetched_at", F.posexplode("items").alias("pos0", "r")).select(
        "url", "fetched_at", (F.col("pos0") + 1).cast("int").alias("pos"), "r")


def pricelist_records(crawled_page: DataFrame) -> DataFrame:
    """Price-list items, which stand under the root or under an ``Items`` element."""
    docs = documents(crawled_page, "VOPriceListItem")
    schema = f"Items STRUCT<VOPriceListItem: ARRAY<{PRICELIST_ITEM}>>, VOPriceListItem ARRAY<{PRICELIST_ITEM}>"
    parsed = docs.withColumn("parsed", F.from_xml(F.col("body"), schema, {"ignoreNamespace": "true", "mode": "PERMISSIVE"}))
    return parsed.select("url", "fetched_at", "parsed", F.coalesce("parsed.Items.VOPriceListItem", "parsed.VOPriceListItem").alias("items"))


def shop_item_records(crawled_page: DataFrame) -> DataFrame:
    return parse_records(documents(crawled_page, "SHOP_ITEM"), SHOP_ITEM, ["SHOP_ITEM"])


def product_records(crawled_page: DataFrame) -> DataFrame:
    return parse_records(documents(crawled_page, "<product"), PRODUCT_ITEM, ["product"])


def tag_values(body: Column, tag: str) -> Column:
    """Text of every ``<tag>`` element in document order; self-closing ones give ''."""
    return F.transform(
        F.regexp_extract_all(body, F.lit(rf"(?s)<(?:\w+:)?{tag}(?:\s[^>]*)?(?:/>|>(.*?)</(?:\w+:)?{tag}\s*>)"), 1),
        lambda v: decode(F.coalesce(v, F.lit(""))),
    )
