"""Supplier exports → stock rows: XML price lists, shop-item exports, dealer
product exports with B-stock twins, SOAP article lists and availability.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedcraft.functions.numbers import format_price, parse_price, parse_quantity
from feedcraft.functions.text import collapse_ws, strip_ws, trimmed_or_null
from feedcraft.sources import xml_docs as X
from feedcraft.functions.rows import one_per_key


def pricelist_rows(parsed: DataFrame) -> DataFrame:
    r = F.col("r")
    code = strip_ws(r["ProductCode"])
    return X.explode_records(parsed).select(
        "url", "pos",
        code.alias("code"),
        F.translate(collapse_ws(r["ProductName"]), ";", ",").alias("name"),
        parse_quantity(r["AvailableVolume"]).alias("quantity"),
        parse_price(r["RetailPriceWithVAT"]).alias("price"),
        F.coalesce(F.lower(strip_ws(r["InStock"])) == "true", F.lit(False)).alias("in_stock"),
    ).where(F.coalesce(F.col("code"), F.lit("")) != "")


def document_counts(parsed: DataFrame, kept: DataFrame) -> DataFrame:
    """Items read and kept per document."""
    read = parsed.select("url", F.coalesce(F.size("items"), F.lit(0)).alias("read"))
    k = kept.groupBy("url").agg(F.count(F.lit(1)).alias("kept"))
    return read.join(k, "url", "left").na.fill(0, ["kept"])


def rejected_documents(parsed: DataFrame) -> DataFrame:
    """Documents the XML parser could not read, or that hold no records."""
    return parsed.where(F.col("parsed").isNull() | F.col("items").isNull()).select(
        "url", F.when(F.col("parsed").isNull(), "parse_error").otherwise("no_records").alias("reason"))


def shop_item_rows(parsed: DataFrame) -> DataFrame:
    r = F.col("r")
    item = strip_ws(r["ITEM_ID"])
    name = strip_ws(r["PRODUCTNAME"])
    return X.explode_records(parsed).select(
        "url", "pos",
        item.alias("item_id"),
        trimmed_or_null(r["EAN"]).alias("ean"),
        parse_quantity(r["AVAILABILITY"]).alias("quantity"),
        F.translate(name, ";", ",").alias("name"),
        format_price(strip_ws(r["RETAIL_PRICE"]), ".").alias("price"),
    ).where(F.coalesce(F.col("item_id"), F.lit("")) != "")


def dealer_product_rows(parsed: DataFrame) -> DataFrame:
    r = F.col("r")
    return X.explode_records(parsed).select(
        "url", "pos", *[F.coalesce(strip_ws(r[f]), F.lit("")).alias(f) for f in X.PRODUCT_FIELDS]
    ).where(F.col("item") != "")


def expand_b_stock(rows: DataFrame) -> DataFrame:
    """Each dealer row plus a second-grade twin when it offers a B-stock price.

    One projection builds both rows and ``inline`` emits them, so the input is
    scanned once.
    """
    def as_int(c):
        return F.coalesce(F.when(strip_ws(c) == "", F.lit(0)).otherwise(strip_ws(c).try_cast("bigint")), F.lit(0))

    main = F.struct(F.lit(1).alias("grade"), F.col("item").alias("id"), F.col("description").alias("name"),
                    as_int(F.col("stock")).cast("bigint").alias("quantity"), F.col("dealer").alias("price"),
                    F.when(F.col("discontinued") == "1", 1).otherwise(0).alias("discontinued"))
    twin = F.when(
        F.col("btrade") != "",
        F.struct(F.lit(2).alias("grade"), F.concat(F.lit("2"), F.expr("substring(item, 2)")).alias("id"),
                 F.concat(F.col("description"), F.lit(" [B-Stock]")).alias("name"),
                 as_int(F.col("bstock")).cast("bigint").alias("quantity"), F.col("btrade").alias("price"),
                 F.when(F.col("discontinued") == "1", 1).otherwise(0).alias("discontinued")),
    )
    return rows.select("url", "pos", F.inline(F.array_compact(F.array(main, twin))))


def article_ids(docs: DataFrame) -> DataFrame:
    """Article codes of SOAP list replies: ``ccgart`` values, else ``artnr`` and ``ordernr``."""
    def clean(values):
        return F.filter(F.transform(values, lambda v: strip_ws(v)), lambda v: (v != "") & (v != "null"))

    cc = clean(X.tag_values(F.col("body"), "ccgart"))
    fallback = clean(F.regexp_extract_all(F.col("body"), F.lit(r"(?s)<(?:\w+:)?(?:artnr|ordernr)>(.*?)</"), 1))
    values = F.when(F.size(cc) > 0, cc).otherwise(fallback)
    return docs.select("url", "fetched_at", F.posexplode(values).alias("p", "article")).select(
        "url", "fetched_at", (F.col("p") + 1).cast("int").alias("pos"), "article")


def availability(docs: DataFrame) -> DataFrame:
    """Pairs the i-th ``artnr`` with the i-th ``availability`` of each reply."""
    ids = X.tag_values(F.col("body"), "artnr")
    flags = X.tag_values(F.col("body"), "availability")
    mismatched = F.size(ids) != F.size(flags)
    return docs.select("url", "fetched_at", mismatched.alias("mismatched"),
                       F.posexplode(F.arrays_zip(ids.alias("a"), flags.alias("f"))).alias("p", "z")).where(
        F.col("z.a").isNotNull()
    ).select(
        "url", "fetched_at", (F.col("p") + 1).cast("int").alias("pos"), F.col("z.a").alias("article"),
        F.coalesce(F.lower(strip_ws(F.col("z.f"))).isin("true", "y"), F.lit(False)).alias("available"),
        "mismatched",
    )


def article_stock(articles: DataFrame, answers: DataFrame) -> DataFrame:
    """1 or 0 per distinct article from its last answer (newest reply, then last position)."""
    distinct = articles.select("article").distinct()
    last = answers.groupBy("article").agg(
        F.max_by("available", F.struct("fetched_at", "pos")).alias("available"))
    return distinct.join(last, "article", "left").select(
        "article", F.when(F.coalesce("available", F.lit(False)), 1).otherwise(0).cast("int").alias("quantity"))


# Headers of wide stock CSV feeds; a file is one of them when it has both
# the code and the stock header.
CSV_STOCK_HEADERS = {"code": "Code", "ean": "EAN", "sku": "SKU", "quantity": "StockQTY"}


def csv_stock_rows(feed_row: DataFrame, headers: dict = CSV_STOCK_HEADERS) -> DataFrame:
    """Code, EAN, SKU and stock from wide stock CSV files; other headers ignored.

    A file qualifies when any of its records carries both the code and the
    stock header (short records may miss either). Repeated deliveries of a
    record (same file and line) count once. A record is kept when its trimmed
    code or EAN is non-blank; blank identifiers become NULL and the stock is
    read as a number truncated toward zero, invalid 0.
    """
    code_h, qty_h = headers["code"], headers["quantity"]
    files = feed_row.groupBy("file").agg(
        F.bool_or(F.map_contains_key("fields", code_h)).alias("has_code"),
        F.bool_or(F.map_contains_key("fields", qty_h)).alias("has_qty"),
    ).where("has_code AND has_qty").select("file")
    rows = one_per_key(feed_row.select("file", "line_no", "fields").join(files, "file", "left_semi"),
                       ["file", "line_no"])

    def cell(h):
        return F.col("fields")[h]

    return rows.select(
        "file", "line_no",
        trimmed_or_null(cell(code_h)).alias("code"),
        trimmed_or_null(cell(headers["ean"])).alias("ean"),
        trimmed_or_null(cell(headers["sku"])).alias("sku"),
        parse_quantity(cell(qty_h)).alias("quantity"),
    ).where(F.col("code").isNotNull() | F.col("ean").isNotNull())
