"""Supplier product pages → stock rows, one extraction profile per site layout.

Each profile is a set of Column expressions over the page body, so all nine
layouts run as plain projections inside one scan; no Python touches a page.
A site's profile comes from an explicit ``site → profile`` table or, by
default, from the layout markers its pages carry (an aggregation over the
pages, one row per site, joined back; AQE broadcasts it when small).

Shared rules: only the last fetch of a URL counts, and only when it answered
200 with a body; the name is the first ``h1`` text, else ``N/A``; a page with
no SKU yields no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedcraft.functions import html as H
from feedcraft.functions.text import contains_any, first_digits, strip_ws
from feedcraft.sources.registry import written_broadcast

STOCK_WORDS = ["skladem", "skladom", "ano", "ihned", "verfügbar", "in stock", "available"]

# Markup that identifies each layout; used only to assign a site to a profile.
PROFILE_MARKERS = {
    "table_cell": "td_katalog_detail_polozka",
    "pattern_sku": "product-detail__title",
    "icon_stock": 'class="col-xs-12"',
    "microdata": "availability-amount",
    "delivery_phrase": "product-detail-ordernumber",
    "first_strong": "sign in-stock",
    "labelled_code": "Obj. kód:",
    "embedded_json": "dataLayer.push",
    "priced_stock": "js_kod",
}


def last_fetches(crawled_page: DataFrame) -> DataFrame:
    """The newest fetch of every URL (one aggregation keyed by URL)."""
    latest = F.max_by(F.struct("site", "final_url", "status", "body", "fetched_at"), "fetched_at")
    return crawled_page.groupBy("url").agg(latest.alias("p")).select(
        "p.site", "url", "p.final_url", "p.status", "p.body", "p.fetched_at"
    )


def good_pages(crawled_page: DataFrame) -> DataFrame:
    """Last fetch per URL, kept when it answered 200 with a non-empty body.

    This moves whole pages through a shuffle; use it only on inputs already
    narrowed to few URLs, and :func:`latest_good` for extraction jobs.
    """
    return last_fetches(crawled_page).where((F.col("status") == 200) & (F.length("body") > 0))


def detect_site_profiles(pages: DataFrame) -> DataFrame:
    """(site, profile): the layout whose marker most of the site's pages carry."""
    counts = pages.groupBy("site").agg(
        *[F.count_if(F.col("body").contains(m)).alias(p) for p, m in PROFILE_MARKERS.items()]
    )
    best = F.max_by(F.col("s.profile"), F.col("s.n"))
    scored = counts.select(
        "site",
        F.explode(F.array(*[F.struct(F.col(p).alias("n"), F.lit(p).alias("profile")) for p in PROFILE_MARKERS]))
        .alias("s"),
    ).where(F.col("s.n") > 0)
    return scored.groupBy("site").agg(best.alias("profile"))


def _name(body: Column, *conds: str, tag: str = "h1") -> Column:
    return F.coalesce(H.first_text(body, tag, *conds), F.lit("N/A"))


def _lower_text(body: Column, tag: str, *conds: str) -> Column:
    return F.lower(F.coalesce(H.first_text(body, tag, *conds), F.lit("")))


def stock_quantity(stock: Column) -> Column:
    """The first number in a stock text, else 1 if it says that the product is in stock, else 0."""
    n = first_digits(stock)
    return F.when((n == 0) & contains_any(F.lower(F.coalesce(stock, F.lit(""))), STOCK_WORDS), 1).otherwise(n)


def table_cell(body: Column) -> dict:
    return {"sku": H.first_text(body, "td", H.has_class("td_katalog_detail_polozka")), "name": _name(body),
            "quantity": stock_quantity(H.first_text(body, "span", H.has_class("skladem")))}


def pattern_sku(body: Column) -> dict:
    strong_texts = F.transform(H.all_inners(body, "strong"), H.text)
    dotted = F.get(F.filter(strong_texts, lambda t: t.rlike(r"^\d+\.\d+$")), 0)
    sku = F.coalesce(
        dotted,
        H.first_text(body, "strong", H.attr_is("itemprop", "sku")),
        H.first_text(body, "span", H.attr_is("itemprop", "sku")),
    )
    in_stock = F.exists(strong_texts, lambda t: F.lower(t).contains("skladem"))
    return {"sku": sku, "name": _name(body, H.has_class("product-detail__title")),
            "quantity": F.when(in_stock, 1).otherwise(0)}


def icon_stock(body: Column) -> dict:
    return {"sku": H.first_text(body, "span", H.attr_is("itemprop", "sku")),
            "name": _name(body, H.has_class("col-xs-12")),
            "quantity": F.when(H.exists(body, "i", H.has_class("av-7")), 1).otherwise(0)}


def microdata(body: Column) -> dict:
    meta_attrs = F.get(H.start_tags(body, "meta", H.attr_is("itemprop", "sku")), 0)
    sku = (
        F.when(H.exists(body, "span", H.has_class("code")), H.first_text(body, "span", H.has_class("code")))
        .when(H.exists(body, "span", H.attr_is("itemprop", "sku")),
              H.first_text(body, "span", H.attr_is("itemprop", "sku")))
        .otherwise(strip_ws(H.attr_value(meta_attrs, "content")))
    )
    amount = F.coalesce(H.first_text(body, "span", H.has_class("availability-amount")),
                        H.first_text(body, "span", H.has_class("stock-amount")))
    return {"sku": F.when(H.exists(body, "h1"), sku), "name": H.first_text(body, "h1"),
            "quantity": first_digits(amount)}


def delivery_phrase(body: Column) -> dict:
    note = _lower_text(body, "p", H.has_class("delivery-information"))
    return {"sku": H.first_text(body, "span", H.has_class("product-detail-ordernumber"), H.attr_is("itemprop", "sku")),
            "name": _name(body), "quantity": F.when(note.contains("sofort verfügbar"), 1).otherwise(0)}


def first_strong(body: Column) -> dict:
    strong_texts = F.transform(H.all_inners(body, "strong"), H.text)
    sku = F.get(F.filter(strong_texts, lambda t: t != ""), 0)
    conds = (H.has_class("sign"), H.has_class("in-stock"))
    span = H.first_text(body, "span", *conds)
    digits = F.regexp_extract(F.coalesce(span, F.lit("")), r"[0-9]+", 0)
    qty = (
        F.when(span.isNull(), 0)
        .when(digits != "", digits.try_cast("bigint"))
        .when(F.lower(span).contains("skladom"), 1)
        .otherwise(0)
    )
    return {"sku": sku, "name": _name(body, H.has_class("product-name")), "quantity": qty}


def labelled_code(body: Column) -> dict:
    div_texts = F.transform(H.all_inners(body, "div"), H.text)
    labelled = F.get(F.filter(div_texts, lambda t: t.contains("Obj. kód:")), 0)
    sku = strip_ws(F.replace(F.substring_index(labelled, ":", -1), F.lit("\u00a0"), F.lit("")))
    avail = _lower_text(body, "span", H.has_class("dostupnost"))
    n = first_digits(avail)
    qty = F.when(avail.contains("skladom"), F.when(n == 0, 1).otherwise(n)).otherwise(0)
    return {"sku": sku, "name": _name(body), "quantity": qty}


def embedded_json(body: Column) -> dict:
    scripts = H.all_inners(body, "script")
    script = F.get(F.filter(scripts, lambda s: s.contains("dataLayer.push") & s.contains('"product":')), 0)
    pushes = F.slice(F.split(F.coalesce(script, F.lit("")), r"dataLayer\.push\("), 2, 1_000_000)
    push = F.coalesce(F.get(F.filter(pushes, lambda p: p.contains('"product":')), 0), F.lit(""))
    arg = F.regexp_extract(push, r"(?s)^\s*(\{.*\})\s*\)", 1)
    v = F.try_parse_json(F.nullif(arg, F.lit("")))
    product_keys = F.map_keys(F.try_variant_get(v, "$.product", "map<string,variant>"))
    has_price = F.coalesce(F.array_contains(product_keys, "priceWithVat"), F.lit(False))
    raw_qty = F.try_variant_get(v, "$.product.codes[0].quantity", "string")
    q = F.replace(raw_qty, F.lit(">"), F.lit(""))
    qty = F.when(raw_qty.isNull(), 0).when(q.rlike(r"^\s*[+-]?[0-9]+\s*$"), strip_ws(q).try_cast("bigint")).otherwise(1)
    name = F.try_variant_get(v, "$.product.name", "string")
    return {"sku": F.when(has_price, F.try_variant_get(v, "$.product.code", "string")),
            "name": F.coalesce(name, F.lit("N/A")), "quantity": F.coalesce(qty, F.lit(1))}


def priced_stock(body: Column) -> dict:
    price = H.first_text(body, "span", H.has_class("price"))
    price = F.coalesce(F.regexp_replace(price, r"(?U)[\s€]", ""), F.lit("0"))
    status = _lower_text(body, "span", H.class_is("status js_dostupnost"))
    n = F.regexp_extract(status, r"\(>?([0-9]+) ks\)", 1)
    qty = F.when(status.contains("skladem"), F.when(n != "", n.try_cast("bigint")).otherwise(1)).otherwise(0)
    return {"sku": H.first_text(body, "span", H.has_class("js_kod")), "name": _name(body), "quantity": qty,
            "price": price}


PROFILES = {
    "table_cell": table_cell,
    "pattern_sku": pattern_sku,
    "icon_stock": icon_stock,
    "microdata": microdata,
    "delivery_phrase": delivery_phrase,
    "first_strong": first_strong,
    "labelled_code": labelled_code,
    "embedded_json": embedded_json,
    "priced_stock": priced_stock,
}
# Profiles that read scripts; the others see the page with scripts removed.
SCRIPT_PROFILES = {"embedded_json"}


def newest_per_url(rows: DataFrame) -> DataFrame:
    """Keep each URL's row of its newest fetch (``fetched_at``).

    Meant for rows already reduced to extracted fields: the shuffle then
    moves a few small columns per fetch instead of page bodies.
    """
    cols = [c for c in rows.columns if c != "url"]
    return rows.groupBy("url").agg(F.max_by(F.struct(*cols), "fetched_at").alias("_r")).select("url", "_r.*")


def newest_fetches_where(crawled_page: DataFrame, cond: Column) -> DataFrame:
    """Whole rows of each URL's newest fetch among the fetches meeting ``cond``.

    ``cond`` is applied in the scan, so only matching fetches carry their
    bodies into the per-URL shuffle.
    """
    return last_fetches(crawled_page.where(cond))


def good_fetch(status: Column, body: Column) -> Column:
    """A fetch that answered 200 with a non-empty body."""
    return F.coalesce((status == 200) & (F.length(body) > 0), F.lit(False))


def latest_good(crawled_page: DataFrame, *extracted: Column) -> DataFrame:
    """``extracted`` columns of each URL's newest good fetch (status 200 with a body).

    Only good fetches count, so a page that later failed keeps its last good
    version. The status filter reaches the Parquet scan; fields are
    extracted from every good fetch inside the scan's stage, and only the
    small extracted rows are shuffled to pick the newest fetch per URL.
    """
    good = crawled_page.where(good_fetch(F.col("status"), F.col("body")))
    return newest_per_url(good.select("site", "url", "fetched_at", *extracted)).drop("fetched_at")


def profile_columns(profile: Column, body: Column, profiles: list[str] | None = None) -> dict[str, Column]:
    """sku, name, quantity and price of a page under its site's profile (one CASE per field)."""
    out: dict[str, Column] = {}
    for p in profiles or list(PROFILES):
        cols = PROFILES[p](body)
        for field in ("sku", "name", "quantity", "price"):
            v = cols.get(field, F.lit(None).cast("string"))
            if field == "sku":
                v = strip_ws(v)
            elif field == "quantity":
                v = v.cast("bigint")
            cond = profile == p
            out[field] = F.when(cond, v) if field not in out else out[field].when(cond, v)
    return out


def crawl_stock(crawled_page: DataFrame, site_profiles: DataFrame | None = None, keep_empty: bool = False,
                profiles: list[str] | None = None) -> DataFrame:
    """Stock rows of every site's newest good page fetches, each site through its own profile.

    One projection computes the fields under a CASE on the site's profile,
    so the page bodies are scanned once for all profiles. The site → profile
    table has one row per site; it is computed first and broadcast, so that
    pages are not shuffled by site. Only the extracted fields are shuffled to keep each URL's
    newest fetch.
    """
    fetches = crawled_page.select("site", "url", "fetched_at", "status", "body")
    sp = site_profiles if site_profiles is not None else detect_site_profiles(
        fetches.where(good_fetch(F.col("status"), F.col("body"))))
    if profiles is not None:
        sp = sp.where(F.col("profile").isin(profiles))
    tagged = fetches.where(good_fetch(F.col("status"), F.col("body"))).join(written_broadcast(sp), "site").withColumn(
        "_body", F.when(F.col("profile").isin(list(SCRIPT_PROFILES)), F.col("body"))
        .otherwise(H.without_scripts(F.col("body"))))
    cols = profile_columns(F.col("profile"), F.col("_body"), profiles)
    rows = latest_good(tagged, *[cols[c].alias(c) for c in ("sku", "name", "quantity", "price")])
    rows = rows.select("site", "url", "sku", "name", "quantity", "price")
    if keep_empty:
        return rows
    return rows.where(F.col("sku").isNotNull() & (F.col("sku") != ""))


def extract_products(crawled_page: DataFrame, profile: str, site_profiles: DataFrame | None = None) -> DataFrame:
    """Stock rows of the sites laid out as ``profile``."""
    return crawl_stock(crawled_page, site_profiles, profiles=[profile])


# Labels read from supplier spec pages, in the order they appear in descriptions.
SPEC_KEYS = ['Construction', 'Scale', 'Body', 'Top', 'Neck', 'Fingerboard',
             'Fingerboard Radius', 'Finish', 'Nut Width', 'Nut Type',
             'Neck Contour', 'Frets/Type', 'Hardware Color', 'Strap Button',
             'Tuners', 'Bridge', 'Bridge PU', 'Neck PU', 'Electronics',
             'Electronics Layout', 'Strings', 'Case']


MAX_SPEC_LENGTH = 150


def spec_values(body: Column, keys: list[str] = SPEC_KEYS) -> Column:
    """MAP<key, value> of the labelled lines of a page.

    A line is what stands between tags or line breaks. It belongs to the longest
    key it begins with; the rest is the value, without a remark in brackets. The
    first line of a key counts. Values of 150 characters or more are running text
    and are left out.
    """
    lines = F.filter(F.transform(F.split(body, "<[^>]*>|[\r\n]+"), lambda t: F.regexp_replace(strip_ws(t), r"\s+", " ")), lambda t: t != "")
    longest = F.array(*[F.lit(k) for k in sorted(keys, key=len, reverse=True)])

    def labelled(line: Column) -> Column:
        key = F.get(F.filter(longest, lambda k: line.startswith(F.concat(k, F.lit(" ")))), 0)
        value = strip_ws(F.substring_index(F.substring(line, F.length(key) + 2, F.length(line)), "[", 1))
        return F.struct(key.alias("key"), value.alias("value"))

    found = F.filter(F.transform(lines, labelled), lambda s: s["key"].isNotNull() & (s["value"] != "") & (F.length(s["value"]) < MAX_SPEC_LENGTH))
    first = F.filter(found, lambda s, i: F.array_position(F.transform(found, lambda o: o["key"]), s["key"]) == i + 1)
    return F.map_from_entries(first)


def supplier_fetches(crawled_page: DataFrame, site_profiles: DataFrame | None = None) -> DataFrame:
    """Fetches of the supplier sites, i.e. sites with an extraction profile (joined as a small derived table)."""
    fetches = crawled_page.select("site", "url", "fetched_at", "status", "body")
    sp = site_profiles if site_profiles is not None else detect_site_profiles(
        fetches.where(good_fetch(F.col("status"), F.col("body"))))
    return fetches.join(written_broadcast(sp.select("site")), "site", "left_semi")


def extract_specs(crawled_page: DataFrame, site_profiles: DataFrame | None = None) -> DataFrame:
    """(url, key, value) spec values of the supplier product pages' newest good fetches."""
    specs = latest_good(supplier_fetches(crawled_page, site_profiles), spec_values(F.col("body")).alias("specs"))
    return specs.select("url", F.explode("specs").alias("key", "value"))


DEFAULT_IMAGE_PATTERN = r"/i/([^\"'\s<>]+?)\.jpg"


def image_ids(body: Column, pattern: str = DEFAULT_IMAGE_PATTERN, n: int = 3) -> list[Column]:
    """First ``n`` distinct image ids in first-seen order; empty slots repeat the first, or ''."""
    ids = F.slice(F.array_distinct(F.regexp_extract_all(body, F.lit(pattern), 1)), 1, n)
    first = F.coalesce(F.get(ids, 0), F.lit(""))
    return [F.coalesce(F.get(ids, i), first) for i in range(n)]


def extract_image_urls(crawled_page: DataFrame, pattern: str = DEFAULT_IMAGE_PATTERN, n: int = 3) -> DataFrame:
    """Image id slots of every URL's newest good fetch."""
    slots = image_ids(F.col("body"), pattern, n)
    return latest_good(crawled_page, *[s.alias(f"image_{i + 1}") for i, s in enumerate(slots)]).select(
        "url", *[f"image_{i + 1}" for i in range(n)])


def page_records(fetches: DataFrame, pattern: str = DEFAULT_IMAGE_PATTERN) -> DataFrame:
    """What each page's newest good fetch says about its product: heading, color line, images, specs."""
    body = F.col("body")
    return latest_good(
        fetches,
        H.first_text(body, "h1").alias("h1"),
        H.first_text(body, "h2").alias("h2"),
        *[s.alias(f"image_{i + 1}") for i, s in enumerate(image_ids(body, pattern))],
        spec_values(body).alias("specs"),
    ).select("url", "h1", "h2", "image_1", "image_2", "image_3", "specs")


def products_from_pages(products: DataFrame, fetches: DataFrame, pattern: str = DEFAULT_IMAGE_PATTERN) -> DataFrame:
    """Records for ``products(product_key, name, brand, url)`` from their resolved pages.

    Model is the page's ``h1``, else the name's second word, else the name;
    color is the page's ``h2`` or blank. Products with no resolved URL, or
    whose URL has no good landed page, keep NULL fields and a reject reason,
    so one table holds both the records and what was set aside.
    """
    words = F.split(strip_ws(F.col("name")), r"(?U)\s+")
    recs = page_records(fetches, pattern)
    joined = products.join(recs, "url", "left")
    has_page = F.col("h1").isNotNull() | F.col("specs").isNotNull()
    model = F.coalesce(F.col("h1"), F.when(F.size(words) > 1, F.get(words, 1)), F.col("name"))
    return joined.select(
        "product_key", "name", "brand", "url",
        F.when(has_page, model).alias("model"),
        F.when(has_page, F.coalesce(F.col("h2"), F.lit(""))).alias("color"),
        "image_1", "image_2", "image_3", "specs",
        F.when(F.col("url").isNull(), "unresolved").when(~has_page, "page_missing").alias("reject_reason"),
    )
