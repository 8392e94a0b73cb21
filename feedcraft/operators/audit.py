"""Catalog completeness audit.

The audit scores every enabled product against ten core listing rules and two
unscored extras, then summarizes the result for a report and a dashboard.

Plan shape: every join is on ``product_id``. Child tables are aggregated to
one row per product *before* joining (a single union + groupBy for gallery and
category counts), so no join multiplies rows, and the aggregates come out
hash-partitioned on ``product_id`` for the joins that follow. The maker table
is small and fixed; Spark's own size estimate turns that join into a
broadcast and falls back to a sort-merge join if it ever grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedcraft.functions.text import strip_ws
from feedcraft.functions.rows import one_per_key

# The ten scored audit codes, in report order, then the two unscored extras.
CORE_CODES = [
    "no_name",
    "no_description",
    "short_description",
    "no_meta_title",
    "no_meta_description",
    "no_seo_url",
    "no_image",
    "no_manufacturer",
    "no_price",
    "no_model",
]
EXTRA_CODES = ["no_extra_images", "no_category"]
ALL_CODES = CORE_CODES + EXTRA_CODES

# Main image values that mean "no image".
PLACEHOLDER_IMAGES = ["no_image.png", "placeholder.png"]
SHORT_DESCRIPTION_CHARS = 50
NO_MANUFACTURER_LABEL = "No Manufacturer"

PRODUCT_QUERY_RE = r"^product_id=([0-9]+)$"


def child_counts(product_image: DataFrame, product_category: DataFrame) -> DataFrame:
    """Gallery images and category links per product that has any.

    One shuffle: both child tables are unioned and summed with map-side
    partial aggregation.
    """
    imgs = product_image.select("product_id", F.lit(1).alias("img"), F.lit(0).alias("cat"))
    cats = product_category.select("product_id", F.lit(0).alias("img"), F.lit(1).alias("cat"))
    return (
        imgs.unionByName(cats)
        .groupBy("product_id")
        .agg(F.sum("img").cast("bigint").alias("images"), F.sum("cat").cast("bigint").alias("categories"))
    )


def product_slugs(url_alias: DataFrame, store_id: int | None = 0, language_id: int | None = 1) -> DataFrame:
    """Newest product slug per product (greatest ``seo_url_id`` wins).

    With ``store_id``/``language_id`` set to None, one row per product, store
    and language instead.
    """
    df = url_alias.where(F.col("query").rlike(PRODUCT_QUERY_RE))
    keys = ["product_id"]
    if store_id is not None:
        df = df.where(F.col("store_id") == store_id)
    else:
        keys.append("store_id")
    if language_id is not None:
        df = df.where(F.col("language_id") == language_id)
    else:
        keys.append("language_id")
    df = df.withColumn("product_id", F.regexp_extract("query", PRODUCT_QUERY_RE, 1).try_cast("bigint"))
    return df.groupBy(*keys).agg(
        F.max_by("keyword", "seo_url_id").alias("keyword"),
        F.count(F.lit(1)).alias("aliases"),
    )


def main_texts(product_text: DataFrame, language_id: int = 1) -> DataFrame:
    """One text row per product in the given language (copies collapse)."""
    return one_per_key(
        product_text.where(F.col("language_id") == language_id)
        .select("product_id", "name", "description", "meta_title", "meta_description"),
        ["product_id"])


def enrich_catalog(
    catalog_product: DataFrame,
    product_text: DataFrame,
    url_alias: DataFrame,
    product_image: DataFrame,
    product_category: DataFrame,
    maker: DataFrame,
    language_id: int = 1,
    store_id: int = 0,
) -> DataFrame:
    """Each enabled product with its main texts, slug, child counts and brand."""
    products = catalog_product.where(F.col("status") == 1).select(
        "product_id", "model", "sku", "price", "image", "manufacturer_id"
    )
    slugs = product_slugs(url_alias, store_id, language_id).select("product_id", F.col("keyword").alias("slug"))
    makers = one_per_key(maker.select("manufacturer_id", F.col("name").alias("manufacturer")), ["manufacturer_id"])
    return (
        products.join(main_texts(product_text, language_id), "product_id", "left")
        .join(slugs, "product_id", "left")
        .join(child_counts(product_image, product_category), "product_id", "left")
        .join(makers, "manufacturer_id", "left")
        .select(
            "product_id",
            "model",
            "sku",
            "price",
            "image",
            "manufacturer_id",
            "name",
            "description",
            "meta_title",
            "meta_description",
            F.coalesce("slug", F.lit("")).alias("slug"),
            F.coalesce("images", F.lit(0).cast("bigint")).alias("images"),
            F.coalesce("categories", F.lit(0).cast("bigint")).alias("categories"),
            F.coalesce("manufacturer", F.lit("")).alias("manufacturer"),
        )
    )


def _blank(c: Column) -> Column:
    return c.isNull() | (strip_ws(c) == "")


def _rule_array(rules: list[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in rules]))


def audit_rules(enriched: DataFrame) -> DataFrame:
    """Adds ``issue_list``, ``extra_list``, ``core_count`` and ``score``."""
    desc_text = strip_ws(F.regexp_replace(F.coalesce("description", F.lit("")), r"<[^>]*>", ""))
    core = [
        ("no_name", _blank(F.col("name"))),
        ("no_description", desc_text == ""),
        ("short_description", (desc_text != "") & (F.length(desc_text) < SHORT_DESCRIPTION_CHARS)),
        ("no_meta_title", _blank(F.col("meta_title"))),
        ("no_meta_description", _blank(F.col("meta_description"))),
        ("no_seo_url", F.col("slug") == ""),
        ("no_image", _blank(F.col("image")) | F.col("image").isin(PLACEHOLDER_IMAGES)),
        ("no_manufacturer", F.col("manufacturer_id").isNull() | (F.col("manufacturer_id") == 0)),
        ("no_price", F.col("price").isNull() | (F.col("price") <= 0)),
        ("no_model", _blank(F.col("model"))),
    ]
    extras = [
        ("no_extra_images", F.col("images") == 0),
        ("no_category", F.col("categories") == 0),
    ]
    return (
        enriched.withColumn("issue_list", _rule_array(core))
        .withColumn("extra_list", _rule_array(extras))
        .withColumn("core_count", F.size("issue_list"))
        .withColumn("score", F.round(F.lit(100.0) * (10 - F.col("core_count")) / 10).cast("int"))
    )


def audit_products(enriched: DataFrame) -> DataFrame:
    """Audit rows with arrays kept (``issue_list``/``extra_list``) for summaries."""
    scored = audit_rules(enriched)
    return scored.select(
        "product_id",
        F.substring(F.coalesce("name", F.lit("")), 1, 80).alias("name"),
        F.substring(F.coalesce("model", F.lit("")), 1, 40).alias("model"),
        F.coalesce(strip_ws(F.col("sku")), F.lit("")).alias("sku"),
        "price",
        "manufacturer",
        F.array_join("issue_list", ",").alias("issues"),
        F.array_join("extra_list", ",").alias("extras"),
        "score",
        "issue_list",
        "extra_list",
        "core_count",
    )


AUDIT_COLUMNS = ["product_id", "name", "model", "sku", "price", "manufacturer", "issues", "extras", "score"]


def _half_up_ratio(num: Column, den: Column, scale: int) -> Column:
    """round_half_up(100 * num / den, scale) computed exactly in integers; 0 when den is 0."""
    factor = 10**scale
    a = num.cast("bigint") * (200 * factor) + den
    b = den.cast("bigint") * 2
    q = ((a - a % b) / b).cast("bigint")
    return F.when(den == 0, F.lit(0)).otherwise(q / factor if scale else q)


def pct_whole(num: Column, den: Column) -> Column:
    return _half_up_ratio(num, den, 0).cast("int")


def pct_one_place(num: Column, den: Column) -> Column:
    return _half_up_ratio(num, den, 1).cast("double")


def completeness_summary(audit: DataFrame) -> DataFrame:
    agg = audit.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("core_count") == 0).alias("complete"),
    )
    return agg.select(
        "total",
        "complete",
        (F.col("total") - F.col("complete")).alias("incomplete"),
        pct_one_place(F.col("complete"), F.col("total")).alias("pct_complete"),
    )


def issue_summary(audit: DataFrame) -> DataFrame:
    """One row per audit code, zero counts kept, from a single aggregation."""
    codes = audit.select(F.concat("issue_list", "extra_list").alias("codes"))
    agg = codes.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.array_contains("codes", c)).alias(c) for c in ALL_CODES],
    )
    stack = ", ".join(f"'{c}', {str(c in CORE_CODES).lower()}, `{c}`" for c in ALL_CODES)
    long = agg.selectExpr("total", f"stack({len(ALL_CODES)}, {stack}) AS (code, core, products)")
    return long.select(
        "code",
        "core",
        F.col("products").cast("bigint").alias("products"),
        pct_whole(F.col("products"), F.col("total")).alias("pct"),
    )


def completeness_by_manufacturer(audit: DataFrame) -> DataFrame:
    """Per brand totals, largest brands first; '' reported as 'No Manufacturer'."""
    brand = F.when(F.col("manufacturer") == "", F.lit(NO_MANUFACTURER_LABEL)).otherwise(F.col("manufacturer"))
    per = audit.groupBy(brand.alias("manufacturer")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("core_count") == 0).alias("complete"),
    )
    pct = pct_whole(F.col("complete"), F.col("total"))
    # One row per brand: the ranking window runs over the aggregate, not the products.
    rank_w = Window.orderBy(F.col("total").desc(), F.col("manufacturer").asc())
    return per.select(
        "manufacturer",
        "total",
        "complete",
        (F.col("total") - F.col("complete")).alias("incomplete"),
        pct.alias("pct"),
        F.when(pct >= 80, "good").when(pct >= 50, "fair").otherwise("poor").alias("band"),
        F.row_number().over(rank_w).cast("int").alias("rank"),
    )


def worst_products(audit: DataFrame, k: int = 50) -> DataFrame:
    """The k least complete products; planned as a top-k, not a full sort."""
    order = [(F.col("core_count") == 0).asc(), F.col("score").asc(), F.col("product_id").asc()]
    top = audit.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "product_id", "score", "issues"
    )


def filter_audit(
    audit: DataFrame,
    status: str | None = None,
    brand: str | None = None,
    issue: str | None = None,
    search: str | None = None,
) -> DataFrame:
    """Rows passing every given filter (AND)."""
    df = audit
    if status == "done":
        df = df.where(F.col("core_count") == 0)
    elif status == "todo":
        df = df.where(F.col("core_count") > 0)
    if brand is not None:
        df = df.where(F.col("manufacturer") == ("" if brand == NO_MANUFACTURER_LABEL else brand))
    if issue is not None:
        df = df.where(F.array_contains("issue_list", issue))
    if search:
        s = search.lower()
        df = df.where(
            F.lower("name").contains(s) | F.lower("model").contains(s) | F.col("product_id").cast("string").contains(s)
        )
    return df


SORT_KEYS = {"score": "score", "name": "name", "manufacturer": "manufacturer", "id": "product_id"}


def page_audit(audit: DataFrame, total: int, sort: str = "score", direction: str = "asc", page: int = 0,
               size: int = 50) -> DataFrame:
    """One page of sorted rows. ``total`` is the audit row count (a scalar).

    The page is planned as sort + offset + limit (a top-k); the position
    window then runs over at most ``size`` rows.
    """
    key = F.col(SORT_KEYS[sort])
    key = key.desc() if direction == "desc" else key.asc()
    order = [key, F.col("product_id").asc()]
    pages = max(1, -(-total // size))
    page = min(max(page, 0), pages - 1)
    start = page * size
    rows = audit.orderBy(*order).offset(start).limit(size) if start else audit.orderBy(*order).limit(size)
    w = Window.orderBy(*order)
    return rows.select(
        (F.row_number().over(w) + F.lit(start)).cast("bigint").alias("pos"),
        "product_id",
        "name",
        "manufacturer",
        "score",
    )


def scan_catalog(catalog_product: DataFrame, product_text: DataFrame, language_id: int = 1) -> DataFrame:
    names = main_texts(product_text, language_id).select("product_id", "name")
    return (
        catalog_product.where(F.col("status") == 1)
        .select("product_id", "sku", "model", "price")
        .join(names, "product_id", "left")
    )


def audit_product_names(enriched: DataFrame) -> DataFrame:
    """Names that shout the brand or omit the model, with a suggested fix."""
    df = enriched.where(~_blank(F.col("name")) & ~_blank(F.col("manufacturer")))
    upper_brand = F.upper("manufacturer")
    caps = F.col("name").contains(upper_brand) & (F.col("manufacturer") != upper_brand)
    model = strip_ws(F.col("model"))
    no_model = (F.coalesce(model, F.lit("")) != "") & ~F.lower("name").contains(F.lower(model))
    fixed = F.when(caps, F.replace(F.col("name"), upper_brand, F.col("manufacturer"))).otherwise(F.col("name"))
    suggested = F.when(no_model, F.concat(fixed, F.lit(" "), model)).otherwise(fixed)
    flags = F.array_compact(F.array(F.when(caps, F.lit("brand_all_caps")), F.when(no_model, F.lit("model_not_in_name"))))
    return (
        df.select("product_id", "name", flags.alias("flag_list"), suggested.alias("suggested"))
        .where(F.size("flag_list") > 0)
        .select("product_id", "name", F.array_join("flag_list", ",").alias("flags"), "suggested")
    )
