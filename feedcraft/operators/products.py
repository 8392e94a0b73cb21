"""Product records from dealer feeds and catalog names.

Dealer feed rows carry ``Item ID``, ``Značka`` (brand), ``Popis`` (name),
``Sklad`` (stock), ``Cena (Dealer)``, ``EAN`` and ``Ukončené``
(discontinued). Names are split into model and colour, turned into search
terms and slugs, and brands are inferred from name prefixes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedcraft.functions.numbers import NUMBER_RE
from feedcraft.functions.text import contains_any, strip_ws, trimmed_or_null
from feedcraft.functions.rows import one_per_key
from feedcraft.sources.registry import written_broadcast

DEALER_HEADERS = {"sku": "Item ID", "brand": "Značka", "name": "Popis", "discontinued": "Ukončené",
                  "stock": "Sklad", "price": "Cena (Dealer)", "ean": "EAN"}
REQUIRED_DEALER_HEADERS = ["Item ID", "Značka", "Popis", "Ukončené"]

# Name suffixes removed (in order, each once) before splitting model and colour.
NOISE_SUFFIXES = [" Original Series", " Series", " Incl. Gigbag", " Incl. Gig Bag", " Incl. Case", " L/H",
                  " Guitars", " Guitar"]
# Words removed from names before building search terms.
SEARCH_NOISE = [" Original Series", " Series", " Guitars", " Guitar"]
# Default phrases that exclude a feed row from onboarding (plain substrings, any case).
EXCLUDE_PATTERNS = ["b-stock", "demo", "left hand", "case", "gig bag", "strap", "cable", "stand", "pedal"]


def dealer_rows(feed_row: DataFrame) -> DataFrame:
    """Distinct rows of feeds whose files carry the dealer headers, with typed cells."""
    has_all = F.forall(F.array(*[F.lit(h) for h in REQUIRED_DEALER_HEADERS]),
                       lambda h: F.map_contains_key("fields", h))
    feeds = feed_row.groupBy("feed").agg(F.bool_or(has_all).alias("ok")).where("ok").select("feed")
    rows = feed_row.join(written_broadcast(feeds), "feed", "left_semi")

    def cell(role):
        return F.try_element_at(F.col("fields"), F.lit(DEALER_HEADERS[role]))

    cells = rows.select(
        "feed", "file", "line_no",
        strip_ws(cell("sku")).alias("sku"),
        strip_ws(cell("brand")).alias("brand"),
        strip_ws(cell("name")).alias("name"),
        strip_ws(cell("discontinued")).alias("discontinued"),
        cell("stock").alias("stock_raw"),
        cell("price").alias("price_raw"),
        cell("ean").alias("ean_raw"),
    )
    return one_per_key(cells, ["file", "line_no"])


def _valid() -> Column:
    return (F.coalesce(F.col("sku"), F.lit("")) != "") & (F.coalesce(F.col("name"), F.lit("")) != "")


def select_brand_rows(dealer: DataFrame, brands: list[str] | None = None,
                      include_discontinued: bool = False) -> DataFrame:
    df = dealer.where(_valid())
    if brands:
        df = df.where(F.upper("brand").isin([b.upper() for b in brands]))
    if not include_discontinued:
        df = df.where(F.coalesce(F.col("discontinued"), F.lit("")) != "1")
    return df


def products_by_brand(dealer: DataFrame) -> DataFrame:
    valid = dealer.where(_valid())
    disc = F.coalesce(F.col("discontinued"), F.lit("")) == "1"
    per = valid.groupBy("brand").agg(F.count_if(~disc).alias("records"), F.count_if(disc).alias("discontinued_skipped"))
    from pyspark.sql import Window

    # One row per brand: the ranking window runs over the aggregate.
    return per.where(F.col("records") > 0).select(
        "brand", "records", "discontinued_skipped",
        F.row_number().over(Window.orderBy("brand")).cast("int").alias("rank"))


def _strip_prefix_ci(name: Column, brand: Column) -> Column:
    prefix = F.concat(F.coalesce(brand, F.lit("")), F.lit(" "))
    starts = F.lower(name).startswith(F.lower(prefix)) & (F.coalesce(brand, F.lit("")) != "")
    return F.when(starts, F.substring(name, F.length(prefix) + 1, F.lit(1 << 30))).otherwise(name)


def _rtrim_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)\s+$", "")


def clean_product_name(name: Column, brand: Column) -> Column:
    """Trimmed name without one leading brand prefix and the noise suffixes (each once, in order)."""
    import re as _re

    s = strip_ws(_strip_prefix_ci(strip_ws(name), brand))
    for suf in NOISE_SUFFIXES:
        s = strip_ws(F.regexp_replace(s, "(?i)" + _re.escape(suf) + r"(?U)\s*$", ""))
    return s


def model_and_color(cleaned: Column, name: Column) -> tuple[Column, Column]:
    """Model = first token plus the following code-like tokens; colour = the rest."""
    tokens = F.filter(F.split(cleaned, r"(?U)\s+"), lambda t: t != "")
    codeish = F.transform(tokens, lambda t, i: (i == 0) | t.rlike(r"[0-9/\-]") | ((F.upper(t) == t) & (F.lower(t) != t)))
    first_bad = F.array_position(codeish, False)
    n = F.when(first_bad == 0, F.size(tokens)).otherwise(first_bad - 1)
    model = F.array_join(F.slice(tokens, F.lit(1), F.greatest(n, F.lit(1)).cast("int")), " ")
    color = F.array_join(F.slice(tokens, (n + 1).cast("int"), F.greatest(F.size(tokens), F.lit(1))), " ")
    empty = F.size(tokens) == 0
    return F.when(empty, name).otherwise(model), F.when(empty, F.lit("")).otherwise(color)


def with_model_color(df: DataFrame, name: str = "name", brand: str = "brand") -> DataFrame:
    """Adds ``model`` and ``color``; the cleaned name is computed once per row."""
    staged = df.withColumn("_clean", clean_product_name(F.col(name), F.col(brand)))
    model, color = model_and_color(F.col("_clean"), F.col(name))
    return staged.withColumn("model", model).withColumn("color", color).drop("_clean")


def search_terms(name: Column, brand: Column) -> Column:
    """Ordered distinct search terms: cleaned name, first 1, 2 and 3 words."""
    prefix = F.concat(F.coalesce(brand, F.lit("")), F.lit(" "))
    s = F.when(name.startswith(prefix) & (F.coalesce(brand, F.lit("")) != ""),
               F.substring(name, F.length(prefix) + 1, F.lit(1 << 30))).otherwise(name)
    for w in SEARCH_NOISE:
        s = F.replace(s, F.lit(w), F.lit(""))
    s = strip_ws(s)
    words = F.filter(F.split(s, r"(?U)\s+"), lambda t: t != "")
    n = F.size(words)

    def first(k):
        return F.array_join(F.slice(words, 1, k), " ")

    terms = F.array(s, first(1), F.when(n >= 2, first(2)).otherwise(first(1)), F.when(n >= 3, first(3)).otherwise(s))
    return F.when(n == 0, F.array().cast("array<string>")).otherwise(F.array_distinct(terms))


def exclude_by_keywords(offers: DataFrame, patterns: list[str] = EXCLUDE_PATTERNS) -> DataFrame:
    """Offers whose name contains none of the phrases, in any case; those without a name stay."""
    return offers.where(~contains_any(F.lower("name"), [p.lower() for p in patterns]))


def dealer_price_text(raw: Column) -> Column:
    """Dealer price as 2-decimal text (half-up); blank or invalid gives ''."""
    t = F.translate(strip_ws(raw), "\"'", "")
    dec = F.when(t.rlike(NUMBER_RE), t.try_cast("decimal(30,8)"))
    return F.coalesce(F.round(dec, 2).cast("decimal(28,2)").cast("string"), F.lit(""))


def strict_int(raw: Column) -> Column:
    t = strip_ws(raw)
    return F.coalesce(F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint")), F.lit(0).cast("bigint"))


def products_from_feed(selected: DataFrame) -> DataFrame:
    return with_model_color(selected).select(
        "file", "line_no", "sku", "brand", "model", "color", "name",
        dealer_price_text(F.col("price_raw")).alias("price"),
        F.coalesce(strip_ws(F.col("ean_raw")), F.lit("")).alias("ean"),
        strict_int(F.col("stock_raw")).alias("quantity"),
    )


def infer_brands(offers: DataFrame, prefixes: DataFrame, default: str = "Unknown") -> DataFrame:
    """Brand of the first matching name prefix (case-sensitive), else ``default``.

    ``prefixes`` has (prefix, brand, priority); lower priority wins. Instead of
    comparing every row with every prefix, each name is cut at the distinct
    prefix lengths and equi-joined to the prefix table.
    """
    lengths = sorted({r[0] for r in prefixes.select(F.length("prefix")).distinct().collect() if r[0]})
    name = strip_ws(F.col("name"))
    cuts = offers.select("file", "line_no", name.alias("_name"))
    if lengths:
        cands = cuts.select("file", "line_no", F.explode(F.array(*[
            F.when(F.length("_name") >= n, F.substring("_name", 1, n)) for n in lengths])).alias("prefix")
        ).where(F.col("prefix").isNotNull())
        hits = cands.join(prefixes, "prefix").groupBy("file", "line_no").agg(
            F.min_by("brand", "priority").alias("brand"))
    else:
        hits = cuts.select("file", "line_no", F.lit(None).cast("string").alias("brand")).limit(0)
    return cuts.join(hits, ["file", "line_no"], "left").select(
        "file", "line_no", F.coalesce("brand", F.lit(default)).alias("brand"))


def maker_prefixes(maker: DataFrame) -> DataFrame:
    """Default prefix list: each maker name + ' ', longest first."""
    return maker.where(F.coalesce(F.col("name"), F.lit("")) != "").select(
        F.concat("name", F.lit(" ")).alias("prefix"), F.col("name").alias("brand"),
        (-F.length("name")).alias("priority"))
