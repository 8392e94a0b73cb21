"""Resolve each product's page from landed shop search results.

A product has ranked search terms (see ``products.search_terms``). For each
term a fetcher lands the shop's search page ``<site>/search?q=<term>``. The
product's page is the first acceptable link by term rank, then by link
order on that page. A link is acceptable when it contains the product-path
marker, does not end with it, is not a search or category link and has no
excluded word (accessories and other product lines). Relative links are made
absolute against the search page's origin. A product no search resolves
falls back to its guessed URL when that URL answered 200.

Work per product is bounded: at most a few terms, each meeting the links of
one search page, so the join emits products × links-per-page rows and the
choice is a ``min_by`` per product, never a collection of all candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedcraft.functions import html as H

# Path part that marks a product page link in search results.
PRODUCT_MARKER = "/products/"
# Words in a product path that mark accessories.
ACCESSORY_WORDS = ("case", "bag", "strap")


def search_links(search_pages: DataFrame, param: str = "q") -> DataFrame:
    """Links of landed search pages: ``site, origin, term, pos, href`` (1-based, page order).

    Only status-200 pages count, and of a page fetched twice the last fetch. The
    term is read from the URL unless the pages have a ``term`` column.
    """
    pages = search_pages
    if "term" not in pages.columns:
        pages = pages.withColumn("term", F.url_decode(F.regexp_extract(F.col("url"), rf"[?&]{param}=([^&#]*)", 1)))
    hrefs = F.filter(F.transform(H.start_tags(H.without_scripts(F.col("body")), "a", H.attr_present("href")),
                                 lambda a: H.attr_value(a, "href")), lambda h: h.isNotNull())
    latest = pages.groupBy("url").agg(
        F.max_by(F.struct("site", "term", "status", "body"), "fetched_at").alias("p")).select("url", "p.*")
    return latest.where(F.col("status") == 200).select(
        "site", F.regexp_extract("url", r"^([a-z]+://[^/]+)", 1).alias("origin"), "term",
        F.posexplode(hrefs).alias("p", "href"),
    ).select("site", "origin", "term", (F.col("p") + 1).cast("int").alias("pos"), "href")


def acceptable_link(href: Column, marker: str = PRODUCT_MARKER, excluded: tuple[str, ...] = ACCESSORY_WORDS) -> Column:
    """Whether a link's path leads to one product's page and names no excluded word."""
    path = F.lower(F.regexp_replace(href, r"^[a-z]+://[^/]+|[?#].*$", ""))
    slug = F.when(path.startswith(marker), F.substring(path, len(marker) + 1, F.length(path)))
    return F.coalesce(slug.rlike("^[^/]+/?$") & ~F.arrays_overlap(F.split(slug, "[^a-z0-9]+"), F.array(*map(F.lit, excluded))), F.lit(False))


def absolute(href, origin):
    return F.when(href.rlike(r"^https?://"), href).otherwise(F.concat(origin, href))


def resolve_product_urls(terms: DataFrame, links: DataFrame, guessed: DataFrame | None = None,
                         marker: str = PRODUCT_MARKER, excluded: tuple[str, ...] = ACCESSORY_WORDS) -> DataFrame:
    """Per product: the resolved URL, how it was found, and the term rank that found it.

    ``terms``: ``product_key, site, rank, term``. ``links``: output of
    :func:`search_links`. ``guessed``: ``product_key, url`` of guessed URLs
    that answered 200 (optional); its products need no terms. Products with
    neither keep a NULL URL.
    """
    ok = links.where(acceptable_link(F.col("href"), marker, excluded)).select(
        "site", "term", "pos", absolute(F.col("href"), F.col("origin")).alias("href"))
    found = terms.join(ok, ["site", "term"]).groupBy("product_key").agg(
        F.min_by(F.struct("href", "rank"), F.struct("rank", "pos")).alias("hit"))
    products = terms.select("product_key").distinct()
    out = products.join(found, "product_key", "left")
    if guessed is not None:
        out = out.join(guessed.select("product_key", F.col("url").alias("guess")), "product_key", "full")
    else:
        out = out.withColumn("guess", F.lit(None).cast("string"))
    return out.select(
        "product_key",
        F.coalesce(F.col("hit.href"), F.col("guess")).alias("url"),
        F.when(F.col("hit").isNotNull(), "search").when(F.col("guess").isNotNull(), "guess").alias("source"),
        F.col("hit.rank").cast("int").alias("term_rank"),
    )


def guessed_urls(products: DataFrame, landed: DataFrame, marker: str = PRODUCT_MARKER) -> DataFrame:
    """``product_key, url`` of guessed product URLs whose last landed fetch answered 200.

    ``products`` carries ``product_key, slug`` and ``landed`` the fetches of one
    site; the guess is the site's ``marker + slug``. A product without a slug has
    no guess.
    """
    guesses = products.where(F.col("slug").isNotNull()).select("product_key", F.concat(F.lit(marker), "slug").alias("path"))
    answered = landed.groupBy("url").agg(F.max_by("status", "fetched_at").alias("status")).where(
        F.col("status") == 200).select("url", F.regexp_extract("url", r"^[a-z]+://[^/]+(/.*)$", 1).alias("path"))
    return guesses.join(answered, "path").groupBy("product_key").agg(F.min("url").alias("url"))
