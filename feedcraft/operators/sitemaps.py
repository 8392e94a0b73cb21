"""Sitemaps → crawl URL lists, and the URL filter a crawl applies to them.

A sitemap is a landed document whose root element is ``urlset`` or
``sitemapindex``. Its ``loc`` values are read with bounded regular
expressions in one projection per document, then exploded with their
1-based position, so the work is a map-only stage over the documents and
the URL list keeps document order. There is no dedup and no recursion into
child sitemaps; a crawl that wants children joins the list back to the
landed documents.

Modes:

* ``default``: the ``loc`` that is a direct child of each ``url`` element;
  a document with no ``url`` elements (an index) gives every ``loc``.
* ``all``: every ``loc`` element, prefixed ones such as image locs included.
* ``http``: the ``all`` values that start with ``http://`` or ``https://``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedcraft.functions import html as H
from feedcraft.functions.text import strip_ws

MODES = ("default", "all", "http")

# Root element after an optional XML declaration, doctype and comments.
_ROOT_RE = r"(?s)^\uFEFF?\s*(?:<\?[^>]*\?>\s*|<!--.*?-->\s*|<!DOCTYPE[^>]*>\s*)*<(?:[\w.-]+:)?(?:urlset|sitemapindex)[\s/>]"
_URL_RE = r"(?s)<(?:[\w.-]+:)?url(?:\s[^>]*)?>(.*?)</(?:[\w.-]+:)?url\s*>"
# A loc element with any namespace prefix; the value is its text.
_ANY_LOC_RE = r"(?s)<(?:[\w.-]+:)?loc(?:\s[^>]*)?>(.*?)</(?:[\w.-]+:)?loc\s*>"
# Child elements of a url entry other than loc, removed with their content so
# that only direct loc children remain.
_NON_LOC_CHILD_RE = r"(?s)<((?:[\w.-]+:)?(?!loc[\s>/])[\w.-]+)(?:\s[^>]*)?>.*?</\1\s*>"


def is_sitemap(status: Column, body: Column) -> Column:
    """A status-200 body with a ``urlset`` or ``sitemapindex`` root."""
    return F.coalesce((status == 200) & body.rlike(_ROOT_RE), F.lit(False))


def sitemap_documents(pages: DataFrame) -> DataFrame:
    """Status-200 pages whose body is a sitemap (``urlset`` or ``sitemapindex`` root)."""
    return pages.where(is_sitemap(F.col("status"), F.col("body")))


def _value(raw: Column) -> Column:
    """Text of a loc element: CDATA unwrapped, entities decoded once, trimmed."""
    unwrapped = F.regexp_replace(raw, r"(?s)<!\[CDATA\[(.*?)\]\]>", "$1")
    return strip_ws(H.decode(unwrapped))


def loc_values(body: Column, mode: str = "default") -> Column:
    """The ``loc`` values of one sitemap body, in document order, for a mode."""
    if mode not in MODES:
        raise ValueError(f"unknown sitemap mode {mode!r}; expected one of {MODES}")
    every = F.transform(F.regexp_extract_all(body, F.lit(_ANY_LOC_RE), 1), _value)
    if mode == "all":
        return every
    if mode == "http":
        return F.filter(every, lambda v: v.startswith("http://") | v.startswith("https://"))
    entries = F.regexp_extract_all(body, F.lit(_URL_RE), 1)
    direct = F.flatten(F.transform(
        entries,
        lambda e: F.transform(
            F.regexp_extract_all(F.regexp_replace(e, _NON_LOC_CHILD_RE, ""), F.lit(_ANY_LOC_RE), 1), _value),
    ))
    return F.when(F.size(entries) > 0, direct).otherwise(every)


def sitemap_urls(documents: DataFrame, mode: str = "default") -> DataFrame:
    """One row per sitemap URL and 1-based position: ``sitemap, pos, loc``."""
    return documents.select(
        F.col("url").alias("sitemap"), F.posexplode(loc_values(F.col("body"), mode)).alias("p", "loc")
    ).select("sitemap", (F.col("p") + 1).cast("int").alias("pos"), "loc")


def filter_urls(urls: DataFrame, blacklist: list[str] | tuple[str, ...] = (), required: str | None = None,
                suffix: str | None = None, col: str = "loc") -> DataFrame:
    """Drop URLs containing any blacklisted substring (case-sensitive).

    Optionally a URL must also contain ``required`` and end with ``suffix``.
    Order and repeated URLs are kept; this is a filter over the list, so it
    runs inside the scan's stage with no shuffle.
    """
    u = F.col(col)
    keep = F.lit(True)
    for b in blacklist:
        keep = keep & ~u.contains(b)
    if required:
        keep = keep & u.contains(required)
    if suffix:
        keep = keep & u.endswith(suffix)
    return urls.where(F.coalesce(keep, F.lit(False)))
