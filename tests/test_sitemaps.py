"""Sitemap URL lists and the crawl URL filter."""

import pytest
from pyspark.sql import functions as F

from feedcraft.operators import sitemaps as SM
from feedcraft.plans import page_stock as PS
from tests.compare import assert_same

# Made-up sitemap documents for the tests.
URLSET = ('<?xml version="1.0"?><urlset xmlns:image="http://example.test/img">'
          '<url><loc> https://a.test/p/1 </loc><image:image><image:loc>https://a.test/i/1.jpg</image:loc>'
          '</image:image></url><url><loc>https://a.test/p/2?x=1&amp;y=2</loc></url>'
          '<url><loc><![CDATA[https://a.test/p/3]]></loc></url></urlset>')
INDEX = ('﻿<?xml version="1.0"?><sitemapindex><sitemap><loc>https://a.test/s-1.xml</loc></sitemap>'
         '<sitemap><loc>/relative.xml</loc></sitemap></sitemapindex>')
HTML = "<html><body><loc>https://a.test/not-a-sitemap</loc></body></html>"

DOCS = [("a.test", "https://a.test/sitemap.xml", 200, URLSET), ("a.test", "https://a.test/index.xml", 200, INDEX),
        ("a.test", "https://a.test/page", 200, HTML), ("a.test", "https://a.test/gone.xml", 404, URLSET),
        ("a.test", "https://a.test/empty.xml", 200, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, "site string, url string, status int, body string")


def _urls(docs, mode):
    rows = SM.sitemap_urls(SM.sitemap_documents(docs), mode).collect()
    return sorted((r["sitemap"].rsplit("/", 1)[1], r["pos"], r["loc"]) for r in rows)


def test_default_mode_takes_direct_locs_or_all_for_an_index(docs):
    assert _urls(docs, "default") == [
        ("index.xml", 1, "https://a.test/s-1.xml"), ("index.xml", 2, "/relative.xml"),
        ("sitemap.xml", 1, "https://a.test/p/1"), ("sitemap.xml", 2, "https://a.test/p/2?x=1&y=2"),
        ("sitemap.xml", 3, "https://a.test/p/3")]


def test_all_mode_includes_image_locs(docs):
    got = [u for u in _urls(docs, "all") if u[0] == "sitemap.xml"]
    assert [u[2] for u in got] == ["https://a.test/p/1", "https://a.test/i/1.jpg", "https://a.test/p/2?x=1&y=2",
                                   "https://a.test/p/3"]


def test_http_mode_keeps_only_absolute_http_values(docs):
    got = _urls(docs, "http")
    assert ("index.xml", 1, "https://a.test/s-1.xml") in got
    assert all(u[2].startswith("http") for u in got)
    assert len([u for u in got if u[0] == "index.xml"]) == 1


def test_unknown_mode_is_rejected():
    with pytest.raises(ValueError):
        SM.loc_values(F.col("body"), "everything")


@pytest.mark.parametrize("blacklist,required,suffix", [
    ([], None, None), (["/p/1"], None, None), (["/i/", "?"], "/p/", None), ([], None, ".xml"), (["P"], "a.test", "3"),
])
def test_filter_agrees_with_plain_python(spark, docs, blacklist, required, suffix):
    urls = SM.sitemap_urls(SM.sitemap_documents(docs), "all")
    got = sorted(r["loc"] for r in SM.filter_urls(urls, blacklist, required, suffix).collect())
    want = sorted(r["loc"] for r in urls.collect()
                  if not any(b in r["loc"] for b in blacklist)
                  and (required is None or required in r["loc"]) and (suffix is None or r["loc"].endswith(suffix)))
    assert got == want


def test_sitemap_query_matches_reference_sql(spark, sf001, duck001):
    assert_same(PS.extract_sitemap_urls(spark, sf001), duck001, PS.SITEMAP_URLS_SQL)


def test_image_slots_match_reference_sql(spark, sf001, duck001):
    assert_same(PS.extract_image_urls(spark, sf001), duck001, PS.IMAGE_SLOTS_SQL)
