"""Stored reports round trip; search-result resolution; spec descriptions."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from feedcraft.functions.slugs import guess_slug
from feedcraft.operators import descriptions as DS
from feedcraft.operators import search as SE
from feedcraft.operators.audit import main_texts
from feedcraft.plans import landed_requests
from feedcraft.sources import reports as RP
from feedcraft.sources.report_files import report_issues

RUN_TS = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def test_empty_report_folder_reads_as_no_rows(spark):
    assert RP.scan_reports(spark, tempfile.mkdtemp(prefix="no-reports-")).count() == 0


def test_resolution_by_rank_then_link_order_with_guess_fallback(spark):
    terms = spark.createDataFrame(
        [("p1", "s", 1, "Alpha One"), ("p1", "s", 2, "Alpha"), ("p2", "s", 1, "Beta"), ("p3", "s", 1, "Gamma")],
        "product_key string, site string, rank int, term string")
    # Made-up landed search pages.
    pages = spark.createDataFrame([
        ("s", "https://s.test/search?q=Alpha+One", 200, '<a href="/products/alpha-case">x</a><a href="/search?q=a">y</a>',
         "2026-01-01 00:00:00"),
        ("s", "https://s.test/search?q=Alpha", 200, '<a href="/categories/a">c</a><a href="/products/alpha-1">a</a>'
                                                    '<a href="https://s.test/products/alpha-2">b</a>',
         "2026-01-01 00:00:00"),
        ("s", "https://s.test/search?q=Beta", 200, '<a href="/products/beta">old</a>', "2026-01-01 00:00:00"),
        ("s", "https://s.test/search?q=Beta", 200, '<a href="/products">all</a><a href="/products/beta-new">b</a>',
         "2026-01-02 00:00:00"),
    ], "site string, url string, status int, body string, fetched_at string").selectExpr(
        "site", "url", "status", "body", "cast(fetched_at as timestamp) fetched_at")
    guesses = spark.createDataFrame([("p3", "https://s.test/products/gamma"), ("p1", "https://s.test/products/x")],
                                    "product_key string, url string")
    got = {r["product_key"]: (r["url"], r["source"], r["term_rank"])
           for r in SE.resolve_product_urls(terms, SE.search_links(pages), guesses).collect()}
    assert got == {"p1": ("https://s.test/products/alpha-1", "search", 2),
                   "p2": ("https://s.test/products/beta-new", "search", 1),
                   "p3": ("https://s.test/products/gamma", "guess", None)}


def test_answered_guesses_resolve_what_searches_do_not(spark, sf001):
    last = {}
    for r in spark.read.parquet(f"{sf001}/brand_page.parquet").where("term is null").orderBy("fetched_at").collect():
        last[r["url"]] = r["status"]
    names = main_texts(spark.read.parquet(f"{sf001}/product_text.parquet")).select("product_id", guess_slug(F.col("name")).alias("slug"))
    slugs = {r["product_id"]: r["slug"] for r in names.collect()}
    urls = {p: f"https://www.brand-catalog.example/products/{s}" for p, s in slugs.items()}
    answered = {p: u for p, u in urls.items() if last.get(u) == 200}
    got = {r["product_key"]: r for r in landed_requests.resolve_product_urls(spark, sf001).collect()}
    assert answered and answered.keys() <= got.keys()
    assert {p: r["url"] for p, r in got.items() if r["source"] == "guess"} == {p: u for p, u in answered.items() if got[p]["source"] != "search"}
    records = {r["product_key"]: r["reject_reason"] for r in landed_requests.products_from_pages(spark, sf001).collect()}
    assert records.keys() == got.keys() and not any(records[p] for p in answered if got[p]["source"] == "guess")


def test_a_guess_needs_no_search(spark):
    terms = spark.createDataFrame([("p1", "s", 1, "Alpha")], "product_key string, site string, rank int, term string")
    links = spark.createDataFrame([], "site string, origin string, term string, pos int, href string")
    guesses = spark.createDataFrame([("p2", "https://s.test/products/beta")], "product_key string, url string")
    got = {tuple(r) for r in SE.resolve_product_urls(terms, links, guesses).collect()}
    assert got == {("p1", None, None, None), ("p2", "https://s.test/products/beta", "guess", None)}


def test_spec_description_variants_and_pickup_class(spark):
    rows = [("B", "M1", "Red", "", "", "", {"Bridge PU": "Seymour Duncan JB", "Neck PU": "EMG 60", "Body": "Alder"}),
            ("B", "M2", "", "", "", "", {"Bridge PU": "Fishman <X>"}),
            ("B", "M3", None, "", "", "", {})]
    df = spark.createDataFrame(rows, "brand string, model string, color string, image_1 string, image_2 string, "
                                     "image_3 string, specs map<string,string>")
    got = {r["model"]: r for r in DS.describe_from_specs(df).collect()}
    assert [got[m]["pickup_class"] for m in ("M1", "M2", "M3")] == ["mixed", "active", "unknown"]
    assert "at the neck EMG 60, at the bridge Seymour Duncan JB." in got["M1"]["description"]
    assert "Made with a body of Alder." in got["M1"]["description"]
    assert "<h2>B M1 in Red</h2>" in got["M1"]["description"]
    assert "<td>Fishman &lt;X&gt;</td>" in got["M2"]["description"]
    assert got["M3"]["description"] == "<article><h2>B M3</h2></article>"


def test_reports_flatten_with_unreadable_files_set_aside(spark):
    # Made-up report files.
    files = spark.createDataFrame([
        ("a", '{"timestamp": "2026-01-01T00:00:00Z", "pages": [{"url": "u", "status": 200, "issues": [{"severity": "error", "msg": "m"}, {"severity": "error", "msg": "m"}]},'
              ' {"url": "v", "status": "error", "issues": []}], "global_checks": {"robots": {"issues": [{"severity": "info", "msg": "n"}]}}}'),
        ("b", '{"timestamp": "2026-01-02T00:00:00Z", "products": [{"id": 7, "i": ["no_ean"], "x": ["few_images"]}, {"id": 8}]}'),
        ("c", '{"timestamp": "2026-01-0'), ("d", ""), ("e", None)], "path string, body string")
    got = sorted((r["path"], r["kind"], r["item"], r["message"]) for r in report_issues(files).collect() if r["kind"] != "unreadable")
    assert got == [("a", "page", "u", "m"), ("a", "site", "robots", "n"), ("b", "product", "7", "few_images"), ("b", "product", "7", "no_ean")]
    assert {r["path"] for r in report_issues(files).where("kind = 'unreadable'").collect()} == {"c", "d", "e"}
