"""Stock and SEO facts read from small pages made up for these tests."""

import datetime as dt

import pytest

from feedcraft.operators.pages import PROFILES, crawl_stock

PAGES = "site string, url string, final_url string, status int, body string, fetched_at timestamp"
LONG_SCRIPT = "var pad = '" + "x" * 25_000 + "';"


def pushed(product):
    return f"<script>{LONG_SCRIPT} dataLayer.push({{\"product\": {product}}});</script>"


# Profile -> [(page, (sku, name, quantity[, price]) or None when the page gives no row)].
CASES = {
    "table_cell": [
        ("<h1> Red <b> Amp </b></h1><td class='a td_katalog_detail_polozka'>K1</td><span class=skladem>skladom 0 ks</span>", ("K1", "RedAmp", 1)),
        ("<td class='td_katalog_detail_polozka'>K&amp;2</td><span class='skladem'>1 200 ks</span>", ("K&2", "N/A", 1)),
        ("<td class='td_katalog_detail_polozka'>K3</td><span class='skladem'>na dotaz</span>", ("K3", "N/A", 0)),
        ("<!-- <td class='td_katalog_detail_polozka'>K4</td> --><h1>No code</h1>", None),
        ("<span class='skladem'><span>Sklad</span> <span>3</span> ks</span><td class='td_katalog_detail_polozka'>K&#53;</td>", ("K5", "N/A", 3)),
    ],
    "pattern_sku": [
        ("<strong>Novinka</strong><strong>12.345</strong><strong>SKLADEM</strong><h1 class='product-detail__title'>A</h1>", ("12.345", "A", 1)),
        ("<span itemprop='sku'>S</span><strong itemprop='sku'>B-1</strong><h1>other</h1>", ("B-1", "N/A", 0)),
        ("<span itemprop='sku'>S</span>", ("S", "N/A", 0)),
    ],
    "icon_stock": [
        ("<h1 class='col-xs-12 x'>A</h1><span title='a>b' itemprop='sku'>I1</span><i class='ico av-7'></i>", ("I1", "A", 1)),
        ("<h1>A</h1><span itemprop='sku'>I2</span><i class='av-70'></i>", ("I2", "N/A", 0)),
    ],
    "microdata": [
        ("<h1>A</h1><span class='code'>M1</span><span class='availability-amount'>(>5 ks)</span>", ("M1", "A", 5)),
        ("<h1>A</h1><meta itemprop='sku' content=' M2 '><span class='stock-amount'>Skladem</span>", ("M2", "A", 0)),
        ("<h1>A</h1><span class='code'></span><span itemprop='sku'>M3</span>", None),
        ("<span class='code'>M4</span>", None),
    ],
    "delivery_phrase": [
        ("<h1>A</h1><span itemprop='sku' class='product-detail-ordernumber'>D1</span><p class='delivery-information'>Sofort verfügbar, 2 Tage</p>", ("D1", "A", 1)),
        ("<span itemprop='sku' class='product-detail-ordernumber'>D3</span><p class='delivery-information'>Sofort verf&uuml;gbar</p>", ("D3", "N/A", 1)),
        ("<span class='product-detail-ordernumber'>D0</span><span itemprop='sku' class='product-detail-ordernumber'>D2</span>", ("D2", "N/A", 0)),
    ],
    "first_strong": [
        ("<strong> </strong><strong>F1</strong><h1 class='product-name'>A</h1><span class='in-stock sign'>skladom 0 ks</span>", ("F1", "A", 0)),
        ("<strong>F2</strong><span class='sign in-stock'>Skladom</span>", ("F2", "N/A", 1)),
        ("<strong>F3</strong><span class='sign'>5</span>", ("F3", "N/A", 0)),
    ],
    "labelled_code": [
        ("<h1>A</h1><div>Obj. kód:&nbsp;<b>L1</b></div><span class='dostupnost'>skladom 0 ks</span>", ("L1", "A", 1)),
        ("<div>Obj. k&oacute;d: L3</div><span class='dostupnost'>skladom <span>a</span> 3 ks</span>", ("L3", "N/A", 3)),
        ("<div>Obj. kód: L2</div><span class='dostupnost'>do 7 dní</span>", ("L2", "N/A", 0)),
    ],
    "embedded_json": [
        (pushed('{"code": "J1", "name": "A", "priceWithVat": 5, "codes": [{"quantity": ">5"}]}'), ("J1", "A", 5)),
        (pushed('{"code": "J2", "priceWithVat": 5, "codes": [{"quantity": "many"}]}'), ("J2", "N/A", 1)),
        (pushed('{"code": "J3", "priceWithVat": 5, "codes": [{"quantity": 2.5}]}'), ("J3", "N/A", 1)),
        (pushed('{"code": "J4", "priceWithVat": 5}'), ("J4", "N/A", 0)),
        (pushed('{"code": "J5"}'), None),
        ("<script>dataLayer.push({\"page\": {\"type\": \"x\"}}); dataLayer.push({\"product\": {\"code\": \"J7\", \"priceWithVat\": 5}}); go();</script>", ("J7", "N/A", 0)),
        (pushed('{"code": "J6", "priceWithVat": '), None),
    ],
    "priced_stock": [
        ("<h1>A</h1><span class='js_kod'>P1</span><span class='price'>1 200,50&nbsp;€</span><span class='status js_dostupnost'>Skladem (>5 ks)</span>", ("P1", "A", 5, "1200,50")),
        ("<span class='js_kod'>P2</span><span class='status js_dostupnost'>Skladem 3 ks</span>", ("P2", "N/A", 1, "0")),
        ("<span class='js_kod'>P3</span><span class='js_dostupnost status'>Skladem</span>", ("P3", "N/A", 0, "0")),
    ],
}


def pages(spark, rows):
    at = dt.datetime(2024, 5, 1)
    return spark.createDataFrame([(s, u, u, 200, b, at) for s, u, b in rows], PAGES)


@pytest.fixture(scope="module")
def stock(spark):
    """Rows of all cases by URL; each profile has a site of its own."""
    crawl = pages(spark, [(p, f"{p}/{k}", body) for p, cases in CASES.items() for k, (body, _) in enumerate(cases)])
    sites = spark.createDataFrame([(p, p) for p in CASES], "site string, profile string")
    return {r["url"]: (r["sku"], r["name"], r["quantity"], r["price"]) for r in crawl_stock(crawl, sites).collect()}


@pytest.mark.parametrize("profile", PROFILES)
def test_profile_reads_stock(stock, profile):
    wanted = {f"{profile}/{k}": (*row, None)[:4] for k, (_, row) in enumerate(CASES[profile]) if row}
    assert {url: row for url, row in stock.items() if url.startswith(f"{profile}/")} == wanted


HEAD = "<html lang='sk'><head><link rel='canonical' href='/'><meta name='viewport' content='x'><meta property='og:title' content='t'><meta property='og:image' content='i'>"
