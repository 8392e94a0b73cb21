"""Page profiles given as data, and the element rules they rest on; the pages are made up for these tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from feedcraft.functions import html as H
from feedcraft.operators.page_profiles import Element, PageProfile, page_counts, read_pages, stock_rows
from feedcraft.operators.search import search_links

FETCHES = "url string, status int, body string, fetched_at timestamp"


def texts(spark, body, *elements):
    page = spark.createDataFrame([(body,)], "b string")
    return list(page.select(*[H.first_text(F.col("b"), e.tag, *e.conditions()).alias(f"c{k}") for k, e in enumerate(elements)]).first())


def test_elements_are_found_by_tag_attribute_and_value(spark):
    body = "<p>first</p><p DATA-x='1'>second</p><p class='big note'>third</p><p id=\"a b\">fourth</p><p class='note-2'></p>"
    found = texts(spark, body, Element("p"), Element("p", "data-x"), Element("p", "class", "note"), Element("p", "id", "a b"), Element("p", "class", "note-2"), Element("p", "id", "a"), Element("b"))
    assert found == ["first", "second", "third", "fourth", "", None, None]


@pytest.mark.parametrize("body,text", [
    ("<div>a<div>b</div>c</div>d", "abc"),
    ("<div><div><div>1</div></div><DIV class='x'>2</DIV >3</div>4</div>", "123"),
    ("<div>a<divider>b</divider></div>c", "ab"),
    ("<div>a<div>never closed", ""),
    ("<div>" + "<div>x</div>" * 3000 + "end</div>out", "x" * 3000 + "end"),
])
def test_an_element_ends_at_its_own_closing_tag(spark, body, text):
    assert texts(spark, body, Element("div")) == [text]


def test_all_character_references_are_decoded_once(spark):
    body = "<p>&Ccaron;ern&aacute; &#381;&#x17e; &amp;lt; &apos;&quot;&nbsp;&euro; &unknown; & 5</p>".replace("&Ccaron;", "&#268;")
    assert texts(spark, body, Element("p")) == ["Černá Žž &lt; '\" € &unknown; & 5"]


def test_a_script_with_many_strings_is_read(spark):
    script = "<script>for (i = 0; i<a.length; i++) x = [" + '"s", ' * 100_000 + "]"
    rows = [("site", f"https://s.example/search?q={k}", 200, body, dt.datetime(2026, 1, 1)) for k, body in enumerate((script + "</script><a href='/products/x'>x</a>", script))]
    links = search_links(spark.createDataFrame(rows, "site string, url string, status int, body string, fetched_at timestamp"))
    assert [r["href"] for r in links.collect()] == ["/products/x"]


def test_another_site_needs_only_another_profile(spark):
    day = [dt.datetime(2026, 1, d) for d in (1, 2, 3)]
    rows = [
        ("u1", 200, "<h2>A</h2><b class='code'> X1 </b><i class='stock'>5 ks</i>", day[0]),
        ("u1", 200, "<h2>B</h2><b class='code'>x1</b><i class='stock'>skladem</i>", day[1]),
        ("u1", 404, "<h2>gone</h2>", day[2]),
        ("u2", 200, "<em data-sku='1'>X2</em><b class='code'></b>", day[0]),
        ("u3", 200, "<em data-sku='1'>X3</em>", day[0]),
        ("u4", 200, "<h2>no code</h2>", day[0]),
        ("u5", None, None, day[0]),
    ]
    data = '{"sku": [{"tag": "b", "attribute": "class", "value": "code"}, {"tag": "em", "attribute": "data-sku"}], "name": [{"tag": "h2"}], "stock": [{"tag": "i", "attribute": "class", "value": "stock"}]}'
    fetches = spark.createDataFrame(rows, FETCHES)
    read = read_pages(fetches, PageProfile.from_dict(json.loads(data)))
    # An empty first element decides, so u2 has no SKU.
    assert sorted(map(tuple, stock_rows(read).collect())) == [("u1", "x1", "B", 1), ("u3", "X3", "N/A", 0)]
    assert tuple(page_counts(read).first()) == (4, 2)
    assert stock_rows(read_pages(fetches, PageProfile(sku=(Element("article"),)))).count() == 0
