"""Models, colours, search terms and slugs read from product names."""

from pyspark.sql import functions as F

from feedcraft.functions.slugs import guess_slug, slugify
from feedcraft.operators.changes import assign_unique_slugs
from feedcraft.operators.products import exclude_by_keywords, search_terms, with_model_color


def test_models_colours_and_search_terms(spark):
    names = ["LTD XY-200 Deep Red", "LTD XY-200 RED", "LTD", None]
    table = spark.createDataFrame([(k, n, "LTD") for k, n in enumerate(names)], "k int, name string, brand string")
    rows = with_model_color(table).withColumn("terms", search_terms(F.col("name"), F.col("brand"))).orderBy("k").collect()
    assert [(r["model"], r["color"]) for r in rows[:2]] == [("XY-200", "Deep Red"), ("XY-200 RED", "")]
    assert rows[0]["terms"] == ["XY-200 Deep Red", "XY-200", "XY-200 Deep"]
    assert rows[1]["terms"] == ["XY-200 RED", "XY-200"]


def test_slugs(spark):
    cases = {"Žltá gitara 4/4": "zlta-gitara-4-4", "***": "product", "Žltá": "zlta", "": "product", " -A  b- ": "a-b"}
    table = spark.createDataFrame([(n,) for n in cases], "name string")
    assert {r["name"]: r["slug"] for r in table.withColumn("slug", slugify(F.col("name"))).collect()} == cases
    guessed = {"LTD XY-200 SNOW WHITE": "ltd-xy-200-sw", "AB": None}
    table = spark.createDataFrame([(n,) for n in guessed], "name string")
    assert {r["name"]: r["slug"] for r in table.withColumn("slug", guess_slug(F.col("name"))).collect()} == guessed


def test_taken_slugs_get_the_sku(spark):
    new = spark.createDataFrame([("A1", "f", 1, "Red Amp"), ("B2", "f", 2, "Red Amp"), ("C3", "f", 3, "Old Amp")], "sku string, file string, line_no long, name string")
    aliases = spark.createDataFrame([("old-amp",)], "keyword string")
    slugs = {r["sku"]: (r["slug"], r["clash"]) for r in assign_unique_slugs(new, aliases).collect()}
    assert slugs == {"A1": ("red-amp", False), "B2": ("red-amp-B2", False), "C3": ("old-amp-C3", False)}


def test_keywords_exclude_in_any_case(spark):
    offers = spark.createDataFrame([("Guitar STRAP",), ("Guitar",), (None,)], "name string")
    assert {r["name"] for r in exclude_by_keywords(offers, ["strap"]).collect()} == {"Guitar", None}


def test_excluded_phrases_are_plain_text(spark):
    offers = spark.createDataFrame([("Amp 5.1",), ("Amp 5x1",), ("Amp (USED)\nred",), ("a|b",), ("",), (None,), (None,), ("Amp 5x1",)], "name string")

    def kept(patterns):
        return sorted((r["name"] for r in exclude_by_keywords(offers, patterns).collect()), key=str)

    assert kept(["5.1", "(used)\nR", "a|b"]) == ["", "Amp 5x1", "Amp 5x1", None, None]
    assert kept([""]) == [None, None]
    assert len(kept([])) == 8
