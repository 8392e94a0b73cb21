"""Slugs accepted in order, and spec-sheet products planned, committed and planned again."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from feedcraft.operators import changes
from feedcraft.plans import sheet_onboarding as SO
from feedcraft.sinks.files import read_product_csv

RUN_TS = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def one_by_one(rows, aliases):
    taken, out = set(aliases), {}
    for _, _, sku, name in sorted(rows):
        slug = name.lower().replace(" ", "-")
        if slug in taken:
            slug = f"{slug}-{sku}"
        out[sku] = (slug, slug in taken)
        taken.add(slug)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_slugs_equal_accepting_rows_one_by_one(spark, seed):
    r = random.Random(seed)
    skus = [*map(str, range(1, 10)), *(f"{a}-{b}" for a in range(1, 7) for b in range(1, 7)), "1-2-3", "2-1-1"]
    rows = [(f"f{r.randint(1, 3)}", k, sku, " ".join(["a", *(str(r.randint(1, 3)) for _ in range(r.randint(0, 3)))])) for k, sku in enumerate(skus)]
    aliases = ["a-1", "a-2-3", "a-3-1-2"]
    new = spark.createDataFrame(rows, "file string, line_no bigint, sku string, name string")
    got = changes.assign_unique_slugs(new, spark.createDataFrame([(a,) for a in aliases], "keyword string")).collect()
    assert {x["sku"]: (x["slug"], x["clash"]) for x in got} == one_by_one(rows, aliases)
    kept = [x["slug"] for x in got if not x["clash"]]
    assert len(got) == len(rows) and len(kept) == len(set(kept)) and not set(kept) & set(aliases)


def test_a_chain_of_slugs_is_followed_to_its_end(spark):
    # Each name is what the row before it gets with its SKU added.
    rows = [("f", 0, "7", "x"), ("f", 1, "8", "x 7"), ("f", 2, "9", "x 7 8"), ("f", 3, "10", "x 7 8 9")]
    new = spark.createDataFrame(rows, "file string, line_no bigint, sku string, name string")
    got = changes.assign_unique_slugs(new, spark.createDataFrame([("x",)], "keyword string")).collect()
    assert {x["slug"] for x in got} == {"x-7", "x-7-8", "x-7-8-9", "x-7-8-9-10"} and not any(x["clash"] for x in got)


def test_dry_run_commit_and_rerun(spark, sf001, tmp_path):
    dry, run, again = (str(tmp_path / n) for n in ("dry", "run", "again"))
    planned = SO.run_sheet_onboarding(spark, sf001, dry, run_ts=RUN_TS)
    assert planned > 0 and not os.path.exists(f"{dry}/changes") and not os.path.exists(f"{dry}/catalog")
    assert SO.run_sheet_onboarding(spark, sf001, run, commit=True, run_ts=RUN_TS) == planned

    plan = spark.read.parquet(f"{run}/plan")
    assert plan.select("slug").distinct().count() == plan.select("product_id").distinct().count() == planned
    gallery = spark.read.parquet(f"{run}/changes/image")
    assert gallery.count() == plan.agg(F.sum("gallery_images")).first()[0] > 0
    before, after = (spark.read.parquet(f"{d}/catalog_product.parquet") for d in (sf001, f"{run}/catalog"))
    assert after.count() == before.count() + planned and after.schema == before.schema

    back = read_product_csv(spark, f"{run}/product_csv", ["sku", "model", "name", "ean", "price", "image", "slug", "description"])
    wanted = plan.select("sku", F.coalesce("ean", F.lit("")), "description")
    assert sorted(map(tuple, back.select("sku", "ean", "description").collect())) == sorted(map(tuple, wanted.collect()))
    assert SO.run_sheet_onboarding(spark, sf001, again, catalog_dir=f"{run}/catalog", run_ts=RUN_TS) == 0


def test_product_csv_keeps_line_breaks_quotes_and_spaces(spark, tmp_path):
    from feedcraft.sinks.files import write_product_csv

    rows = [("1", ' a "b"\r\nc;,\n '), ("2", "\\"), ("3", "")]
    write_product_csv(spark.createDataFrame(rows, "sku string, description string"), str(tmp_path / "csv"))
    assert sorted(map(tuple, read_product_csv(spark, str(tmp_path / "csv"), ["sku", "description"]).collect())) == rows
