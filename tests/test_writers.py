"""Jobs that write: stock import, onboarding, crawl stock export, price-list ingest."""

import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import functions as F

from feedcraft.plans import onboarding as ON
from feedcraft.plans import page_stock as PS
from feedcraft.plans import supplier_exports as X
from feedcraft.plans import supplier_feeds as SF

RUN_TS = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stock_import_writes_stock_by_feed_quarantine_and_counts(spark, sf001):
    out = tempfile.mkdtemp(prefix="import-")
    counts = {r["feed"]: r for r in SF.run_stock_import(spark, sf001, out).collect()}
    stock = spark.read.parquet(f"{out}/stock")
    assert any(d.startswith("feed=") for d in os.listdir(f"{out}/stock"))
    want = SF.import_supplier_stock(spark, sf001)
    assert _rows(stock.select(*want.columns)) == _rows(want)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert {r["reason"] for r in quarantine.select("reason").distinct().collect()} <= {"blank_key", "no_match"}
    for feed, r in counts.items():
        assert r["rows_read"] >= r["kept"] >= r["matched"] >= 0, feed
    rejected = spark.read.parquet(f"{out}/rejected_feeds")
    assert rejected.where(F.col("reason").isNull()).count() == 0


def test_onboarding_dry_run_commit_and_rerun_plans_nothing(spark, sf001):
    out = tempfile.mkdtemp(prefix="onboard-")
    planned = ON.run_onboarding(spark, sf001, f"{out}/dry", commit=False, run_ts=RUN_TS)
    assert planned > 0
    assert not os.path.exists(f"{out}/dry/changes")
    committed = ON.run_onboarding(spark, sf001, f"{out}/run1", commit=True, run_ts=RUN_TS)
    assert committed == planned
    for table in ("product", "description", "image", "store", "slug", "manufacturer"):
        assert os.path.isdir(f"{out}/run1/changes/{table}"), table
    product = spark.read.parquet(f"{out}/run1/changes/product")
    existing = spark.read.parquet(f"{sf001}/catalog_product.parquet")
    assert product.select("product_id").distinct().count() == committed
    assert product.agg(F.min("product_id")).first()[0] > existing.agg(F.max("product_id")).first()[0]
    again = ON.run_onboarding(spark, sf001, f"{out}/run2", commit=False, catalog_dir=f"{out}/run1/catalog",
                              run_ts=RUN_TS)
    assert again == 0


def test_crawl_stock_export_one_file_per_site(spark, sf001):
    out = tempfile.mkdtemp(prefix="crawl-export-")
    counts = {r["site"]: r for r in PS.export_crawl_stock(spark, sf001, out)}
    written = {}
    for path in glob.glob(f"{out}/*/site=*/*.csv"):
        site = path.split("site=")[1].split("/")[0]
        written.setdefault(site, []).append(path)
    assert all(len(files) == 1 for files in written.values())
    assert set(written) == {s for s, r in counts.items() if r["rows"] > 0}
    for site, (path,) in written.items():
        with open(path, encoding="utf-8") as fh:
            header = fh.readline().strip()
            lines = sum(1 for _ in fh)
        assert header in ("SKU;Nazov;Pocet_ks;URL", "SKU;Nazov;Pocet_ks;URL;Cena")
        assert lines >= counts[site]["rows"]


def test_pricelist_ingest_counts_and_rejects(spark, sf001):
    out = tempfile.mkdtemp(prefix="pricelist-")
    X.run_pricelist_ingest(spark, sf001, out)
    rows = spark.read.parquet(f"{out}/rows")
    counts = spark.read.parquet(f"{out}/document_counts")
    assert rows.count() == counts.agg(F.sum("kept")).first()[0]
    assert counts.where(F.col("kept") > F.col("read")).count() == 0
    spark.read.parquet(f"{out}/rejects")
