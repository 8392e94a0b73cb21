"""Price run jobs: plan, apply, roll back and propose price changes.

Query functions take ``(spark, tables_dir)``; ``run_price_updates`` and
``run_rollback`` also write journals and catalog snapshots to an output
folder, journal first.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcraft.operators import audit as A
from feedcraft.operators import feeds as FD
from feedcraft.operators import matching as M
from feedcraft.operators import pricing as P
from feedcraft.sources.tables import Tables

CATALOG_PRICE_COLUMNS = ["product_id", "sku", "price", "status"]


def apply_price_updates(spark: SparkSession, tables_dir: str, dry: bool = True) -> DataFrame:
    t = Tables(spark, tables_dir)
    return P.plan_price_updates(t("price_change"), t("catalog_product", "product_id", "price"), dry)


def run_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.run_outcomes(apply_price_updates(spark, tables_dir, dry=True))


def rollback_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rollback journal of a committed run, computed against the catalog that run produced."""
    t = Tables(spark, tables_dir)
    catalog = t("catalog_product")
    journal = P.plan_price_updates(t("price_change"), catalog, dry=False)
    after = P.apply_journal(catalog, journal, dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc))
    return P.plan_rollback(after, journal)


def propose_prices(spark: SparkSession, tables_dir: str, markup=P.MARKUP) -> DataFrame:
    t = Tables(spark, tables_dir)
    offers = FD.normalize_feed_rows(
        t("feed_row", "feed", "file", "line_no", "snapshot_ts", "landed_at", "fields"), t("feed_config"),
        latest_only=True,
    )
    keys = M.catalog_keys(t("catalog_product", "product_id", "sku", "model", "ean"), t("legacy_sku"))
    matched = M.key_matches(offers, keys).select("product_id", "price")
    names = A.main_texts(t("product_text")).select("product_id", "name")
    return P.propose_prices(t("catalog_product", *CATALOG_PRICE_COLUMNS), matched, names, markup)


def run_price_updates(spark: SparkSession, tables_dir: str, out_dir: str, dry: bool = True,
                      run_id: str | None = None, run_ts: dt.datetime | None = None) -> dict:
    """Plan a price run, write its journal, then (unless dry) a new catalog snapshot.

    The journal is written and read back *before* any price changes, and the
    snapshot is built from the written journal, so the journal always
    describes exactly what was applied. Every run has a journal folder of its own,
    and a run id that was used before is an error.
    """
    run_id = run_id or uuid.uuid4().hex[:12]
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    t = Tables(spark, tables_dir)
    catalog = t("catalog_product")
    journal = P.plan_price_updates(t("price_change"), catalog, dry)
    own = f"{out_dir}/journal/run_id={run_id}"
    journal.withColumn("dry", F.lit(dry)).write.parquet(own)
    written = spark.read.parquet(own)
    counts = {r["status"]: r["items"] for r in P.run_outcomes(written).collect()}
    if not dry:
        P.apply_journal(catalog, written, run_ts).write.parquet(
            f"{out_dir}/catalog/run_id={run_id}")
    return {"run_id": run_id, "dry": dry, "applied": counts.get("applied", 0) + counts.get("dry", 0),
            "skipped": counts.get("total", 0) - counts.get("done", 0)}


def run_rollback(spark: SparkSession, catalog_dir: str, journal_dir: str, run_id: str, out_dir: str,
                 run_ts: dt.datetime | None = None) -> dict:
    """Roll back an applied run: write the rollback journal, then the restored snapshot.

    ``out_dir`` must not hold another rollback.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    catalog = spark.read.parquet(catalog_dir)
    journal = spark.read.parquet(journal_dir).where((F.col("run_id") == run_id) & ~F.col("dry"))
    rb = P.plan_rollback(catalog, journal)
    rb.withColumn("run_id", F.lit(run_id)).write.parquet(f"{out_dir}/rollback_journal")
    written = spark.read.parquet(f"{out_dir}/rollback_journal")
    P.apply_rollback(catalog, written, run_ts).write.parquet(f"{out_dir}/catalog")
    return {r["status"]: r["n"] for r in written.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}


PRICE_JOURNAL_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos) AS nth FROM price_change),
j AS (SELECT r.pos, r.id, r.sku, p.price AS old_price, r.new, p.product_id IS NOT NULL AS found, r.nth, r.old
      FROM r LEFT JOIN catalog_product p ON p.product_id = r.id),
s AS (SELECT *, CASE WHEN NOT found THEN 'missing' WHEN nth > 1 THEN 'rejected_repeat'
                     WHEN old_price IS NULL OR abs(old_price - old) > 0.02 THEN 'skipped_mismatch'
                     ELSE 'dry' END AS status FROM j)
SELECT pos, id, sku, CAST(old_price AS DECIMAL(15,4)) AS old_price,
       CAST(CASE WHEN status = 'dry' THEN new END AS DECIMAL(15,4)) AS new_price,
       CAST(new AS DECIMAL(15,4)) AS intended_new, status
FROM s
"""

RUN_OUTCOMES_SQL = f"""
WITH j AS ({PRICE_JOURNAL_SQL}), per AS (SELECT status, count(*) AS items FROM j GROUP BY 1)
SELECT status, items FROM per
UNION ALL SELECT 'done', sum(items)::BIGINT FROM per WHERE status IN ('dry', 'applied') HAVING count(*) > 0
UNION ALL SELECT 'total', coalesce(sum(items), 0)::BIGINT FROM per
"""


def _proposed_prices_sql() -> str:
    from feedcraft.plans import feed_sql as Q

    return f"""
WITH {Q.offers_cte(True)}, {Q.KEYS},
d AS (SELECT k.product_id, min(o.price) AS dealer FROM offers o JOIN keys k ON o.match_by = k.match_by AND o.key = k.key
      WHERE o.price IS NOT NULL GROUP BY 1),
t AS (SELECT product_id, any_value(name) AS name FROM product_text WHERE language_id = 1 GROUP BY 1),
c AS (SELECT p.product_id, p.sku, p.price, d.dealer, CAST(round(d.dealer * 1.35, 2) AS DECIMAL(15,4)) AS target
      FROM catalog_product p JOIN d USING (product_id) WHERE p.status = 1 AND p.price IS NOT NULL)
SELECT c.product_id AS id, c.sku, CAST(c.price AS DECIMAL(15,4)) AS old, c.target AS new,
       CAST(c.dealer AS DECIMAL(15,4)) AS dealer, t.name
FROM c LEFT JOIN t USING (product_id) WHERE c.price < c.target
"""


PROPOSED_PRICES_SQL = _proposed_prices_sql()
