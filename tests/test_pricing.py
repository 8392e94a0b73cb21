"""Price runs: reference SQL agreement, edge cases and the apply/rollback law."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedcraft.operators import pricing as P
from feedcraft.plans import price_runs as R
from tests.compare import assert_same

CASES = [
    (R.apply_price_updates, R.PRICE_JOURNAL_SQL),
    (R.run_outcomes, R.RUN_OUTCOMES_SQL),
    (R.propose_prices, R.PROPOSED_PRICES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, job, sql):
    assert_same(job(spark, sf001), duck001, sql)


def test_guard_edges(spark):
    # Small made-up catalog: audited price 100.00 against current 100.01, 100.03, 100.02 and a missing id.
    catalog = spark.createDataFrame(
        [(1, Decimal("100.01")), (2, Decimal("100.03")), (3, Decimal("100.02")), (5, None)],
        "product_id bigint, price decimal(15,4)",
    )
    changes = spark.createDataFrame(
        [(1, 1, "A", Decimal("100.00"), Decimal("110.00")), (2, 2, "B", Decimal("100.00"), Decimal("110.00")),
         (3, 3, "C", Decimal("100.00"), Decimal("110.00")), (4, 4, "D", Decimal("100.00"), Decimal("110.00")),
         (5, 1, "A", Decimal("100.01"), Decimal("120.00")), (6, 5, "E", Decimal("1.00"), Decimal("2.00"))],
        "pos bigint, id bigint, sku string, old decimal(15,4), new decimal(15,4)",
    )
    got = {r["pos"]: r["status"] for r in P.plan_price_updates(changes, catalog, dry=False).collect()}
    assert got == {1: "applied", 2: "skipped_mismatch", 3: "applied", 4: "missing", 5: "rejected_repeat",
                   6: "skipped_mismatch"}


def test_apply_then_rollback_restores_prices(spark, sf001):
    out = tempfile.mkdtemp(prefix="price-run-")
    res = R.run_price_updates(spark, sf001, out, dry=False, run_id="r1",
                              run_ts=dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc))
    assert res["applied"] > 0
    rb = R.run_rollback(spark, f"{out}/catalog/run_id=r1", f"{out}/journal", "r1", f"{out}/rb")
    assert rb.get("restored", 0) == res["applied"]
    original = spark.read.parquet(f"{sf001}/catalog_product.parquet").select("product_id", "price")
    restored = spark.read.parquet(f"{out}/rb/catalog").select("product_id", "price")
    diff = original.exceptAll(restored).count() + restored.exceptAll(original).count()
    assert diff == 0


def test_dry_run_writes_journal_only(spark, sf001):
    out = tempfile.mkdtemp(prefix="price-dry-")
    R.run_price_updates(spark, sf001, out, dry=True, run_id="d1")
    j = spark.read.parquet(f"{out}/journal")
    assert j.where(F.col("status") == "applied").count() == 0
    assert j.count() == spark.read.parquet(f"{sf001}/price_change.parquet").count()
    import os
    assert not os.path.exists(f"{out}/catalog")
