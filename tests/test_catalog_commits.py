"""Price and image changes committed together."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from feedcraft.plans import catalog_commits as CC
from tests.compare import assert_same

RUN_TS = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def test_changed_catalog_matches_reference_sql(spark, sf001, duck001):
    assert_same(CC.commit_catalog_changes(spark, sf001), duck001, CC.CHANGED_CATALOG_SQL)


def test_dry_run_commit_rerun_and_refusal(spark, sf001, tmp_path):
    dry, run, again = (str(tmp_path / n) for n in ("dry", "run", "again"))
    planned = CC.run_catalog_changes(spark, sf001, dry, run_ts=RUN_TS)
    assert planned["changed"] > 0 and not os.path.exists(f"{dry}/catalog")
    done = CC.run_catalog_changes(spark, sf001, run, commit=True, planned_on=planned["catalog"], run_ts=RUN_TS)
    assert done == planned

    want = {r["product_id"]: (r["price"], r["image"], r["changed"]) for r in CC.commit_catalog_changes(spark, sf001).collect()}
    before, after = ({r["product_id"]: r for r in spark.read.parquet(f"{d}/catalog_product.parquet").collect()} for d in (sf001, f"{run}/catalog"))
    assert {i: (r["price"], r["image"]) for i, r in after.items()} == {i: w[:2] for i, w in want.items()}
    assert all((r["date_modified"] != before[i]["date_modified"]) == want[i][2] for i, r in after.items())
    assert spark.read.parquet(f"{run}/rejects").where(F.col("reason").isNull()).count() == 0

    assert CC.run_catalog_changes(spark, sf001, again, catalog_dir=f"{run}/catalog", run_ts=RUN_TS)["changed"] == 0
    with pytest.raises(CC.CatalogChanged):
        CC.run_catalog_changes(spark, sf001, str(tmp_path / "late"), commit=True, catalog_dir=f"{run}/catalog", planned_on=planned["catalog"])
    assert not os.path.exists(tmp_path / "late")
