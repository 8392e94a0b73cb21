"""Dealer feed records agree with their reference SQL."""

import pytest

from feedcraft.plans import onboarding as ON
from feedcraft.plans import product_records as P
from tests.compare import assert_same

CASES = [
    (P.select_brand_rows, P.SELECTED_DEALER_ROWS_SQL),
    (P.products_by_brand, P.RECORDS_PER_BRAND_SQL),
    (P.scan_spec_sheets, P.CLEAN_SHEETS_SQL),
    (P.products_from_sheets, P.SHEET_PRODUCTS_SQL),
    (ON.explode_gallery, ON.GALLERY_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, job, sql):
    assert_same(job(spark, sf001), duck001, sql)


def test_brand_filter_ignores_case_and_discontinued_can_be_included(spark, sf001):
    everything = P.select_brand_rows(spark, sf001, include_discontinued=True)
    brands = [r["brand"] for r in everything.select("brand").distinct().limit(2).collect() if r["brand"]]
    chosen = P.select_brand_rows(spark, sf001, brands=[b.lower() for b in brands], include_discontinued=True)
    wanted = {b.upper() for b in brands}
    assert chosen.count() == sum(1 for r in everything.collect() if r["brand"] and r["brand"].upper() in wanted)
    assert everything.count() >= P.select_brand_rows(spark, sf001).count()
