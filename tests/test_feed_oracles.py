"""Supplier feed jobs agree with their reference SQL over the sf0.01 tables."""

import pytest

from feedcraft.plans import feed_sql as Q
from feedcraft.plans import supplier_feeds as S
from tests.compare import assert_same

CASES = [
    (S.scan_feed_registry, Q.FEED_REGISTRY_SQL),
    (S.normalize_feed_rows, Q.NORMALIZED_OFFERS_SQL),
    (S.match_direct, Q.DIRECT_MATCHES_SQL),
    (S.match_via_legacy, Q.LEGACY_MATCHES_SQL),
    (S.unmatched_offers, Q.UNMATCHED_OFFERS_SQL),
    (S.suggest_matches, Q.SUGGESTED_MATCHES_SQL),
    (S.import_supplier_stock, Q.SUPPLIER_STOCK_SQL),
    (S.warehouse_stock, Q.WAREHOUSE_STOCK_SQL),
    (S.match_coverage_by_feed, Q.MATCH_COVERAGE_SQL),
    (S.feed_stats, Q.FEED_STATS_SQL),
    (S.late_snapshots, Q.LATE_SNAPSHOTS_SQL),
    (S.net_prices, Q.NET_PRICES_SQL),
    (S.normalize_quantities, Q.RAW_QUANTITIES_SQL),
    (S.normalize_prices, Q.RAW_PRICES_SQL),
    (S.rejected_feeds, Q.REJECTED_FEEDS_SQL),
    (S.clean_text, Q.CLEAN_NAMES_SQL),
    (S.stock_from_text, Q.STOCK_TEXT_SQL),
    (S.profile_feed_files, Q.FEED_FILE_PROFILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, job, sql):
    assert_same(job(spark, sf001), duck001, sql)
