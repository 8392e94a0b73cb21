"""SOAP article lists and availability replies agree with their reference SQL."""

import pytest

from feedcraft.plans import supplier_exports as X
from tests.compare import assert_same

CASES = [
    (X.extract_article_ids, X.ARTICLE_IDS_SQL),
    (X.distinct_articles, X.DISTINCT_ARTICLES_SQL),
    (X.extract_availability, X.AVAILABILITY_SQL),
    (X.article_stock, X.ARTICLE_STOCK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, job, sql):
    assert_same(job(spark, sf001), duck001, sql)


def test_missing_flag_shifts_later_pairs(spark):
    from feedcraft.operators import ingest as I

    # Made-up reply: the second item has no availability element, so later flags pair one item early.
    body = ("<AvailabilityResponse><item><artnr>A</artnr><availability>Y</availability></item>"
            "<item><artnr>B</artnr></item><item><artnr>C</artnr><availability>false</availability></item>"
            "</AvailabilityResponse>")
    docs = spark.createDataFrame([("u", body)], "url string, body string").selectExpr(
        "url", "timestamp'2026-01-01 00:00:00' AS fetched_at", "body")
    got = [(r["article"], r["available"], r["mismatched"]) for r in I.availability(docs).orderBy("pos").collect()]
    assert got == [("A", True, True), ("B", False, True), ("C", False, True)]
