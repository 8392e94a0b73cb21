"""XML price lists and shop-item exports agree with their reference SQL; names keep placeholders as text."""

import pytest

from feedcraft.operators import ingest as I
from feedcraft.plans import supplier_exports as X
from feedcraft.sources import xml_docs as XD
from tests.compare import assert_same

CASES = [
    (X.ingest_xml_pricelist, X.PRICELIST_ROWS_SQL),
    (X.ingest_xml_utf16, X.SHOP_ITEM_ROWS_SQL),
    (X.ingest_xml_products, X.DEALER_PRODUCTS_SQL),
    (X.expand_b_stock, X.B_STOCK_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, job, sql):
    assert_same(job(spark, sf001), duck001, sql)


def test_pricelist_edge_items(spark):
    # Made-up price list: namespaced root, entity in a name, blank code, odd quantities and prices.
    body = ('<?xml version="1.0"?><PriceList xmlns="http://example.test/pl"><Items>'
            '<VOPriceListItem><ProductCode> A1 </ProductCode><ProductName>Drum  &amp; Bass;  Kit</ProductName>'
            '<AvailableVolume>2.7</AvailableVolume><RetailPriceWithVAT>2.675</RetailPriceWithVAT>'
            '<InStock>TRUE</InStock></VOPriceListItem>'
            '<VOPriceListItem><ProductCode> </ProductCode><ProductName>skipped</ProductName></VOPriceListItem>'
            '<VOPriceListItem><ProductCode>B2</ProductCode><ProductName>N/A</ProductName>'
            '<AvailableVolume>unknown</AvailableVolume><RetailPriceWithVAT>abc</RetailPriceWithVAT></VOPriceListItem>'
            '</Items></PriceList>')
    pages = spark.createDataFrame([("u", 200, body)], "url string, status int, body string").selectExpr(
        "'s' AS site", "url", "CAST(NULL AS STRING) AS final_url", "status", "body",
        "timestamp'2026-01-01 00:00:00' AS fetched_at")
    rows = [tuple(r) for r in I.pricelist_rows(XD.pricelist_records(pages)).orderBy("pos").collect()]
    assert [(r[1], r[2], r[3], r[4], str(r[5]) if r[5] is not None else None, r[6]) for r in rows] == [
        (1, "A1", "Drum & Bass, Kit", 2, "2.6800", True),
        (3, "B2", "N/A", 0, None, False),
    ]
