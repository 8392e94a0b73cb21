"""Wide stock CSV records: code, EAN, SKU and stock."""

from feedcraft.operators import ingest as I
from feedcraft.plans import supplier_exports as X
from tests.compare import assert_same


def test_matches_reference_sql(spark, sf001, duck001):
    assert_same(X.ingest_csv_stock(spark, sf001), duck001, X.CSV_STOCK_SQL)


def test_edge_rows(spark):
    # Made-up landed records: a file delivered twice, blank codes, odd stock texts, a file without StockQTY.
    rows = [
        ("f/1.csv", 2, {"Code": " A1 ", "EAN": "", "SKU": " ", "StockQTY": "2.7"}),
        ("f/1.csv", 2, {"Code": " A1 ", "EAN": "", "SKU": " ", "StockQTY": "2.7"}),
        ("f/1.csv", 3, {"Code": "", "EAN": "0850", "SKU": "S", "StockQTY": "1e3"}),
        ("f/1.csv", 4, {"Code": " ", "EAN": None, "SKU": "S2", "StockQTY": "5"}),
        ("f/1.csv", 5, {"Code": "B2"}),
        ("f/1.csv", 6, {"Code": "C3", "StockQTY": ">5 ks"}),
        ("f/1.csv", 7, {"Code": "D4", "StockQTY": "-1"}),
        ("g/1.csv", 2, {"Code": "Z9", "Qty": "4"}),
    ]
    df = spark.createDataFrame(rows, "file string, line_no bigint, fields map<string,string>")
    got = sorted(tuple(r) for r in I.csv_stock_rows(df).collect())
    assert got == [
        ("f/1.csv", 2, "A1", None, None, 2),
        ("f/1.csv", 3, None, "0850", "S", 1000),
        ("f/1.csv", 5, "B2", None, None, 0),
        ("f/1.csv", 6, "C3", None, None, 0),
        ("f/1.csv", 7, "D4", None, None, -1),
    ]
