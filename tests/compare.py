"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = [
    "feed_row", "feed_config", "catalog_product", "product_text", "product_image", "product_category",
    "url_alias", "maker", "legacy_sku", "price_change", "spec_sheet_row", "crawled_page",
    "image_request", "price_override", "landed_file", "brand_page",
]


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (dt.date,)):
        return v.isoformat()
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of_spark(df):
    cols = df.columns
    return cols, sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def rows_of_sql(con, sql):
    rel = con.sql(sql)
    cols = rel.columns
    return cols, sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=repr)


def assert_same(df, con, sql):
    scols, srows = rows_of_spark(df)
    dcols, drows = rows_of_sql(con, sql)
    assert scols == dcols, (scols, dcols)
    if srows != drows:
        only_s = [r for r in srows if r not in set(drows)][:5]
        only_d = [r for r in drows if r not in set(srows)][:5]
        raise AssertionError(f"{len(srows)} vs {len(drows)} rows; only spark: {only_s}; only sql: {only_d}")
