"""The stock refresh stream agrees with its batch form, across triggers and restarts."""

import glob
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from feedcraft.streaming import stock_refresh as SR
from tests.compare import data_dir


def _land(df, landing, name):
    """Land ``df`` as one Parquet file ``<landing>/<name>.parquet``, as a supplier drop arrives."""
    staging = tempfile.mkdtemp(prefix="staging-")
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(staging, "out"))
    os.makedirs(landing, exist_ok=True)
    (part,) = glob.glob(os.path.join(staging, "out", "part-*.parquet"))
    shutil.copy(part, os.path.join(landing, f"{name}.parquet"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_in_parts_with_restart_equals_batch(spark):
    tables = data_dir("sf0.001")
    feed_row = spark.read.parquet(f"{tables}/feed_row.parquet").select(*SR.ROW_COLUMNS)
    cfg = spark.read.parquet(f"{tables}/feed_config.parquet")
    week = F.date_trunc("week", "landed_at")
    days = sorted(r["d"] for r in feed_row.select(week.alias("d")).distinct().collect())
    cut = days[len(days) // 2]
    work = tempfile.mkdtemp(prefix="refresh-")
    landing = os.path.join(work, "landing")
    # First half lands in arrival order, one week per file; the stream runs one file per trigger.
    for i, d in enumerate(days):
        if d <= cut:
            _land(feed_row.where(week == F.lit(d)), landing, f"part-{i:04d}")
    state, ckpt = os.path.join(work, "state"), os.path.join(work, "ckpt")
    SR.start_stock_refresh(spark, landing, cfg, state, ckpt, feed_row.schema, max_files=1).awaitTermination()
    # The rest lands later; the restarted stream resumes from its checkpoint.
    for i, d in enumerate(days):
        if d > cut:
            _land(feed_row.where(week == F.lit(d)), landing, f"part-{i:04d}")
    SR.start_stock_refresh(spark, landing, cfg, state, ckpt, feed_row.schema, max_files=2).awaitTermination()
    got = SR.current_stock(spark, state, cfg)
    want = SR.latest_snapshot_offers(feed_row, cfg)
    assert _rows(got) == _rows(want)


def test_late_snapshot_is_ignored_and_empty_batch_keeps_rows(spark):
    # Made-up feed: snapshot 2 lands, then a late snapshot 1, then nothing new.
    cfg = spark.createDataFrame(
        [("f", True, "u", ";", None, {"sku": "SKU", "quantity": "Q"}, "sku", 2, None)],
        "name string, enabled boolean, csv_url string, delimiter string, quote_char string, "
        "columns map<string,string>, match_by string, warehouse_id int, price_vat_rate decimal(6,4)")
    schema = "feed string, file string, line_no bigint, snapshot_ts timestamp, landed_at timestamp, " \
             "fields map<string,string>"
    new = spark.createDataFrame([("f", "f/2/0.csv", 2, "2026-01-02 00:00:00", "2026-01-02 01:00:00",
                                  {"SKU": "A", "Q": "5"})], schema.replace("timestamp", "string")) \
        .selectExpr("feed", "file", "line_no", "cast(snapshot_ts as timestamp) snapshot_ts",
                    "cast(landed_at as timestamp) landed_at", "fields")
    late = new.selectExpr("feed", "'f/1/0.csv' file", "line_no", "snapshot_ts - interval 1 day snapshot_ts",
                          "landed_at + interval 1 day landed_at", "map('SKU', 'B', 'Q', '7') fields")
    work = tempfile.mkdtemp(prefix="refresh-late-")
    landing = os.path.join(work, "landing")
    _land(new, landing, "a")
    _land(late, landing, "b")
    state, ckpt = os.path.join(work, "state"), os.path.join(work, "ckpt")
    SR.start_stock_refresh(spark, landing, cfg, state, ckpt, new.schema, max_files=1).awaitTermination()
    SR.start_stock_refresh(spark, landing, cfg, state, ckpt, new.schema, max_files=1).awaitTermination()
    got = SR.current_stock(spark, state, cfg).select("file", "key", "quantity").collect()
    assert [tuple(r) for r in got] == [("f/2/0.csv", "A", 5)]


def _feed_rows(spark, rows):
    """Made-up feed rows of (snapshot day, line, cells)."""
    return spark.createDataFrame(
        [("f", f"f/{day}/0.csv", line, f"2026-01-{day:02d}", cells) for day, line, cells in rows],
        "feed string, file string, line_no bigint, day string, fields map<string,string>",
    ).selectExpr("feed", "file", "line_no", "cast(day as timestamp) snapshot_ts", "cast(day as timestamp) landed_at", "fields")


def _one_feed(spark):
    """Made-up settings of one feed."""
    return spark.createDataFrame(
        [("f", True, "u", ";", None, {"sku": "SKU", "quantity": "Q"}, "sku", 2, None)],
        "name string, enabled boolean, csv_url string, delimiter string, quote_char string, "
        "columns map<string,string>, match_by string, warehouse_id int, price_vat_rate decimal(6,4)")


def test_headers_of_older_snapshots_count_after_folding(spark):
    cfg = _one_feed(spark)
    # Every third snapshot, the newest one too, has no quantity header.
    drops = [_feed_rows(spark, [(day, line, {"SKU": f"{line}"} | ({} if day % 3 == 0 else {"Q": f"{day}"})) for line in range(2, 5)])
             for day in range(1, 10)]
    work = tempfile.mkdtemp(prefix="refresh-fold-")
    landing, state, ckpt = (os.path.join(work, x) for x in ("landing", "state", "ckpt"))
    for i, rows in enumerate(drops):
        _land(rows, landing, f"part-{i}")
        if i in (4, 8):  # two runs, so one restart
            SR.start_stock_refresh(spark, landing, cfg, state, ckpt, rows.schema, max_files=1, fold_every=2).awaitTermination()
    every = drops[0]
    for rows in drops[1:]:
        every = every.unionByName(rows)
    got = _rows(SR.current_stock(spark, state, cfg))
    assert got == _rows(SR.latest_snapshot_offers(every, cfg))
    assert [(r[1], r[2], r[4]) for r in got] == [("f/9/0.csv", line, 0) for line in range(2, 5)]
    # A fold removes what the one before it had replaced, if the same run wrote it.
    assert [f for f in sorted(os.listdir(f"{state}/stock")) if f.startswith("batch")] == [f"batch={k}" for k in (2, 3, 4, 6, 7, 8)]
