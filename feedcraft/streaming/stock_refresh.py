"""Keep each feed's stock current as snapshot files land.

The stream reads landed feed rows. Every micro-batch of enabled feeds adds:

* ``feeds``: per feed, its newest snapshot and the headers its rows have;
* ``stock``: the rows of each feed's newest snapshot seen so far.

Rows of a snapshot older than the stored one are dropped, so a late file
never replaces newer stock; rows of several files of one snapshot
accumulate; an empty batch changes nothing. A feed's headers are remembered
from all its snapshots, as a feed is set aside only if a header that it is
read by never occurred.

Every ``fold_every`` batches, the two tables are folded into one state
(``folded_stock``, ``folded_feeds``) without superseded snapshots. Readers take the
newest state and the batches after it. What the state before it had replaced is
removed then, so storage follows the current stock and not the stream's age.
Folders of an earlier run of the stream stay where they are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcraft.operators import feeds as FD
from feedcraft.sources.registry import bounded_broadcast, broadcast_per_feed, feed_settings
from feedcraft.streaming.batch_folders import BatchFolders

STOCK_COLUMNS = ["feed", "file", "line_no", "key", "quantity", "quantity_raw", "price", "snapshot_ts"]
ROW_COLUMNS = ["feed", "file", "line_no", "snapshot_ts", "landed_at", "fields"]
FOLD_EVERY = 20


def _since_fold(folders: BatchFolders, table: str, fold: int) -> DataFrame:
    """A table's rows in the state folded at batch ``fold`` and in the batches after it."""
    later = folders.read(table).where(F.col("batch") > fold)
    if fold >= 0:
        later = later.unionByName(folders.read(f"folded_{table}").where(F.col("batch") == fold))
    return later.drop("batch")


def _feeds(folders: BatchFolders, fold: int) -> DataFrame:
    """Per feed: its newest snapshot and every header it has had."""
    return _since_fold(folders, "feeds", fold).groupBy("feed").agg(
        F.max("snapshot_ts").alias("snapshot_ts"), F.array_distinct(F.flatten(F.collect_set("headers"))).alias("headers"))


def _of_snapshots(rows: DataFrame, feeds: DataFrame, feed_config: DataFrame) -> DataFrame:
    newest = broadcast_per_feed(feeds.select("feed", "snapshot_ts"), feed_config)
    return rows.join(newest, ["feed", "snapshot_ts"], "left_semi")


def refresh_batch(batch: DataFrame, batch_id: int, feed_config: DataFrame, folders: BatchFolders, fold_every: int = FOLD_EVERY) -> None:
    """Store a micro-batch, and fold the state when its turn has come."""
    enabled = feed_settings(feed_config).select("feed")
    rows = batch.select(*ROW_COLUMNS).join(bounded_broadcast(enabled), "feed", "left_semi")
    seen = rows.groupBy("feed").agg(
        F.max("snapshot_ts").alias("snapshot_ts"), F.array_distinct(F.flatten(F.collect_set(F.map_keys("fields")))).alias("headers"))
    folders.write("feeds", batch_id, seen.coalesce(1))
    fold = folders.last("folded_feeds")
    folders.write("stock", batch_id, _of_snapshots(rows, _feeds(folders, fold), feed_config))
    if (batch_id + 1) % fold_every == 0 and fold < batch_id:
        feeds = _feeds(folders, fold)
        folders.write("folded_stock", batch_id, FD.distinct_rows(_of_snapshots(_since_fold(folders, "stock", fold), feeds, feed_config)))
        # One small file, written last: the state counts from the moment it is there.
        folders.write("folded_feeds", batch_id, feeds.coalesce(1))
        for table in ("stock", "feeds"):
            folders.remove_before(table, fold + 1)
            folders.remove_before(f"folded_{table}", fold)


def start_stock_refresh(spark: SparkSession, landing_dir: str, feed_config: DataFrame, out_dir: str,
                        checkpoint_dir: str, schema, max_files: int | None = None, available_now: bool = True,
                        fold_every: int = FOLD_EVERY):
    """Start the refresh stream over Parquet files landed in ``landing_dir`` (a folder or a pattern)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(landing_dir)
    folders = BatchFolders(spark, out_dir)
    w = stream.writeStream.foreachBatch(
        lambda b, i: refresh_batch(b, i, feed_config, folders, fold_every)
    ).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def current_stock(spark: SparkSession, out_dir: str, feed_config: DataFrame) -> DataFrame:
    """The refreshed table: normalized offers of each accepted feed's newest snapshot."""
    folders = BatchFolders(spark, out_dir)
    fold = folders.last("folded_feeds")
    accepted = _feeds(folders, fold).join(feed_settings(feed_config).select("feed", "sku_header", "quantity_header"), "feed").where(
        F.array_contains("headers", F.col("sku_header")) & F.array_contains("headers", F.col("quantity_header")))
    rows = FD.distinct_rows(_of_snapshots(_since_fold(folders, "stock", fold), accepted, feed_config))
    return FD.to_offers(FD.with_settings(rows, feed_config)).select(*STOCK_COLUMNS)


def latest_snapshot_offers(feed_row: DataFrame, feed_config: DataFrame) -> DataFrame:
    """Batch form: each feed's newest snapshot over the whole table."""
    return FD.normalize_feed_rows(feed_row, feed_config, latest_only=True).select(*STOCK_COLUMNS)


def run_stock_refresh(spark: SparkSession, landing_dir: str, feed_config: DataFrame, work_dir: str,
                      max_files: int | None = None) -> DataFrame:
    """Run the stream to completion over what has landed and return the current table."""
    schema = spark.read.parquet(landing_dir).select(*ROW_COLUMNS).schema
    q = start_stock_refresh(spark, landing_dir, feed_config, os.path.join(work_dir, "state"),
                            os.path.join(work_dir, "checkpoint"), schema, max_files=max_files)
    q.awaitTermination()
    return current_stock(spark, os.path.join(work_dir, "state"), feed_config)
