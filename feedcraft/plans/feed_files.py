"""Landed supplier CSV files: their records, what was set aside, and counts per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedcraft.session import checkpointed
from feedcraft.sources import csv_files as C
from feedcraft.sources.tables import Tables


def _read(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, tables_dir)
    files = t("landed_file", "path", "type", "feed", "body")
    return C.read_feed_files(files, t("feed_config", "name", "delimiter", "quote_char")), files


def ingest_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every readable feed file, as header to cell text."""
    return C.feed_records(_read(spark, tables_dir)[0])


def unreadable_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed files set aside: of unknown feeds, or with a quote that is never closed."""
    return C.set_aside(_read(spark, tables_dir)[0])


def feed_file_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many records each landed feed file gave, zero included."""
    return C.records_per_file(*_read(spark, tables_dir))


def run_feed_file_ingest(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Read all files once and write ``records`` (a folder per feed), ``set_aside`` and ``counts`` under ``out_dir``."""
    read, files = _read(spark, tables_dir)
    read = checkpointed(read)
    C.feed_records(read).write.partitionBy("feed").parquet(f"{out_dir}/records")
    C.set_aside(read).write.parquet(f"{out_dir}/set_aside")
    C.records_per_file(read, files).write.parquet(f"{out_dir}/counts")
