"""Readers for the shop's Parquet tables.

Each table is one Parquet dataset ``<tables_dir>/<name>.parquet``. Readers
select only the columns a job needs so the scan prunes the rest, and leave
filters to Catalyst, which pushes them into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """The path by which a stream reads a table, be it one file or a folder of files.

    Streams take single files only from a path with a pattern, so the name is put in braces.
    """
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __call__(self, name: str, *columns: str) -> DataFrame:
        return read_table(self.spark, self.dir, name, list(columns) or None)
