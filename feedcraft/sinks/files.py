"""File sinks: stock CSV files, product CSV files and JSON reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Stock file header per column (name, quantity, URL, optional price).
STOCK_HEADER = {"sku": "SKU", "name": "Nazov", "quantity": "Pocet_ks", "url": "URL", "price": "Cena"}


def write_stock_csv(rows: DataFrame, out_dir: str, sep: str = ";") -> None:
    """One semicolon CSV file per site, with header; price only where a site has it.

    Rows are partitioned by site before the write, so each site's folder gets
    a single file. A site with no rows writes nothing (partition folders exist
    only for data).
    """
    priced = rows.groupBy("site").agg(F.count_if(F.col("price").isNotNull()).alias("_p"))
    tagged = rows.join(priced, "site")
    for has_price, sub in ((False, "plain"), (True, "priced")):
        part = tagged.where((F.col("_p") > 0) == has_price)
        cols = ["sku", "name", "quantity", "url"] + (["price"] if has_price else [])
        (part.repartition("site").select("site", *[F.col(c).cast("string").alias(STOCK_HEADER[c]) for c in cols])
         .write.mode("overwrite").partitionBy("site")
         .option("header", True).option("sep", sep).option("escape", '"').option("emptyValue", "")
         .csv(f"{out_dir}/{sub}"))


# Every cell is quoted, so that line breaks, quotes and spaces in descriptions survive.
PRODUCT_CSV = {"header": True, "quoteAll": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_product_csv(records: DataFrame, path: str) -> None:
    """Product records as CSV text; NULL becomes an empty cell."""
    cells = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in records.columns]
    records.select(*cells).write.options(**PRODUCT_CSV).csv(path)


def read_product_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Product records as ``write_product_csv`` wrote them, all cells as text."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.options(**PRODUCT_CSV, multiLine=True).schema(schema).csv(path).fillna("")
