"""Stored JSON reports of past runs, landed as whole files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ISSUES = "ARRAY<STRUCT<severity: STRING, msg: STRING>>"
SCHEMA = (
    "timestamp TIMESTAMP, site_url STRING, "
    f"pages ARRAY<STRUCT<url: STRING, status: STRING, issues: {ISSUES}>>, "
    f"global_checks MAP<STRING, STRUCT<issues: {ISSUES}>>, "
    "products ARRAY<STRUCT<id: BIGINT, b: STRING, i: ARRAY<STRING>, x: ARRAY<STRING>>>"
)


def report_issues(files: DataFrame) -> DataFrame:
    """One row per issue in each report file: a page's, a whole site's or a product's.

    ``files`` has ``path`` and ``body``. Returns ``path``, ``run_ts``, ``kind`` (``page``,
    ``site``, ``product`` or ``unreadable``), ``item``, ``severity`` and ``message``. A file that
    is empty or cut off gives one ``unreadable`` row. An issue listed twice counts once.
    """
    parsed = files.select("path", F.from_json("body", SCHEMA).alias("r"))
    broken = F.col("r.timestamp").isNull()

    def issue(kind: str, item, severity, message):
        return F.struct(F.lit(kind).alias("kind"), item.cast("string").alias("item"), severity.alias("severity"), message.alias("message"))

    def every(rows, issues):
        return F.flatten(F.coalesce(F.transform(rows, issues), F.array().cast("array<array<struct<kind:string,item:string,severity:string,message:string>>>")))

    def codes(product, field: str, severity: str):
        return F.transform(F.coalesce(product[field], F.array().cast("array<string>")), lambda c: issue("product", product["id"], F.lit(severity), c))

    def listed(kind: str, item, issues):
        return F.transform(F.coalesce(issues, F.array().cast(ISSUES.replace(": ", ":"))), lambda i: issue(kind, item, i["severity"], i["msg"]))

    found = F.concat(
        every(F.col("r.pages"), lambda p: listed("page", p["url"], p["issues"])),
        every(F.map_entries("r.global_checks"), lambda g: listed("site", g["key"], g["value"]["issues"])),
        every(F.col("r.products"), lambda p: F.concat(codes(p, "i", "error"), codes(p, "x", "info"))),
    )
    unread = F.array(issue("unreadable", F.lit(None), F.lit("error"), F.lit(None).cast("string")))
    return parsed.select("path", F.col("r.timestamp").alias("run_ts"), F.inline(F.when(broken, unread).otherwise(F.array_distinct(found))))


def seo_runs(files: DataFrame) -> DataFrame:
    """``path``, ``site`` and ``run_ts`` of each readable SEO report, issues or not."""
    parsed = files.select("path", F.from_json("body", "timestamp TIMESTAMP, site_url STRING").alias("r"))
    return parsed.select("path", F.col("r.site_url").alias("site"), F.col("r.timestamp").alias("run_ts")).where("site is not null and run_ts is not null")
