"""Read stored reports of many runs back as flat tables.

The JSON is read with explicit schemas (a fetch status may be a number or the
word ``error`` in older runs, so it is read as text), and the run comes from
the ``run_id=<id>`` folder names. Nested issue lists are flattened with
``inline``, which is a per-row generator: no shuffle is needed to flatten.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEO_PAGE_SCHEMA = ("site STRING, url STRING, status STRING, run_ts TIMESTAMP, "
                   "issues ARRAY<STRUCT<check: STRING, code: STRING, severity: STRING, detail: STRING>>")
AUDIT_PRODUCT_SCHEMA = ("id BIGINT, n STRING, m STRING, b STRING, s INT, i ARRAY<STRING>, x ARRAY<STRING>, "
                        "run_ts TIMESTAMP")

FLAT_COLUMNS = ["run_id", "run_ts", "kind", "site", "item", "check", "code", "severity", "detail"]


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema + ", run_id STRING").json(path)
    except AnalysisException:
        return None


def seo_issues(spark: SparkSession, reports_dir: str) -> DataFrame | None:
    """One row per stored SEO issue: run, site, page, check, code, severity, detail."""
    pages = _read(spark, f"{reports_dir.rstrip('/')}/seo_pages", SEO_PAGE_SCHEMA)
    if pages is None:
        return None
    return pages.select("run_id", "run_ts", "site", "url", F.inline("issues")).select(
        "run_id", "run_ts", F.lit("seo").alias("kind"), "site", F.col("url").alias("item"),
        "check", "code", "severity", "detail")


def audit_issues(spark: SparkSession, reports_dir: str) -> DataFrame | None:
    """One row per stored product audit code; core codes are errors, extras infos."""
    rows = _read(spark, f"{reports_dir.rstrip('/')}/audit_products", AUDIT_PRODUCT_SCHEMA)
    if rows is None:
        return None
    codes = F.concat(
        F.transform(F.filter(F.coalesce("i", F.array()), lambda c: c != ""),
                    lambda c: F.struct(c.alias("code"), F.lit("e").alias("severity"))),
        F.transform(F.filter(F.coalesce("x", F.array()), lambda c: c != ""),
                    lambda c: F.struct(c.alias("code"), F.lit("i").alias("severity"))),
    )
    return rows.select("run_id", "run_ts", "b", "id", F.inline(codes)).select(
        "run_id", "run_ts", F.lit("audit").alias("kind"), F.col("b").alias("site"),
        F.col("id").cast("string").alias("item"), F.lit("product").alias("check"), "code", "severity",
        F.lit(None).cast("string").alias("detail"))


def scan_reports(spark: SparkSession, reports_dir: str) -> DataFrame:
    """SEO and audit issues of every stored run as one long table (``FLAT_COLUMNS``)."""
    parts = [df for df in (seo_issues(spark, reports_dir), audit_issues(spark, reports_dir)) if df is not None]
    if not parts:
        return spark.createDataFrame([], ", ".join(f"{c} STRING" for c in FLAT_COLUMNS)).withColumn(
            "run_ts", F.col("run_ts").cast("timestamp"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*FLAT_COLUMNS)
