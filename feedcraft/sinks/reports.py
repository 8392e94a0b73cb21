"""Stored reports: one folder per report kind, one sub-folder per run.

Every report is written as rows whose size is bounded by the checks, never
by the data: a page row carries that page's issues, a product row that
product's codes, a site row its counts. Nothing gathers all pages of a site
or all products of a run into one record, so a report of any size writes in
parallel. A run writes only its own ``run_id=<id>`` folders in overwrite
mode, so rerunning a run replaces it and other runs stay untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _run_path(out_dir: str, kind: str, run_id: str) -> str:
    return f"{out_dir.rstrip('/')}/{kind}/run_id={run_id}"


def write_seo_report(issues: DataFrame, summary: DataFrame, out_dir: str, run_id: str, run_ts) -> None:
    """SEO run: ``seo_sites`` (counts per site) and ``seo_pages`` (one row per page with its issues)."""
    ts = F.lit(run_ts).cast("timestamp")
    summary.withColumn("run_ts", ts).write.mode("overwrite").json(_run_path(out_dir, "seo_sites", run_id))
    pages = issues.groupBy("site", "url").agg(
        F.sort_array(F.collect_list(F.struct("check", "code", "severity", "detail"))).alias("issues"))
    pages.withColumn("run_ts", ts).write.mode("overwrite").json(_run_path(out_dir, "seo_pages", run_id))


def write_audit_report(audit: DataFrame, summary: DataFrame, out_dir: str, run_id: str, run_ts) -> None:
    """Catalog audit run: ``audit_summary`` (one small row) and ``audit_products`` (short-keyed rows)."""
    ts = F.lit(run_ts).cast("timestamp")
    summary.withColumn("run_ts", ts).coalesce(1).write.mode("overwrite").json(
        _run_path(out_dir, "audit_summary", run_id))
    audit.orderBy("score", "product_id").select(
        F.col("product_id").alias("id"), F.col("name").alias("n"), F.col("model").alias("m"),
        F.col("manufacturer").alias("b"), F.col("score").alias("s"),
        F.split(F.col("issues"), ",").alias("i"), F.split(F.col("extras"), ",").alias("x"),
    ).withColumn("run_ts", ts).write.mode("overwrite").json(_run_path(out_dir, "audit_products", run_id))
