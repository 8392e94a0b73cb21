"""New products from supplier spec sheets: priced, described and with photos, planned as catalog inserts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcraft.functions.numbers import MONEY
from feedcraft.functions.ranking import global_row_number
from feedcraft.functions.text import strip_ws
from feedcraft.operators import changes, sheets
from feedcraft.plans.onboarding import max_id, write_changes
from feedcraft.plans.product_records import default_brand, describe_from_sheets, products_from_sheets
from feedcraft.session import checkpointed
from feedcraft.sinks.files import write_product_csv
from feedcraft.sources.tables import Tables

PLAN_COLUMNS = ["product_id", "sku", "model", "name", "ean", "price", "quantity", "image", "gallery_images", "slug", "status", "stock_status_id"]


def _new_records(spark: SparkSession, tables_dir: str, catalog: Tables) -> DataFrame:
    """The first sheet record of each SKU that the catalog lacks, with its slug and whether that clashes."""
    t = Tables(spark, tables_dir)
    listed = t("price_override", "pos", "sku", "price").withColumnRenamed("sku", "key")
    photos = t("landed_file", "type", "path").where("type = 'photo'").select(F.col("path").alias("rel"), "path")
    records = sheets.attach_image_files(sheets.apply_price_overrides(products_from_sheets(spark, tables_dir), listed), photos)
    rows = checkpointed(changes.new_products(records.withColumnRenamed("row_no", "line_no"), catalog("catalog_product", "sku")))
    slugs = changes.assign_unique_slugs(rows, catalog("url_alias", "keyword")).select("sku", "slug", "clash")
    return rows.join(slugs, "sku")


def _plan(records: DataFrame, catalog: Tables) -> DataFrame:
    images = F.filter(F.array("image_1", "image_2", "image_3"), lambda i: F.coalesce(strip_ws(i), F.lit("")) != "")
    accepted = records.where("not clash").withColumn("images", images)
    return global_row_number(accepted, ["sku"], "product_id", start=max_id(catalog("catalog_product", "product_id"), "product_id") + 1).select(
        "product_id", "sku", "model", "name", "ean", F.col("price").cast(MONEY).alias("price"), F.lit(0).cast("bigint").alias("quantity"),
        F.coalesce(F.get("images", 0), F.lit("")).alias("image"), F.slice("images", 2, 2).alias("gallery"),
        F.greatest(F.size("images") - 1, F.lit(0)).alias("gallery_images"), "slug",
        F.lit(changes.STAGED_STATUS).alias("status"), F.lit(changes.STAGED_STOCK_STATUS).alias("stock_status_id"), "file", "line_no",
    )


def onboard_sheet_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog inserts that the spec sheets call for, one row per new SKU; no two share a slug."""
    catalog = Tables(spark, tables_dir)
    return _plan(_new_records(spark, tables_dir, catalog), catalog).select(*PLAN_COLUMNS)


def rejected_sheet_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New spec-sheet records that were set aside because their slug is taken even with the SKU added."""
    return _rejects(_new_records(spark, tables_dir, Tables(spark, tables_dir)))


def _rejects(records: DataFrame) -> DataFrame:
    return records.where("clash").select("file", F.col("line_no").alias("row_no"), "sku", "name", "slug", F.lit("slug_taken").alias("reason"))


def run_sheet_onboarding(spark: SparkSession, tables_dir: str, out_dir: str, commit: bool = False,
                         catalog_dir: str | None = None, run_ts: dt.datetime | None = None) -> int:
    """Plan the inserts and write ``plan``, ``rejects`` and ``product_csv``; when committing, also the changes and a new catalog.

    ``catalog_dir`` names a catalog snapshot to plan against instead of the tables folder; against
    a snapshot that a committed run wrote, nothing is planned. Returns the number of planned products.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    catalog = Tables(spark, catalog_dir or tables_dir)
    records = checkpointed(_new_records(spark, tables_dir, catalog))
    brand = default_brand(spark, tables_dir)
    maker = catalog("maker", "manufacturer_id", "name")
    brands = changes.resolve_manufacturers(records.withColumn("brand", F.lit(brand)), maker, max_id(maker, "manufacturer_id"))
    described = describe_from_sheets(spark, tables_dir, brand).select("file", F.col("row_no").alias("line_no"), "description")
    plan = _plan(records, catalog).join(described, ["file", "line_no"], "left").withColumns({
        "keyword": F.col("slug"), "manufacturer_id": brands.agg(F.max("manufacturer_id")).scalar(),
        "meta_title": F.substring("name", 1, changes.META_MAX),
        "meta_description": F.substring(F.concat(F.lit("Buy "), "name", F.lit(" online.")), 1, changes.META_MAX),
        "description": F.coalesce("description", F.lit("")),
    })
    plan.write.parquet(f"{out_dir}/plan")
    plan = spark.read.parquet(f"{out_dir}/plan")
    _rejects(records).write.parquet(f"{out_dir}/rejects")
    write_product_csv(plan.select("sku", "model", "name", "ean", "price", "image", "slug", "description"), f"{out_dir}/product_csv")
    if commit:
        write_changes(catalog, plan, brands, out_dir, run_ts)
    return plan.count()
