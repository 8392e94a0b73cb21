"""Committing price changes and image replacements as one new catalog snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcraft.operators import catalog_commits as C
from feedcraft.sources.tables import Tables


class CatalogChanged(RuntimeError):
    """The catalog is no longer the one that the changes were planned on."""


def _changes(changes: Tables, catalog: Tables) -> DataFrame:
    return C.changed_catalog(catalog("catalog_product"), catalog("product_image"), changes("price_change"), changes("image_request", "pos", "sku", "images"))


def commit_catalog_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product's price, image and gallery as they are after the intended changes, and whether one differs from before."""
    t = Tables(spark, tables_dir)
    return _changes(t, t).select("product_id", "price", "image", "gallery", "changed")


def rejected_image_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image requests that name no product or no main image, with the reason."""
    t = Tables(spark, tables_dir)
    return C.checked_requests(t("image_request", "pos", "sku", "images"), t("catalog_product", "product_id", "sku")).where("reason is not null").select("pos", "sku", "reason")


def fingerprint(catalog: Tables) -> str:
    """A text that differs once a product or a gallery row does."""
    parts = []
    for name in ("catalog_product", "product_image"):
        table = catalog(name)
        row = table.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))).first()
        parts.append(f"{row[0]}:{row[1]}")
    return "/".join(parts)


def run_catalog_changes(spark: SparkSession, tables_dir: str, out_dir: str, commit: bool = False, catalog_dir: str | None = None,
                        planned_on: str | None = None, run_ts: dt.datetime | None = None) -> dict:
    """Write the journal of old and new values and the rejected requests; when committing, then the new snapshot.

    ``catalog_dir`` names a catalog snapshot to change instead of the tables folder. A commit is refused
    with ``CatalogChanged`` if the catalog changed while the journal was made, or since the run that
    returned ``planned_on`` as its ``catalog``. Returns the number of ``changed`` products and ``catalog``.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    catalog = Tables(spark, catalog_dir or tables_dir)
    before = fingerprint(catalog)
    if planned_on not in (None, before):
        raise CatalogChanged("the catalog changed since these changes were planned")
    requests = Tables(spark, tables_dir)("image_request", "pos", "sku", "images")
    _changes(Tables(spark, tables_dir), catalog).where("changed").write.parquet(f"{out_dir}/journal")
    rejected = C.checked_requests(requests, catalog("catalog_product", "product_id", "sku")).where("reason is not null")
    rejected.select("pos", "sku", "reason").write.parquet(f"{out_dir}/rejects")
    journal = spark.read.parquet(f"{out_dir}/journal")
    if commit:
        if fingerprint(catalog) != before:
            raise CatalogChanged("the catalog changed while the journal was made")
        C.new_products_table(catalog("catalog_product"), journal, run_ts).write.parquet(f"{out_dir}/catalog/catalog_product.parquet")
        C.new_gallery_table(catalog("product_image"), journal).write.parquet(f"{out_dir}/catalog/product_image.parquet")
    return {"changed": journal.count(), "catalog": before}


# Reference SQL (DuckDB): what both lists of changes make of each product.
CHANGED_CATALOG_SQL = """
WITH seen AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos) AS nth FROM price_change),
prices AS (SELECT p.product_id, s.new FROM seen s JOIN catalog_product p ON p.product_id = s.id
           WHERE s.nth = 1 AND p.price IS NOT NULL AND abs(p.price - s.old) <= 0.02),
named AS (SELECT trim(sku) AS sku, min(product_id) AS product_id FROM catalog_product GROUP BY 1),
asked AS (SELECT n.product_id, list_transform(r.images, lambda x: trim(x)) AS images FROM image_request r JOIN named n ON trim(r.sku) = n.sku
          WHERE trim(r.sku) <> '' AND coalesce(trim(r.images[1]), '') <> ''
          QUALIFY row_number() OVER (PARTITION BY n.product_id ORDER BY r.pos DESC) = 1),
shown AS (SELECT product_id, list(image ORDER BY sort_order, image) AS gallery FROM product_image GROUP BY product_id),
after AS (SELECT p.product_id, p.price AS old_price, p.image AS old_image, coalesce(s.gallery, []) AS old_gallery,
                 coalesce(c.new, p.price) AS price, coalesce(a.images[1], p.image) AS image,
                 CASE WHEN a.images IS NULL THEN coalesce(s.gallery, []) ELSE list_filter(a.images[2:], lambda x: x <> '') END AS gallery
          FROM catalog_product p LEFT JOIN prices c USING (product_id) LEFT JOIN asked a USING (product_id) LEFT JOIN shown s USING (product_id))
SELECT product_id, CAST(price AS DECIMAL(15,4)) AS price, image, gallery,
       price IS DISTINCT FROM old_price OR image IS DISTINCT FROM old_image OR gallery IS DISTINCT FROM old_gallery AS changed
FROM after
"""
