"""Price changes and image replacements merged into the catalog together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedcraft.functions.numbers import MONEY
from feedcraft.functions.text import trimmed_or_null
from feedcraft.operators.pricing import plan_price_updates


def checked_requests(requests: DataFrame, catalog_product: DataFrame) -> DataFrame:
    """Each image request with the product it names, its images, and a ``reason`` if it is rejected.

    Of several products with the SKU the smallest id counts. Rejected are requests with a blank
    or unknown SKU, and those whose first image is missing or blank.
    """
    products = catalog_product.select(trimmed_or_null(F.col("sku")).alias("sku"), "product_id").groupBy("sku").agg(F.min("product_id").alias("product_id"))
    images = F.transform(F.coalesce("images", F.array().cast("array<string>")), trimmed_or_null)
    asked = requests.select("pos", trimmed_or_null(F.col("sku")).alias("sku"), images.alias("images")).join(products, "sku", "left")
    reason = F.when(F.col("sku").isNull(), "blank_sku").when(F.col("product_id").isNull(), "unknown_sku").when(F.get("images", F.lit(0)).isNull(), "no_main_image")
    return asked.withColumn("reason", reason)


def changed_catalog(catalog_product: DataFrame, product_image: DataFrame, price_change: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per product: price, image and gallery as they are, and as both lists of changes leave them.

    Columns: ``product_id``, ``old_price``, ``price``, ``old_image``, ``image``, ``old_gallery``, ``gallery`` (paths in
    order), ``replaced`` if a request counts for it, and ``changed`` if one of the three differs. Of
    several valid requests for a product the greatest ``pos`` counts.
    """
    prices = plan_price_updates(price_change, catalog_product, dry=False).where("status = 'applied'").select(F.col("id").alias("product_id"), "new_price")
    valid = checked_requests(requests, catalog_product).where("reason is null")
    images = valid.groupBy("product_id").agg(F.max_by("images", "pos").alias("asked"))
    shown = product_image.groupBy("product_id").agg(F.array_sort(F.collect_list(F.struct("sort_order", "image"))).alias("rows"))

    joined = catalog_product.select("product_id", "price", "image").join(prices, "product_id", "left").join(images, "product_id", "left").join(shown, "product_id", "left")
    replaced, old_gallery = F.col("asked").isNotNull(), F.coalesce(F.col("rows.image"), F.array().cast("array<string>"))
    out = joined.select(
        "product_id", F.col("price").cast(MONEY).alias("old_price"), F.coalesce("new_price", "price").cast(MONEY).alias("price"),
        F.col("image").alias("old_image"), F.when(replaced, F.get("asked", F.lit(0))).otherwise(F.col("image")).alias("image"),
        old_gallery.alias("old_gallery"), F.when(replaced, F.array_compact(F.slice("asked", F.lit(2), F.size("asked")))).otherwise(old_gallery).alias("gallery"),
        replaced.alias("replaced"),
    )
    same = [F.col(f"old_{c}").eqNullSafe(F.col(c)) for c in ("price", "image", "gallery")]
    return out.withColumn("changed", ~(same[0] & same[1] & same[2]))


def new_products_table(catalog_product: DataFrame, changes: DataFrame, run_ts) -> DataFrame:
    """The product table with the changed rows' prices, images and ``date_modified``; the others stay as they are."""
    new = changes.where("changed").select("product_id", F.struct("price", "image").alias("new"))
    values = {"price": F.col("new.price"), "image": F.col("new.image"), "date_modified": F.lit(run_ts).cast("timestamp")}
    columns = [
        F.when(F.col("new").isNotNull(), values[f.name]).otherwise(F.col(f.name)).cast(f.dataType).alias(f.name) if f.name in values else F.col(f.name)
        for f in catalog_product.schema
    ]
    return catalog_product.join(new, "product_id", "left").select(*columns)


def new_gallery_table(product_image: DataFrame, changes: DataFrame) -> DataFrame:
    """The gallery table with the galleries that changed replaced as a whole."""
    replaced = changes.where("replaced and changed")
    rows = replaced.select("product_id", F.posexplode("gallery").alias("pos", "image")).withColumn("sort_order", F.col("pos") + 1)
    kept = product_image.join(replaced.select("product_id"), "product_id", "left_anti")
    return kept.select(*product_image.columns).unionByName(rows.select(*[F.col(f.name).cast(f.dataType) for f in product_image.schema]))
