"""Planning catalog inserts and image changes as tables.

Nothing here mutates the catalog. Each function returns change rows; a
commit writes a *new* snapshot (existing rows anti-joined with the changed
keys, unioned with the new rows), so a rerun against the committed snapshot
plans nothing.

New ids come from :func:`feedcraft.functions.ranking.global_row_number`
(range partitions + per-partition offsets), never from a window over all
rows. "First row wins" rules use ``min`` aggregates joined back, so a slug or
SKU shared by many rows never gathers those rows into one window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedcraft.functions.numbers import MONEY, price_prefix
from feedcraft.functions.ranking import global_row_number
from feedcraft.functions.slugs import slugify
from feedcraft.functions.text import strip_ws
from feedcraft.session import checkpointed

META_MAX = 255
STAGED_STOCK_STATUS = 5
STAGED_STATUS = 0


def prepare_products(records: DataFrame) -> DataFrame:
    model = F.when(F.coalesce(strip_ws(F.col("model")), F.lit("")) == "", F.col("sku")).otherwise(F.col("model"))
    name = F.coalesce(F.col("name"), F.lit(""))
    return records.select(
        "file", "line_no", "sku", model.alias("model"), "name",
        price_prefix(F.col("price")).alias("price"),
        F.coalesce(F.col("quantity").cast("bigint"), F.lit(0).cast("bigint")).alias("quantity"),
        F.substring(name, 1, META_MAX).alias("meta_title"),
        F.substring(F.concat(F.lit("Buy "), name, F.lit(" online.")), 1, META_MAX).alias("meta_description"),
        F.lit(STAGED_STATUS).alias("status"),
        F.lit(STAGED_STOCK_STATUS).alias("stock_status_id"),
        *[c for c in ("brand", "ean") if c in records.columns],
    )


def new_products(staged: DataFrame, catalog_product: DataFrame, limit: int = 0) -> DataFrame:
    """First staged row per SKU not yet in the catalog (after an optional limit)."""
    rows = staged.orderBy("file", "line_no").limit(limit) if limit else staged
    rows = rows.withColumn("_sku", strip_ws(F.col("sku"))).where(F.coalesce(F.col("_sku"), F.lit("")) != "")
    existing = catalog_product.select(strip_ws(F.col("sku")).alias("_sku")).where(F.col("_sku").isNotNull())
    fresh = rows.join(existing, "_sku", "left_anti")
    first = fresh.groupBy("_sku").agg(F.min(F.struct("file", "line_no")).alias("_first"))
    return (
        fresh.join(first, "_sku")
        .where((F.col("file") == F.col("_first.file")) & (F.col("line_no") == F.col("_first.line_no")))
        .drop("_first")
        .withColumn("sku", F.col("_sku"))
        .drop("_sku")
    )


def resolve_manufacturers(new_rows: DataFrame, maker: DataFrame, max_maker_id: int | Column) -> DataFrame:
    """One row per lower-cased brand: existing maker id, 0 for blank, or a new id."""
    brands = new_rows.select(
        F.lower(F.coalesce(strip_ws(F.col("brand")), F.lit(""))).alias("brand_key"),
        F.coalesce(strip_ws(F.col("brand")), F.lit("")).alias("spelling"), "file", "line_no")
    first = brands.groupBy("brand_key").agg(F.min_by("spelling", F.struct("file", "line_no")).alias("spelling"))
    makers = maker.select(F.lower(strip_ws(F.col("name"))).alias("brand_key"), "manufacturer_id", "name").groupBy(
        "brand_key").agg(F.min_by("name", "manufacturer_id").alias("maker_name"),
                         F.min("manufacturer_id").alias("maker_id"))
    joined = first.join(makers, "brand_key", "left")
    known = joined.where((F.col("brand_key") == "") | F.col("maker_id").isNotNull()).select(
        "brand_key",
        F.when(F.col("brand_key") == "", F.lit("")).otherwise(F.col("maker_name")).alias("name"),
        F.when(F.col("brand_key") == "", F.lit(0).cast("bigint")).otherwise(F.col("maker_id")).alias(
            "manufacturer_id"),
        F.lit(False).alias("is_new"))
    fresh = joined.where((F.col("brand_key") != "") & F.col("maker_id").isNull()).select(
        "brand_key", F.col("spelling").alias("name"))
    fresh = global_row_number(fresh, ["brand_key"], "manufacturer_id", start=max_maker_id + 1).select(
        "brand_key", "name", "manufacturer_id", F.lit(True).alias("is_new"))
    return known.unionByName(fresh)


def assign_unique_slugs(new_rows: DataFrame, url_alias: DataFrame) -> DataFrame:
    """A slug for each row, in ``(file, line_no)`` order: that of its name, or with ``-<sku>`` added if that is taken.

    Taken are all aliases and every slug that an earlier row got. ``clash`` marks rows whose longer
    slug is taken too; the others' slugs are distinct. After the first row with a name, that name's
    slug is taken whoever got it, so only first rows depend on others: on earlier ones whose longer
    slug equals their name's. Such chains are followed step by step; each step makes the slug
    longer, so there are few.
    """
    base = slugify(F.col("name"))
    rows = new_rows.select("sku", F.struct("file", "line_no").alias("at"), base.alias("base"), F.concat(base, F.lit("-"), F.col("sku")).alias("longer"))
    aliases = url_alias.select(F.col("keyword").alias("slug")).distinct().withColumn("alias", F.lit(True))
    first = rows.groupBy("base").agg(F.min("at").alias("first"))
    known = rows.join(first, "base").join(aliases.withColumnRenamed("slug", "base"), "base", "left")
    known = checkpointed(known.withColumn("lengthened", F.coalesce("alias", F.lit(False)) | (F.col("at") > F.col("first"))).drop("alias", "first"))

    open_rows = known.where("not lengthened").select(F.col("sku").alias("later"), F.col("base").alias("longer"), F.col("at").alias("later_at"))
    links = checkpointed(known.join(open_rows, "longer").where(F.col("at") < F.col("later_at")).select("sku", "later", "lengthened"))
    reached = step = links.where("lengthened").select(F.col("later").alias("sku")).distinct()
    while not step.isEmpty():
        step = checkpointed(links.join(step, "sku").select(F.col("later").alias("sku")).distinct().join(reached, "sku", "left_anti"))
        reached = reached.unionByName(step)
    known = known.join(reached.withColumn("chained", F.lit(True)), "sku", "left")
    known = known.withColumn("lengthened", F.col("lengthened") | F.coalesce("chained", F.lit(False))).drop("chained")

    slug = F.when(F.col("lengthened"), F.col("longer")).otherwise(F.col("base"))
    got = known.select(F.col("base").alias("slug"), "at").unionByName(known.where("lengthened").select(F.col("longer").alias("slug"), "at"))
    earliest = got.groupBy("slug").agg(F.min("at").alias("earliest"))
    taken = F.coalesce("alias", F.lit(False)) | (F.col("earliest") < F.col("at"))
    return known.withColumn("slug", slug).join(aliases, "slug", "left").join(earliest, "slug").select(
        "sku", "slug", (F.col("lengthened") & taken).alias("clash"), F.col("at.file").alias("file"), F.col("at.line_no").alias("line_no"))


def plan_inserts(new_rows: DataFrame, brands: DataFrame, slugs: DataFrame, max_product_id: int | Column) -> DataFrame:
    """One product row per new SKU without a slug clash, with fresh ids above ``max_product_id``."""
    keyed = new_rows.withColumn("brand_key", F.lower(F.coalesce(strip_ws(F.col("brand")), F.lit(""))))
    planned = (
        keyed.join(brands.select("brand_key", "manufacturer_id"), "brand_key", "left")
        .join(slugs.where(~F.col("clash")).select("sku", F.col("slug").alias("keyword")), "sku")
    )
    return global_row_number(planned, ["sku"], "product_id", start=max_product_id + 1).select(
        "product_id", "sku", "model", "name", F.col("price").cast(MONEY).alias("price"), "quantity",
        "manufacturer_id", "keyword", F.col("status").cast("int"), F.col("stock_status_id").cast("int"),
        "meta_title", "meta_description", "ean")


def change_tables(plan: DataFrame, brands: DataFrame, run_ts, language_ids=(1,), store_id: int = 0) -> dict:
    """The six change tables of an insert plan.

    A plan may have an ``image``, a ``gallery`` of further images and a ``description``.
    """
    ts = F.lit(run_ts).cast("timestamp")
    product = plan.select(
        "product_id", "model", "sku", F.coalesce("ean", F.lit("")).alias("ean"), "quantity", "stock_status_id",
        F.col("image") if "image" in plan.columns else F.lit("").alias("image"), "manufacturer_id", "price", F.lit(0).alias("tax_class_id"), "status",
        F.to_date(ts).alias("date_available"), ts.alias("date_added"), ts.alias("date_modified"))
    description = plan.select("product_id", F.explode(F.array(*[F.lit(x) for x in language_ids])).alias("language_id"),
                              "name", F.col("description") if "description" in plan.columns else F.lit("").alias("description"),
                              "meta_title", "meta_description")
    gallery = F.col("gallery") if "gallery" in plan.columns else F.array().cast("array<string>")
    image = plan.select("product_id", F.posexplode(gallery).alias("pos", "image")).select("product_id", "image", (F.col("pos") + 1).alias("sort_order"))
    store = plan.select("product_id", F.lit(store_id).alias("store_id"))
    slug = plan.select(F.col("product_id").alias("_pid"), "keyword").select(
        F.lit(store_id).alias("store_id"), F.lit(language_ids[0]).alias("language_id"),
        F.concat(F.lit("product_id="), F.col("_pid").cast("string")).alias("query"), "keyword")
    makers = brands.where("is_new").select("manufacturer_id", "name")
    return {"product": product, "description": description, "image": image, "store": store, "slug": slug,
            "manufacturer": makers}


def commit_snapshot(current: DataFrame, inserts: DataFrame, key: str) -> DataFrame:
    """New snapshot: current rows whose key is not re-inserted, plus the inserts."""
    cols = current.columns
    return current.join(inserts.select(key), key, "left_anti").unionByName(
        inserts.select(*[F.col(c).cast(current.schema[c].dataType) for c in cols]))


def explode_gallery(records: DataFrame, slots: int = 3) -> DataFrame:
    """Main image (sort 0) and ordered gallery rows; blanks dropped; first record per SKU."""
    first = records.groupBy("sku").agg(F.min_by(F.struct(*[f"image_{i}" for i in range(1, slots + 1)]),
                                                F.struct("file", "row_no")).alias("r"))
    imgs = F.filter(F.array(*[F.col(f"r.image_{i}") for i in range(1, slots + 1)]),
                    lambda x: F.coalesce(strip_ws(x), F.lit("")) != "")
    return first.select("sku", F.posexplode(imgs).alias("sort_order", "image")).select(
        "sku", F.col("sort_order").cast("int"), "image", (F.col("sort_order") == 0).alias("is_main"))


def replace_images(catalog_product: DataFrame, product_image: DataFrame, requests: DataFrame, run_ts) -> dict:
    """Plan image replacement for (sku, images ARRAY<STRING>) requests.

    The first product (smallest id) with the SKU gets the first image as its
    main image and the rest as its whole new gallery; an empty list clears
    both. Of several requests for a SKU the one with the greatest ``pos`` counts;
    without ``pos`` there is one per SKU. Unknown SKUs are rejected. Returns product updates, gallery rows
    to delete, gallery rows to insert and rejects.
    """
    targets = catalog_product.select(strip_ws(F.col("sku")).alias("sku"), "product_id").where(
        F.col("sku").isNotNull()).groupBy("sku").agg(F.min("product_id").alias("product_id"))
    asked = F.filter(F.coalesce("images", F.array().cast("array<string>")), lambda x: F.coalesce(strip_ws(x), F.lit("")) != "")
    req = requests.select(strip_ws(F.col("sku")).alias("sku"), asked.alias("images"), *[c for c in requests.columns if c == "pos"])
    if "pos" in requests.columns:
        req = req.groupBy("sku").agg(F.max_by("images", "pos").alias("images"))
    matched = req.where(F.coalesce("sku", F.lit("")) != "").join(targets, "sku")
    rejects = req.join(targets, "sku", "left_anti").select("sku", F.lit("unknown_sku").alias("reason"))
    ts = F.lit(run_ts).cast("timestamp")
    updates = matched.select("product_id", "sku", F.coalesce(F.get("images", 0), F.lit("")).alias("image"),
                             ts.alias("date_modified"))
    deletes = product_image.join(matched.select("product_id"), "product_id", "left_semi")
    inserts = matched.select("product_id", "sku", F.posexplode(F.slice("images", F.lit(2), F.size("images"))).alias("p", "image")
                             ).select("product_id", "sku", "image", (F.col("p") + 1).cast("int").alias("sort_order"))
    return {"updates": updates, "gallery_deletes": deletes, "gallery_inserts": inserts, "rejects": rejects}


def image_change_log(changes: dict) -> DataFrame:
    """The planned image changes as one long table, one row per change.

    ``action`` is ``set_main`` (main image update), ``delete`` (a gallery row
    removed), ``insert`` (a new gallery row) or ``reject`` (unknown SKU).
    """
    types = {"product_id": "bigint", "sku": "string", "image": "string", "sort_order": "int", "reason": "string"}

    def shape(df: DataFrame, action: str) -> DataFrame:
        return df.select(F.lit(action).alias("action"), *[
            (F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()])

    deletes = changes["gallery_deletes"].select("product_id", "image", "sort_order")
    return (shape(changes["updates"], "set_main")
            .unionByName(shape(deletes, "delete"))
            .unionByName(shape(changes["gallery_inserts"], "insert"))
            .unionByName(shape(changes["rejects"], "reject")))
