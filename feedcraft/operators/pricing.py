"""Guarded, reversible repricing of the catalog.

Price changes are planned as a journal (one row per requested change) and
applied by writing a *new* catalog snapshot; the input catalog is never
modified. Money stays DECIMAL, so the 0.02 tolerance is exact (exactly 0.02
passes).

Plan shape: the journal is a left join of the change list to the catalog on
product id. The "seen before" rule is a window partitioned by product id;
each partition holds the few requests for one product. Applying is a left
join of the catalog to the applied journal rows, which keeps every product.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedcraft.functions.numbers import MONEY, round_money

TOLERANCE = Decimal("0.02")
MARKUP = Decimal("1.35")
JOURNAL_COLUMNS = ["pos", "id", "sku", "old_price", "new_price", "intended_new", "status"]


def plan_price_updates(price_change: DataFrame, catalog_product: DataFrame, dry: bool = True,
                       tolerance: Decimal = TOLERANCE) -> DataFrame:
    """The journal: status per requested change, in ``pos`` order."""
    current = catalog_product.select(F.col("product_id").alias("id"), F.col("price").alias("current_price"),
                                     F.lit(True).alias("_found"))
    seen = Window.partitionBy("id").orderBy("pos")
    req = price_change.select("pos", "id", "sku", "old", "new").withColumn("_nth", F.row_number().over(seen))
    tol = F.lit(tolerance).cast("decimal(6,4)")
    joined = req.join(current, "id", "left")
    status = (
        F.when(F.col("_found").isNull(), "missing")
        .when(F.col("_nth") > 1, "rejected_repeat")
        .when(F.col("current_price").isNull() | (F.abs(F.col("current_price") - F.col("old")) > tol), "skipped_mismatch")
        .otherwise("dry" if dry else "applied")
    )
    return joined.select(
        "pos",
        "id",
        "sku",
        F.col("current_price").cast(MONEY).alias("old_price"),
        F.col("new").cast(MONEY).alias("new_price"),
        F.col("new").cast(MONEY).alias("intended_new"),
        status.alias("status"),
    ).withColumn("new_price", F.when(F.col("status").isin("dry", "applied"), F.col("new_price")))


def apply_journal(catalog_product: DataFrame, journal: DataFrame, run_ts) -> DataFrame:
    """New catalog snapshot: applied rows get their new price and ``date_modified``."""
    applied = journal.where(F.col("status") == "applied").select(
        F.col("id").alias("product_id"), F.col("new_price").alias("_new")
    )
    cols = catalog_product.columns
    out = catalog_product.join(applied, "product_id", "left")
    return out.select(*[
        F.coalesce(F.col("_new"), F.col("price")).cast(MONEY).alias("price") if c == "price"
        else F.when(F.col("_new").isNotNull(), F.lit(run_ts).cast("timestamp")).otherwise(F.col(c)).alias(c)
        if c == "date_modified" else F.col(c)
        for c in cols
    ])


def plan_rollback(catalog_product: DataFrame, journal: DataFrame, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Rollback journal for the applied rows of a price run.

    A product is restored only while its price still equals the run's new
    price (within tolerance); otherwise it was edited since and is skipped.
    """
    current = catalog_product.select(F.col("product_id").alias("id"), F.col("price").alias("current_price"),
                                     F.lit(True).alias("_found"))
    tol = F.lit(tolerance).cast("decimal(6,4)")
    applied = journal.where(F.col("status") == "applied").select("pos", "id", "old_price", "new_price")
    j = applied.join(current, "id", "left")
    status = (
        F.when(F.col("_found").isNull(), "missing")
        .when(F.col("current_price").isNull() | (F.abs(F.col("current_price") - F.col("new_price")) > tol),
              "skipped_mismatch")
        .otherwise("restored")
    )
    return j.select(
        "pos", "id", status.alias("status"),
        F.when(status == "restored", F.col("old_price")).otherwise(F.col("current_price")).cast(MONEY)
        .alias("price_after"),
    )


def apply_rollback(catalog_product: DataFrame, rollback: DataFrame, run_ts) -> DataFrame:
    restored = rollback.where(F.col("status") == "restored").select(
        F.col("id").alias("product_id"), F.col("price_after").alias("new_price"), F.lit("applied").alias("status")
    ).withColumnRenamed("product_id", "id")
    return apply_journal(catalog_product, restored, run_ts)


def run_outcomes(journal: DataFrame) -> DataFrame:
    """Items per status, plus ``done`` (dry or applied) and ``total``.

    One aggregation with partial aggregation; the totals come from the same
    per-status counts.
    """
    per = journal.groupBy("status").agg(F.count(F.lit(1)).alias("items"))
    done = per.where(F.col("status").isin("dry", "applied")).agg(F.sum("items").alias("items")).select(
        F.lit("done").alias("status"), "items")
    total = per.agg(F.sum("items").alias("items")).select(F.lit("total").alias("status"), "items")
    return (
        per.unionByName(done.where(F.col("items").isNotNull()))
        .unionByName(total.select("status", F.coalesce("items", F.lit(0)).alias("items")))
        .select("status", F.col("items").cast("bigint"))
    )


def propose_prices(catalog_product: DataFrame, matched_offers: DataFrame, names: DataFrame,
                   markup: Decimal = MARKUP) -> DataFrame:
    """Enabled products priced below the lowest dealer price × markup (cents, half-up)."""
    dealer = (
        matched_offers.where(F.col("price").isNotNull())
        .groupBy("product_id")
        .agg(F.min("price").alias("dealer"))
    )
    target = round_money(F.col("dealer") * F.lit(markup).cast("decimal(6,4)"))
    return (
        catalog_product.where((F.col("status") == 1) & F.col("price").isNotNull())
        .select("product_id", "sku", "price")
        .join(dealer, "product_id")
        .withColumn("target", target)
        .where(F.col("price") < F.col("target"))
        .join(names, "product_id", "left")
        .select(
            F.col("product_id").alias("id"), "sku", F.col("price").cast(MONEY).alias("old"),
            F.col("target").cast(MONEY).alias("new"), F.col("dealer").cast(MONEY).alias("dealer"), "name",
        )
    )
