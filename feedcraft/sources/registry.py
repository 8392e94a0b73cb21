"""The supplier feed registry.

The registry is a small table with one row per supplier feed. Jobs join it to
the (large) feed rows. It is broadcast only after its row count is checked;
past the limit the join is left to the planner (sort-merge or AQE's runtime
broadcast), so a registry that grows never floods executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from feedcraft.session import checkpointed

# Largest registry broadcast to every task. A feed row is a few hundred bytes.
MAX_BROADCAST_FEEDS = 100_000

ROLES = ["sku", "quantity", "name", "brand", "url", "price"]


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_FEEDS) -> DataFrame:
    """Broadcast ``df`` when it holds at most ``max_rows`` rows, else return it as is.

    The check runs ``df`` once, so use it for small stored tables (the
    registry), not for derived tables: those are left to adaptive execution,
    which broadcasts a join side from its measured size at runtime.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def written_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_FEEDS) -> DataFrame:
    """Compute a small derived table once, then broadcast it if it holds at most ``max_rows`` rows.

    For lists of feeds or sites that large tables are narrowed to: without a broadcast,
    their rows would be shuffled by feed or site, where a few keys hold most of them.
    """
    return bounded_broadcast(checkpointed(df), max_rows)


def broadcast_per_feed(df: DataFrame, feed_config: DataFrame, max_rows: int = MAX_BROADCAST_FEEDS) -> DataFrame:
    """Broadcast a table with at most one row per registered feed when the registry is small.

    Such a table (header checks, newest snapshot per feed) is derived from the
    feed rows, but its row count is bounded by the registry's, and counting
    the small stored registry is cheap; so the bound is checked without
    running the derivation. Joining the feed rows to it then needs no shuffle
    of the rows by feed, where one large feed would make a skewed partition.
    """
    n = feed_config.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def feed_settings(feed_config: DataFrame, enabled_only: bool = True) -> DataFrame:
    """Per feed: the header configured for each role, match mode, warehouse, VAT factor."""
    df = feed_config.where(F.col("enabled")) if enabled_only else feed_config
    return df.select(
        F.col("name").alias("feed"),
        "enabled",
        *[F.try_element_at("columns", F.lit(r)).alias(f"{r}_header") for r in ROLES],
        "match_by",
        "warehouse_id",
        "price_vat_rate",
    )


def scan_feed_registry(feed_config: DataFrame) -> DataFrame:
    """All configs with their role count and binary-order rank by name."""
    # One row per feed: the ranking window runs over the registry, not feed rows.
    w = Window.orderBy(F.col("name").asc())
    return feed_config.select(
        "name",
        "enabled",
        "delimiter",
        "match_by",
        "warehouse_id",
        F.coalesce(F.size("columns"), F.lit(0)).cast("int").alias("roles"),
        F.row_number().over(w).cast("int").alias("rank"),
    )
