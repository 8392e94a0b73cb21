"""Supplier feed rows → canonical offers, plus per-feed diagnostics.

A landed feed row is ``(feed, file, line_no, snapshot_ts, landed_at, fields)``
where ``fields`` maps the file's header to the cell text. The registry maps
roles (sku, quantity, name, brand, url, price) to headers per feed.

Scale notes:
* The registry is broadcast after a row-count check; feed rows never shuffle
  to meet it.
* Repeated deliveries are collapsed with one aggregation on
  ``(file, line_no)``; anything that narrows rows (enabled feeds, the latest
  snapshot) is applied *before* that shuffle.
* Per-feed facts (header presence, latest snapshot) are aggregates with
  map-side partial aggregation, joined back as tiny tables. No window is ever
  partitioned by feed over row-level data, so a feed holding a third of all
  rows does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedcraft.functions.numbers import parse_price, parse_quantity, quantity_valid
from feedcraft.functions.text import clean_name, contains_any, first_digits, strip_ws, trimmed_or_null
from feedcraft.sources.registry import ROLES, bounded_broadcast, broadcast_per_feed, feed_settings
from feedcraft.functions.rows import one_per_key

OFFER_COLUMNS = [
    "feed", "file", "line_no", "snapshot_ts", "match_by", "key", "quantity", "quantity_raw", "name", "brand",
    "url", "price", "price_raw", "warehouse_id",
]

# Words that mark free stock text as "in stock" (substring match, lower case).
STOCK_WORDS = ["skladem", "skladom", "ano", "ihned", "verfügbar", "in stock", "available"]


def cell(role: str) -> Column:
    """The cell of a role's configured header (NULL when unset or absent)."""
    return F.try_element_at(F.col("fields"), F.col(f"{role}_header"))


def with_settings(feed_row: DataFrame, feed_config: DataFrame, enabled_only: bool = True) -> DataFrame:
    """Feed rows joined to their feed's role headers (registry broadcast)."""
    return feed_row.join(bounded_broadcast(feed_settings(feed_config, enabled_only)), "feed")


def header_presence(rows: DataFrame) -> DataFrame:
    """Per feed: whether its configured sku and quantity headers occur in any row."""
    return rows.groupBy("feed").agg(
        F.bool_or(F.coalesce(F.map_contains_key("fields", F.col("sku_header")), F.lit(False))).alias("has_sku"),
        F.bool_or(F.coalesce(F.map_contains_key("fields", F.col("quantity_header")), F.lit(False))).alias("has_qty"),
    )


def rejected_feeds(feed_row: DataFrame, feed_config: DataFrame) -> DataFrame:
    """Enabled feeds whose sku or quantity header never occurs, with the reason."""
    presence = header_presence(with_settings(feed_row.select("feed", "fields"), feed_config))
    cfg = feed_settings(feed_config).select("feed")
    return (
        cfg.join(presence, "feed", "left")
        .select(
            "feed",
            F.when(~F.coalesce("has_sku", F.lit(False)), F.lit("missing_sku_header"))
            .when(~F.coalesce("has_qty", F.lit(False)), F.lit("missing_quantity_header"))
            .alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def latest_snapshots(feed_row: DataFrame) -> DataFrame:
    """(feed, snapshot_ts) of each feed's newest snapshot, whatever its arrival order."""
    return feed_row.groupBy("feed").agg(F.max("snapshot_ts").alias("snapshot_ts"))


def distinct_rows(rows: DataFrame) -> DataFrame:
    """One row per (file, line_no); repeated deliveries are exact copies."""
    return one_per_key(rows, ["file", "line_no"])


def accepted_rows(feed_row: DataFrame, feed_config: DataFrame, latest_only: bool = False) -> DataFrame:
    """Distinct rows of enabled feeds whose sku and quantity headers occur, with role headers.

    The per-feed tables (accepted feeds, newest snapshots) have at most one
    row per registered feed and are broadcast on that bound, so the feed rows
    are never shuffled by feed.
    """
    rows = with_settings(feed_row, feed_config)
    if latest_only:
        latest = latest_snapshots(rows.select("feed", "snapshot_ts"))
        rows = rows.join(broadcast_per_feed(latest, feed_config), ["feed", "snapshot_ts"], "left_semi")
    ok = header_presence(with_settings(feed_row.select("feed", "fields"), feed_config)).where(
        "has_sku AND has_qty"
    ).select("feed")
    return distinct_rows(rows.join(broadcast_per_feed(ok, feed_config), "feed", "left_semi"))


def to_offers(rows: DataFrame) -> DataFrame:
    """Map role cells of rows (joined with settings) to the canonical offer columns."""
    qty = cell("quantity")
    price = cell("price")
    return rows.select(
        "feed",
        "file",
        "line_no",
        "snapshot_ts",
        "match_by",
        trimmed_or_null(cell("sku")).alias("key"),
        parse_quantity(qty).alias("quantity"),
        qty.alias("quantity_raw"),
        trimmed_or_null(cell("name")).alias("name"),
        trimmed_or_null(cell("brand")).alias("brand"),
        trimmed_or_null(cell("url")).alias("url"),
        parse_price(price).alias("price"),
        price.alias("price_raw"),
        "warehouse_id",
    )


def normalize_feed_rows(feed_row: DataFrame, feed_config: DataFrame, latest_only: bool = False) -> DataFrame:
    """Canonical offers of enabled, accepted feeds; one row per (file, line_no)."""
    return to_offers(accepted_rows(feed_row, feed_config, latest_only))


def enabled_cells(feed_row: DataFrame, feed_config: DataFrame, role: str, require_role: bool = False) -> DataFrame:
    """Distinct (file, line_no) of enabled feeds with the raw cell of one role."""
    rows = with_settings(feed_row, feed_config)
    if require_role:
        rows = rows.where(F.col(f"{role}_header").isNotNull())
    return distinct_rows(rows).select("file", "line_no", cell(role).alias("raw"))


def normalize_quantities(feed_row: DataFrame, feed_config: DataFrame) -> DataFrame:
    df = enabled_cells(feed_row, feed_config, "quantity")
    return df.select("file", "line_no", "raw", parse_quantity(F.col("raw")).alias("quantity"),
                     quantity_valid(F.col("raw")).alias("valid"))


def stock_from_text(feed_row: DataFrame, feed_config: DataFrame, negative_phrases: list[str] | None = None) -> DataFrame:
    df = enabled_cells(feed_row, feed_config, "quantity")
    low = F.lower(F.col("raw"))
    in_stock = contains_any(low, STOCK_WORDS)
    if negative_phrases:
        in_stock = in_stock & ~contains_any(low, [p.lower() for p in negative_phrases])
    return df.select("file", "line_no", "raw", first_digits(F.col("raw")).alias("number"), in_stock.alias("in_stock"))


def normalize_prices(feed_row: DataFrame, feed_config: DataFrame, mode: str = "round",
                     decimal_sep: str | None = None) -> DataFrame:
    from feedcraft.functions.numbers import format_price, price_prefix

    df = enabled_cells(feed_row, feed_config, "price", require_role=True)
    raw = F.col("raw")
    if mode == "round":
        price = parse_price(raw, decimal_sep)
    elif mode == "prefix":
        price = price_prefix(raw)
    elif mode == "format":
        return df.select("file", "line_no", "raw", format_price(raw, decimal_sep).alias("price"))
    else:
        raise ValueError(f"unknown price mode {mode!r}")
    return df.select("file", "line_no", "raw", price.alias("price"))


def clean_text(feed_row: DataFrame, feed_config: DataFrame) -> DataFrame:
    """Cleaned name cell of every distinct record of the enabled feeds (NULL where a feed has no name)."""
    df = enabled_cells(feed_row, feed_config, "name")
    return df.select("file", "line_no", clean_name(F.col("raw")).alias("name"))


def net_prices(offers: DataFrame, feed_config: DataFrame) -> DataFrame:
    """Offers of feeds with a VAT factor: price / factor, half-up to cents."""
    rates = feed_settings(feed_config).where(F.col("price_vat_rate").isNotNull()).select("feed", "price_vat_rate")
    return (
        offers.where(F.col("price").isNotNull())
        .join(bounded_broadcast(rates), "feed")
        .select(
            "file",
            "line_no",
            "feed",
            "price",
            F.round(F.col("price") / F.col("price_vat_rate"), 2).cast("decimal(15,4)").alias("net_price"),
        )
    )


def _ean_cell() -> Column:
    eans = F.map_values(F.map_filter("fields", lambda k, v: F.lower(k) == "ean"))
    return F.try_element_at(eans, F.lit(1))


def feed_stats(feed_row: DataFrame, feed_config: DataFrame) -> DataFrame:
    """Per feed and snapshot: rows read, kept, in/out of stock, with/without EAN.

    Two aggregations: (file, line_no) collapses repeats and counts copies,
    then (feed, snapshot_ts) sums. Both use partial aggregation.
    """
    rows = with_settings(feed_row, feed_config)
    per_line = rows.groupBy("feed", "snapshot_ts", "file", "line_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first(trimmed_or_null(cell("sku")), ignorenulls=False).alias("key"),
        F.first(parse_quantity(cell("quantity"))).alias("quantity"),
        F.first(trimmed_or_null(_ean_cell())).alias("ean"),
    )
    kept = F.col("key").isNotNull()
    return per_line.groupBy("feed", "snapshot_ts").agg(
        F.sum("copies").cast("bigint").alias("rows_read"),
        F.count_if(kept).alias("kept"),
        F.count_if(kept & (F.col("quantity") > 0)).alias("in_stock"),
        F.count_if(kept & (F.col("quantity") <= 0)).alias("out_of_stock"),
        F.count_if(kept & F.col("ean").isNotNull()).alias("with_ean"),
        F.count_if(kept & F.col("ean").isNull()).alias("without_ean"),
    )


def profile_feed_files(feed_row: DataFrame) -> DataFrame:
    """One profile per landed file.

    Three aggregation levels keep every group tiny: per line (collapse
    copies), per (file, key count), per file. Header sets are merged as
    arrays of distinct header names, never as lists of rows.
    """
    per_line = feed_row.groupBy("file", "line_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("feed").alias("feed"),
        F.first("snapshot_ts").alias("snapshot_ts"),
        F.min("landed_at").alias("landed_at"),
        F.first("fields").alias("fields"),
    )
    per_width = per_line.groupBy("file", F.size("fields").alias("width")).agg(
        F.first("feed").alias("feed"),
        F.first("snapshot_ts").alias("snapshot_ts"),
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("records"),
        F.sum("copies").alias("copies"),
        F.array_distinct(F.flatten(F.collect_set(F.map_keys("fields")))).alias("keys"),
    )
    per_file = per_width.groupBy("file").agg(
        F.first("feed").alias("feed"),
        F.first("snapshot_ts").alias("snapshot_ts"),
        F.min("landed_at").alias("first_landed"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("keys")))).alias("header_list"),
        F.sum("records").cast("bigint").alias("records"),
        F.sum("copies").cast("bigint").alias("rows"),
        F.collect_list(F.struct("width", "records")).alias("widths"),
    )
    short = F.aggregate(
        F.filter("widths", lambda w: w["width"] < F.size("header_list")),
        F.lit(0).cast("bigint"),
        lambda acc, w: acc + w["records"],
    )
    return per_file.select(
        "file",
        "feed",
        "snapshot_ts",
        "first_landed",
        F.array_join("header_list", "|").alias("headers"),
        "records",
        (F.col("rows") - F.col("records")).alias("duplicate_lines"),
        short.alias("short_records"),
    )


# Header keywords per role, matched as substrings of the lower-cased header.
# ``id`` for sku must equal the whole header.
ROLE_KEYWORDS = {
    "sku": ["sku", "code"],
    "quantity": ["pocet", "qty", "quantity", "stock", "available"],
    "name": ["nazov", "productname", "name", "popis"],
    "brand": ["brand", "marke", "značka", "manufacturer"],
    "url": ["url", "link"],
}
WHOLE_HEADER_KEYWORDS = {"sku": ["id"]}
ALWAYS_CHECKED_ROLES = ["sku", "quantity"]


def feed_headers(feed_row: DataFrame) -> DataFrame:
    """Distinct headers per feed with their first-seen order key.

    Order: the file's first arrival, then the file name, line number and the
    header's position in the row. One aggregation over exploded header names.
    """
    per_file = feed_row.groupBy("feed", "file").agg(F.min("landed_at").alias("file_landed"))
    rows = feed_row.join(per_file, ["feed", "file"]).select(
        "feed", "file", "file_landed", "line_no", F.posexplode(F.map_keys("fields")).alias("pos", "header")
    )
    return rows.groupBy("feed", "header").agg(
        F.min(F.struct("file_landed", "file", "line_no", "pos")).alias("first_seen")
    )


def suggest_column_roles(feed_row: DataFrame, feed_config: DataFrame) -> DataFrame:
    headers = feed_headers(feed_row)
    settings = feed_settings(feed_config, enabled_only=False)
    present = headers.groupBy("feed").agg(F.collect_set("header").alias("all_headers"))
    roles = F.explode(F.array(*[F.lit(r) for r in ROLE_KEYWORDS])).alias("role")
    low = F.lower("header")

    def matches(role: str) -> Column:
        cond = contains_any(low, ROLE_KEYWORDS[role])
        for whole in WHOLE_HEADER_KEYWORDS.get(role, []):
            cond = cond | (low == whole)
        return cond

    match_any = None
    for role in ROLE_KEYWORDS:
        c = (F.col("role") == role) & matches(role)
        match_any = c if match_any is None else (match_any | c)
    configured = F.coalesce(*[F.when(F.col("role") == r, F.col(f"{r}_header")) for r in ROLE_KEYWORDS])
    candidates = (
        headers.select("feed", "header", "first_seen", roles)
        .where(match_any)
        .groupBy("feed", "role")
        .agg(F.min_by("header", "first_seen").alias("suggested"))
    )
    wanted = (
        settings.join(present, "feed")
        .select("feed", "all_headers", *[f"{r}_header" for r in ROLE_KEYWORDS], roles)
        .withColumn("configured", configured)
        .where(
            F.when(F.col("role").isin(ALWAYS_CHECKED_ROLES),
                   F.col("configured").isNull() | ~F.array_contains("all_headers", F.col("configured")))
            .otherwise(F.col("configured").isNull())
        )
        .select("feed", "role", "configured")
    )
    return wanted.join(candidates, ["feed", "role"]).select("feed", "role", "configured", "suggested")


def snapshot_arrivals(feed_row: DataFrame) -> DataFrame:
    return feed_row.groupBy("feed", "snapshot_ts").agg(F.min("landed_at").alias("first_landed"))


def late_snapshots(feed_row: DataFrame) -> DataFrame:
    """Snapshots that arrived after a newer snapshot of the same feed.

    The window runs over snapshot-level rows (one per feed and snapshot), not
    feed rows, so its per-feed partitions stay small.
    """
    snaps = snapshot_arrivals(feed_row).withColumn("landed_us", F.unix_micros("first_landed"))
    before = Window.partitionBy("feed").orderBy("landed_us").rangeBetween(Window.unboundedPreceding, -1)
    newer = snaps.withColumn("newer_snapshot", F.max("snapshot_ts").over(before))
    hours = F.floor((F.col("landed_us") - F.unix_micros("snapshot_ts")) / F.lit(3_600_000_000)).cast("bigint")
    return newer.where(F.col("newer_snapshot") > F.col("snapshot_ts")).select(
        "feed", "snapshot_ts", "first_landed", "newer_snapshot", hours.alias("delay_hours")
    )


def stock_changes(offers: DataFrame) -> DataFrame:
    """Quantity change per feed and key between consecutive snapshots of the feed.

    The feed's snapshot order (one row per snapshot, broadcast by adaptive
    execution from its measured size) gives each snapshot its previous and next snapshot. One window per
    (feed, key), ordered by snapshot, then tells whether the key was in the
    feed's previous snapshot (its own previous snapshot is that one) and
    whether it is missing from the next (a ``gone`` row). A window partition
    holds one key's history, so it stays small however large a feed is, and
    both kinds of rows are read from the same keyed history.
    """
    state = (
        offers.where(F.col("key").isNotNull())
        .groupBy("feed", "snapshot_ts", "key")
        .agg(F.max_by("quantity", F.struct("file", "line_no")).alias("quantity"))
    )
    snaps = state.select("feed", "snapshot_ts").distinct()
    w = Window.partitionBy("feed").orderBy("snapshot_ts")
    order = snaps.select(
        "feed", "snapshot_ts",
        F.lag("snapshot_ts").over(w).alias("prev_ts"),
        F.lead("snapshot_ts").over(w).alias("next_ts"),
    )
    kw = Window.partitionBy("feed", "key").orderBy("snapshot_ts")
    hist = state.join(order, ["feed", "snapshot_ts"]).select(
        "feed", "key", "snapshot_ts", "quantity", "prev_ts", "next_ts",
        F.lag("snapshot_ts").over(kw).alias("own_prev_ts"),
        F.lag("quantity").over(kw).alias("own_prev_q"),
        F.lead("snapshot_ts").over(kw).alias("own_next_ts"),
    )
    prev_q = F.when(F.col("own_prev_ts") == F.col("prev_ts"), F.col("own_prev_q"))
    gone_next = F.col("next_ts").isNotNull() & (
        F.col("own_next_ts").isNull() | (F.col("own_next_ts") != F.col("next_ts")))
    # Two rows for each: the key here, and the key gone from the next snapshot (without a time, and dropped, if it isn't).
    here = [F.col("snapshot_ts"), F.col("quantity"), prev_q]
    gone = [F.when(gone_next, F.col("next_ts")), F.lit(None).cast("bigint"), F.col("quantity")]
    rows = hist.select("feed", "key", F.stack(F.lit(2), *here, *gone).alias("snapshot_ts", "quantity", "prev_quantity")).where(
        F.col("snapshot_ts").isNotNull())
    delta = F.col("quantity") - F.col("prev_quantity")
    return rows.select(
        "feed", "key", "snapshot_ts", "quantity", "prev_quantity",
        delta.alias("delta"),
        F.when(F.col("quantity").isNull(), "gone")
        .when(F.col("prev_quantity").isNull(), "new")
        .when(delta == 0, "same")
        .otherwise("changed")
        .alias("status"),
    )
