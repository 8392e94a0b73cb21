"""Mixing sources to target weights by entropy balancing.

Each document gets a rate, the expected number of its copies. The rates that
meet every source's token target while staying closest to one copy each (in
relative entropy, with a ceiling) are ``min(ceiling, exp(tilt * size))``, with
one tilt per source. The tilts solve a convex dual problem by Newton steps; each
step is one aggregation over the corpus's table of sizes.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

from feedcraft.llm.texts import WORD_PATTERN, materialize

MAX_COPIES = 2
SHARE = 1.5
WEIGHTS = (3, 1, 2)
ROUNDING_ROWS = 2_000
STEPS = 40
CLOSE = 1e-4


def cyclic_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, ceiling: int = MAX_COPIES) -> DataFrame:
    """Share out ``share`` times all words among sources by weight.

    ``sizes`` has ``source`` and ``source_size``, one row per source. Sources in
    code-point order, null last, take the weights in turn. A target stops at
    ``ceiling`` times its source's size, and the excess goes to the others by
    weight until none is above. Adds ``target``.
    """
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = materialize(sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))), "weights")
    most = F.col("source_size") * ceiling
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:  # sources at their ceiling leave the rest a higher level
        capped = most <= F.col("weight") * level
        n, given, open_weight = weighted.agg(
            F.count_if(capped), F.coalesce(F.sum(F.when(capped, most)), F.lit(0)), F.coalesce(F.sum(F.when(~capped, F.col("weight"))), F.lit(0.0))
        ).first()
        if n == full or not open_weight:
            break
        full, level = n, (share * total - given) / open_weight
    return weighted.select("source", "source_size", F.least(most.cast("double"), F.col("weight") * level).alias("target"))


def solve_tilts(sizes: DataFrame, targets: DataFrame, ceiling: int = MAX_COPIES) -> DataFrame:
    """One tilt per source, such that its documents' rates add up to its target.

    ``sizes`` has ``source``, ``size`` and ``n``. A Newton step that leaves the
    interval known to hold the solution is replaced by halving the interval.
    Sizes are taken relative to the source's largest.
    """
    grouped = sizes.where("size > 0")
    largest = grouped.groupBy("source").agg(F.max("size").alias("largest"), F.min("size").alias("smallest"))
    state = targets.join(largest, targets["source"].eqNullSafe(largest["source"])).select(
        targets["source"], "target", "source_size", "largest",
        F.lit(0.0).alias("tilt"), (F.lit(-50.0) * F.col("largest") / F.col("smallest")).alias("low"), (F.lit(1.0) + F.log(F.lit(float(ceiling))) * F.col("largest") / F.col("smallest")).alias("high"),
    )
    state = materialize(state, "tilts")
    for _ in range(STEPS):
        t = state.select(F.col("source").alias("s"), "tilt", "largest")
        part = F.col("size") / F.col("largest")
        rate = F.exp(F.least(F.col("tilt") * part, F.lit(30.0)))
        sums = (
            grouped.join(t, grouped["source"].eqNullSafe(t["s"]))
            .groupBy("s")
            .agg(
                F.sum(F.col("n") * F.col("size") * F.least(rate, F.lit(float(ceiling)))).alias("mass"),
                F.sum(F.when(rate < ceiling, F.col("n") * F.col("size") * part * rate).otherwise(0.0)).alias("slope"),
            )
        )
        over = F.col("mass") > F.col("target")
        low, high = F.when(over, F.col("low")).otherwise(F.col("tilt")), F.when(over, F.col("tilt")).otherwise(F.col("high"))
        newton = F.when(F.col("slope") > 0, F.col("tilt") + (F.col("target") - F.col("mass")) / F.col("slope"))
        bound = (F.col("target") <= 0) | (F.col("target") >= F.col("source_size") * ceiling)
        done = bound | (F.abs(F.col("mass") - F.col("target")) <= CLOSE * F.col("target"))
        state = materialize(
            state.join(sums, state["source"].eqNullSafe(sums["s"]))
            .select(
                "source", "target", "source_size", "largest",
                F.when(done, F.col("tilt")).when((newton > low) & (newton < high), newton).otherwise((low + high) / 2).alias("tilt"),
                low.alias("low"), high.alias("high"), done.alias("done"),
            ),
            "tilts",
        )
        if not state.where("not done").take(1):
            break
        state = state.drop("done")
    # Sums of fractions differ in their last digits from run to run; copies must not.
    return state.select("source", "target", "source_size", "largest", F.round("tilt", 6).alias("tilt"))


def _whole_copies(rows: pd.DataFrame, ceiling: int) -> pd.Series:
    """Whole copies whose words follow the running total of the rates, largest documents first."""
    order = rows.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
    copies, owed = [], 0.0
    for size, rate in zip(order["size"].tolist(), order["rate"].tolist(), strict=True):
        owed += size * rate
        c = min(ceiling, max(0, round(owed / size))) if size else 1
        owed -= c * size
        copies.append(c)
    return pd.Series(copies, order.index, "int32")


def mix_sources(docs: DataFrame, targets: DataFrame | None = None, ceiling: int = MAX_COPIES) -> DataFrame:
    """How many copies of each document a mix takes so that each source meets its target.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; ``targets`` has ``source``
    and ``target`` in words and defaults to :func:`cyclic_targets`. Returns
    ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``, ``rate``
    and ``copies``, one row per input row.

    A null source is a source like any other. Null and blank texts have no
    words; they are taken once and weigh nothing. Repeated rows are separate
    documents. Reruns give the same copies. Documents are rounded in groups of
    bounded size, each of which meets its own share of the target.
    """
    sized = materialize(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size")), "sizes")
    counts = materialize(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "counts")
    totals = counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).cast("long").alias("source_size"), F.sum("n").alias("rows"))
    wanted = cyclic_targets(totals.select("source", "source_size"), ceiling=ceiling)
    if targets is not None:
        t = targets.select(F.col("source").alias("s"), F.col("target").alias("t"))
        wanted = wanted.join(t, wanted["source"].eqNullSafe(t["s"]), "left").select(
            "source", "source_size", F.least(F.coalesce(F.col("t"), F.lit(0.0)).cast("double"), F.col("source_size") * F.lit(float(ceiling))).alias("target")
        )
    tilts = solve_tilts(counts, wanted, ceiling).select(F.col("source").alias("s"), "largest", "tilt")
    plan = totals.select("source", "rows").join(wanted.withColumnRenamed("source", "w"), F.col("source").eqNullSafe(F.col("w"))).drop("w")
    plan = materialize(plan.join(tilts, F.col("source").eqNullSafe(F.col("s")), "left").drop("s").withColumnRenamed("source", "p"), "plan")

    rated = sized.join(plan, sized["source"].eqNullSafe(F.col("p"))).select(
        "doc_id", "source", "size", "source_size", "target",
        F.when(F.col("target") >= F.col("source_size") * ceiling, float(ceiling))
        .when(F.col("target") <= 0, 0.0)
        .otherwise(F.least(F.lit(float(ceiling)), F.exp(F.least(F.lit(30.0), F.col("tilt") * F.col("size") / F.col("largest")))))
        .alias("rate"),
        F.ceil(F.col("rows") / ROUNDING_ROWS).alias("_groups"),
    )
    grouped = rated.withColumn("_group", F.expr("pmod(xxhash64(doc_id), _groups)")).drop("_groups")
    schema = T.StructType([*grouped.drop("_group").schema.fields, T.StructField("copies", T.IntegerType())])

    def rounded(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop(columns="_group").reset_index(drop=True)
        return rows.assign(copies=_whole_copies(rows, ceiling))

    return grouped.groupBy("source", "_group").applyInPandas(rounded, schema)


def repeat_by_mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with all its columns.

    Rows that repeat a ``doc_id`` or lack one are kept once and left out of the mix.
    """
    mixed = mix_sources(docs)
    copies = mixed.groupBy("doc_id").agg(F.count("*").alias("_rows"), F.first("copies").alias("_copies"))
    joined = docs.join(copies.hint("shuffle_hash"), "doc_id", "left")
    times = F.when(F.col("_rows") == 1, F.col("_copies")).otherwise(1)
    return joined.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), times))).select(docs.columns)
