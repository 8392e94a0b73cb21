"""The most similar catalog name for names that reach no product by key.

An exact set-similarity join on words. Two names can only be similar enough if they
share one of their rarest words, so only names that do are compared: each name is
looked up by its first few words, rarest first, and by the sizes that a similar name
can have. No name is compared with all others, and no similar pair is missed.

Two names that meet at their rarest shared word share nothing before it. So names with
the same size and the same words from there on are compared as one, and frequent words,
which many names have in the same few combinations, cost little.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedcraft.functions.text import strip_ws
from feedcraft.session import checkpointed

MIN_SIMILARITY = 0.5
# Keeps rounding errors from pushing a bound past a whole number.
ROUNDING = 1e-9


def name_words(name: Column) -> Column:
    """The distinct lower-cased words of a name, sorted; NBSP separates words too."""
    return F.array_sort(F.array_distinct(F.split(F.lower(strip_ws(name)), r"(?U)\s+")))


def _lookup_words(names: DataFrame, least: float) -> DataFrame:
    """Adds a row per word to look a name up by: the name's ``size``, and as ``rest`` that word and all more frequent ones, rarest first."""
    words = names.select("*", F.explode("words").alias("word"))
    found = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    ranked = words.join(found, "word").groupBy(names.columns).agg(F.array_sort(F.collect_list(F.struct("n", "word"))).alias("ranked"))
    size = F.size("words")
    enough = size - F.ceil(size * least - ROUNDING).cast("int") + 1
    places = ranked.select("*", size.alias("size"), F.explode(F.sequence(F.lit(1), enough)).alias("place"))
    return places.select(*names.columns, "size", F.slice("ranked.word", F.col("place"), F.col("size")).alias("rest"))


def _comparisons(unmatched: DataFrame, listed: DataFrame, least: float) -> DataFrame:
    """Pairs of name endings to compare, ``rest`` asked for and ``known``, each with its name's size and the smallest product id."""
    word = F.element_at("rest", 1).alias("word")
    known = listed.groupBy("rest", "size").agg(F.min("product_id").alias("product_id")).select(word, "size", F.col("rest").alias("known"), "product_id")
    sizes = F.sequence(F.ceil(F.col("own_size") * least - ROUNDING), F.floor(F.col("own_size") / least + ROUNDING)).cast("array<int>")
    wanted = unmatched.select("rest", "own_size").distinct().select(word, "rest", "own_size", F.explode(sizes).alias("size"))
    still_possible = F.least(F.size("rest"), F.size("known"))
    return wanted.join(known, ["word", "size"]).where(still_possible >= (F.col("own_size") + F.col("size")) * (least / (1 + least)) - ROUNDING)


def most_similar(asked: DataFrame, catalog: DataFrame, least: float = MIN_SIMILARITY) -> DataFrame:
    """For each set of words asked for, the product whose name shares most with it.

    ``asked`` has ``words``; ``catalog`` has ``product_id`` and ``words``. Similarity is the number of
    shared words divided by the number of words in either name. Returns ``words``, ``product_id`` and
    ``similarity``, one row per distinct set of words. Ties go to the smallest product id; sets
    whose best similarity is below ``least`` give no row.
    """
    both = asked.select("words", F.lit(None).cast("bigint").alias("product_id"), F.lit(True).alias("asked")).unionByName(
        catalog.select("words", F.col("product_id").cast("bigint"), F.lit(False).alias("asked"))
    )
    # Equal names meet here, so a name listed many times is looked up once, or not at all.
    names = checkpointed(both.groupBy("words").agg(F.min("product_id").alias("product_id"), F.bool_or("asked").alias("asked")))
    same = names.where("asked and product_id is not null").select("words", "product_id", F.lit(1.0).alias("similarity"))

    entries = checkpointed(_lookup_words(names, least))
    unmatched = entries.where("asked and product_id is null").select("words", "rest", F.col("size").alias("own_size"))
    pairs = _comparisons(unmatched, entries.where("product_id is not null"), least)
    # At any but the rarest shared word this is too low, and the pair's true similarity is found there.
    shared, total = F.size(F.array_intersect("rest", "known")), F.col("own_size") + F.col("size")
    scored = pairs.select("rest", "own_size", "product_id", (shared / (total - shared)).alias("similarity")).where(F.col("similarity") >= least)
    best = scored.groupBy("rest", "own_size").agg(F.max(F.struct("similarity", (-F.col("product_id")).alias("order"))).alias("best"))
    best = unmatched.join(best, ["rest", "own_size"]).groupBy("words").agg(F.max("best").alias("best"))
    return same.unionByName(best.select("words", (-F.col("best.order")).alias("product_id"), "best.similarity"))


def suggest_matches(offers: DataFrame, catalog_product: DataFrame, product_text: DataFrame, language: int = 1, least: float = MIN_SIMILARITY) -> DataFrame:
    """For each offer with a name, the catalog product with the most similar name in the main language."""
    # Needed twice, to ask for matches and to answer each offer: kept, so that the offers are not derived again.
    named = checkpointed(offers.where(F.col("name").isNotNull()).select("file", "line_no", "feed", "key", "name", name_words(F.col("name")).alias("words")))
    texts = product_text.where((F.col("language_id") == language) & (strip_ws(F.col("name")) != ""))
    catalog = texts.join(catalog_product.select("product_id"), "product_id", "left_semi").select("product_id", name_words(F.col("name")).alias("words"))
    found = most_similar(named.select("words"), catalog, least)
    return named.join(found, "words").select("file", "line_no", "feed", "key", "name", "product_id", "similarity")
