"""Corpus jobs over a folder of tables; each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcraft.llm.centroids import cluster_vectors
from feedcraft.llm.fill_middle import fill_in_middle, original_text
from feedcraft.llm.labelled import held_out
from feedcraft.llm.mixing import mix_sources
from feedcraft.llm.near_duplicates import near_duplicates
from feedcraft.llm.packing import pack_documents
from feedcraft.llm.quality_model import KEEP_SCORE, score_quality
from feedcraft.llm.repeated_spans import remove_repeated_spans
from feedcraft.llm.rule_anomalies import apply_quality_rules
from feedcraft.llm.sharding import shard_documents
from feedcraft.llm.shingle_links import link_similar
from feedcraft.llm.texts import scratch_path
from feedcraft.llm.token_files import read_tokens, write_token_files
from feedcraft.llm.toxicity import TOXIC_SCORE, score_toxicity
from feedcraft.llm.vector_search import top_matches

QUERY_SHARE = 100


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    mixed = mix_sources(_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "rate", "copies")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's class of near-duplicates and its number of links."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rules' counts for each document, and whether it stays."""
    return apply_quality_rules(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard and slot, with shards of nearly equal bytes."""
    placed = shard_documents(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    crc = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    return placed.select("doc_id", "size", crc.alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and give each document's place and checksum."""
    path = scratch_path(spark, "tokens")
    write_token_files(_table(spark, tables_dir, "documents"), path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4,096 tokens."""
    packed = pack_documents(_table(spark, tables_dir, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability of being toxic."""
    scored = score_toxicity(_table(spark, tables_dir, "documents").select("doc_id", "text"), _table(spark, tables_dir, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC_SCORE).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the passages that occur elsewhere too."""
    cut = remove_repeated_spans(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return cut.select(
        "doc_id", (F.octet_length("kept") + removed).cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = _table(spark, tables_dir, "embeddings")
    return top_matches(vectors, vectors.where(F.col("vec_id") % QUERY_SHARE == 0))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability of being of good quality."""
    scored = score_quality(_table(spark, tables_dir, "documents").select("doc_id", "text"), _table(spark, tables_dir, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= KEEP_SCORE).cast("int").alias("predicted"))


def fill_in_middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document is cut and put together for fill-in-the-middle training, with checksums of both texts."""
    made = fill_in_middle(_table(spark, tables_dir, "documents"))
    rebuilt = original_text(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(rebuilt, 256).alias("restored_sha256"),
    )


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's cluster and its distance from the cluster's centre."""
    return cluster_vectors(_table(spark, tables_dir, "embeddings"))


def similar_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's component of texts with nearly the same four-word shingles, and whether it stays."""
    return link_similar(_table(spark, tables_dir, "documents"))
