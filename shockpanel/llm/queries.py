"""The corpus jobs: each applies one operator to its whole table and returns the full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shockpanel.llm.centroids import cluster_vectors
from shockpanel.llm.decontamination import contained_items
from shockpanel.llm.exact import exact_duplicates
from shockpanel.llm.jaccard import similar_components
from shockpanel.llm.language import learn_languages, with_language
from shockpanel.llm.packing import packed_sequences
from shockpanel.llm.quality import learn_evidence, quality_posteriors
from shockpanel.llm.sharding import interleaved_shards
from shockpanel.llm.simhash import close_documents
from shockpanel.llm.substring import repeated_passages
from shockpanel.llm.urls import url_verdicts

SHARDS = 16


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents in 16 shards of equal row counts that all hold the same mixture of sources."""
    content = F.coalesce(F.col("text"), F.lit(""))
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", (F.octet_length(content).cast("long") + 1).alias("size"), F.crc32(content.cast("binary")).alias("text_crc32"))
    placed = interleaved_shards(docs, SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_duplicates(_table(spark, tables_dir, "documents"), all_digests=True)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return packed_sequences(spark, _table(spark, tables_dir, "documents"), tokenizer_file())


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the share of it that they hold."""
    return contained_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with the smallest id of those that chains of 85 % similar texts connect them with."""
    return similar_components(_table(spark, tables_dir, "documents"))


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share with an earlier one, small changes allowed."""
    return repeated_passages(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; the rest measure accuracy."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = _table(spark, tables_dir, "documents")
    model = learn_languages(docs.where(~held_out))
    found = with_language(docs, model, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_spans")


#: Sites to block or allow by host and beginning of the path; the longest that fits decides.
SITE_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL judged by the site rules, and by URL patterns where none of them fits."""
    return url_verdicts(_table(spark, tables_dir, "pages").select("page_id", "url"), SITE_RULES).drop("url")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that a document is of good quality and that it is toxic, and whether to keep it.

    The tables name a source for each document but no URL, so the source stands for the host and
    its languages for the paths.
    """
    docs = _table(spark, tables_dir, "documents").withColumns({"host": F.col("source"), "path": F.concat_ws("/", "source", "lang")})
    model = learn_evidence(docs, _table(spark, tables_dir, "labels"), ["quality", "toxic"])
    found = quality_posteriors(docs, model)
    return found.withColumn("kept", (F.col("quality") >= 0.5) & (F.col("toxic") < 0.5))


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its cluster of 16, its squared distance, and what identifies the clustering."""
    found, clusters = cluster_vectors(_table(spark, tables_dir, "embeddings"))
    digest = F.sha2(F.array_join("centroid", ","), 256)
    whole = clusters.agg(F.sum("inertia").alias("inertia"))
    named = clusters.select("cluster", F.col("inertia").alias("cluster_inertia"), digest.alias("centroid_sha256")).join(F.broadcast(whole))
    return found.join(F.broadcast(named), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def close_fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint, with the smallest id that chains of close fingerprints lead to."""
    return close_documents(_table(spark, tables_dir, "documents"))
