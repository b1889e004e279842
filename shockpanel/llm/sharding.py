"""Shards that all hold the same mixture of sources.

Rows are put in a seeded random order within each source and get the fraction of the source that
lies before them, moved on by a random part of one row, so that small sources spread over all
shards instead of meeting in the middle. In the order of these fractions every stretch of rows holds each source in
proportion, so cutting that order into equal parts gives shards with the mixture of the whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shockpanel.llm.positions import buckets_for, unit_hash, with_positions


def interleaved_shards(docs: DataFrame, shards: int, source: str = "source", key: str = "doc_id", seed: int = 17) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard) to every row.

    Row counts of shards differ by one at most. Rows without a source form a source of their own.
    Rows that are equal in key, and rows without a key, are told apart by their other columns;
    fully equal rows are interchangeable. An empty table gives an empty result.
    """
    others = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns])
    rows = docs.withColumns({"_source": F.xxhash64(F.col(source), F.col(source).isNull()), "_draw": unit_hash(F.col(key), seed=seed), "_row": others})
    total = docs.count()
    buckets = buckets_for(total)
    ranked = with_positions(rows, F.floor(F.col("_draw") * buckets), ["_draw", key, "_row"], ["_source"], "_rank", "_of")
    fraction = (F.col("_rank") + unit_hash("_source", seed=seed)) / F.col("_of")
    ordered = with_positions(ranked.withColumn("_fraction", fraction), F.floor(F.col("_fraction") * buckets), ["_fraction", "_source", key, "_row"], [], "_position")
    shard = F.floor(F.col("_position") * shards / F.lit(max(total, 1)))
    first = F.ceil(F.col("shard") * F.lit(total) / F.lit(shards))
    placed = ordered.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("_position") - first)
    return placed.drop("_source", "_draw", "_row", "_rank", "_of", "_fraction", "_position")
