"""Benchmark items found inside long documents by an exact prefix filter.

An item is the set of its five-word shingles. A document that contains at least the share ``t`` of
``n`` shingles misses at most ``(1 - t) * n`` of them, so one more than that many shingles of the
item always meet it. These form the item's sketch: the shingles that the fewest items share, and of
those the smallest hashes. Its length depends on the item's size, whatever the document's length,
so short items are found in long documents. The shared shingles of the pairs found are then counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shockpanel.llm.words import LETTER_WORDS, shingles, words
from shockpanel.session import new_run_dir

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Bits of the table that documents are sifted with before the exact join; its size is fixed.
TABLE_BITS = 22


def _item_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row, width, hashes = [], [], []
        for found in words(pc.utf8_lower(batch.column(1)), LETTER_WORDS, characters=True):
            counts = np.diff(found.first)
            for size in np.unique(np.minimum(counts[counts > 0], SHINGLE_WORDS)):
                values, first = shingles(found, int(size), short=False)
                for i in np.flatnonzero(np.minimum(counts, SHINGLE_WORDS) == size):
                    own = np.unique(values[first[i] : first[i + 1]])
                    row.append(np.full(len(own), found.row + i)), width.append(np.full(len(own), size)), hashes.append(own)
        if row:
            columns = [batch.column(0).take(pa.array(np.concatenate(row))), pa.array(np.concatenate(width), pa.int32()), pa.array(np.concatenate(hashes).view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["_item", "_width", "_shingle"])


def _sift(table: np.ndarray, sketches: np.ndarray, widths: list[int]):
    """Documents' shingles that may belong to an item, of documents that may hold one of a sketch."""
    mask = np.uint64((1 << TABLE_BITS) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, hashes = [], []
            for found in words(pc.utf8_lower(batch.column(1)), LETTER_WORDS, characters=True):
                for size in widths:
                    values, first = shingles(found, size, short=False)
                    bits = (values & mask).astype(np.int64)
                    at = np.flatnonzero(table[bits])
                    owner = np.searchsorted(first, at, side="right") - 1
                    meets = np.zeros(found.texts, dtype=bool)
                    meets[owner[sketches[bits[at]]]] = True
                    at, owner = at[meets[owner]], owner[meets[owner]]
                    row.append(found.row + owner), hashes.append(values[at])
            if row:
                pairs = np.unique(np.stack([np.concatenate(row).astype(np.uint64), np.concatenate(hashes)]), axis=1)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(pairs[0].astype(np.int64))), pa.array(pairs[1].view(np.int64))], ["_doc", "_shingle"])

    return run


def _bit_table(hashes: DataFrame) -> np.ndarray:
    bits = hashes.select(F.col("_shingle").bitwiseAND((1 << TABLE_BITS) - 1).alias("bit")).distinct().toPandas()["bit"]
    table = np.zeros(1 << TABLE_BITS, dtype=bool)
    table[bits.to_numpy(np.int64)] = True
    return table


def contained_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item of whose shingles it holds at least 80 %.

    Returns the keys, ``shared_shingles``, ``item_shingles`` and ``containment``. Words are runs of
    letters and digits in lower case. An item of fewer than five words is found by its whole word
    sequence; null texts and texts without a word are never part of a pair. Rows repeated with the
    same key count as one. Without items or documents the result is empty.
    """
    kinds = [f"{name} {df.schema[column].dataType.simpleString()}" for name, df, column in (("_doc", docs, key), ("_item", items, item_key))]
    parts = items.select(F.col(item_key).alias("_item"), F.col(item_text).alias("_text")).where("_item IS NOT NULL")
    parts = parts.mapInArrow(_item_shingles, f"{kinds[1]}, _width int, _shingle long").distinct()
    common = parts.groupBy("_shingle").agg(F.count(F.lit(1)).alias("_items"))
    rank = F.row_number().over(Window.partitionBy("_item").orderBy("_items", "_shingle"))
    size = F.count(F.lit(1)).over(Window.partitionBy("_item"))
    parts = parts.join(common, "_shingle").withColumns({"_rank": rank, "_size": size})
    parts = parts.withColumn("_sketch", F.col("_rank") <= F.floor((1 - CONTAINMENT) * F.col("_size") + 1e-9) + 1)

    widths = sorted(r[0] for r in parts.select("_width").distinct().collect())  # five numbers at most
    sift = _sift(_bit_table(parts), _bit_table(parts.where("_sketch")), widths)
    stored = new_run_dir(docs.sparkSession, "decontamination")  # used twice below; texts are read once
    sifted = docs.select(F.col(key).alias("_doc"), text).where("_doc IS NOT NULL").mapInArrow(sift, f"{kinds[0]}, _shingle long")
    sifted.write.parquet(stored)
    met = docs.sparkSession.read.parquet(stored)
    pairs = met.join(parts.where("_sketch").select("_shingle", "_item", "_size"), "_shingle").select("_doc", "_item", "_size").distinct()
    wanted = pairs.join(parts.select("_item", "_shingle"), "_item")
    shared = wanted.join(met.distinct(), ["_doc", "_shingle"]).groupBy("_doc", "_item", "_size").agg(F.count(F.lit(1)).alias("shared_shingles"))
    containment = F.col("shared_shingles") / F.col("_size")
    found = shared.where(F.col("shared_shingles") >= CONTAINMENT * F.col("_size") - 1e-9)
    return found.select(F.col("_doc").alias(key), F.col("_item").alias(item_key), "shared_shingles", F.col("_size").alias("item_shingles"), containment.alias("containment"))
