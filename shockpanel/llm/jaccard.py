"""Similarity join of documents by the Jaccard index of their shingle sets, exact and without a cap.

1. A pair that is similar enough shares one of the first few shingles of both sets, in any order
   common to all. The order here puts frequent shingles last, by a count table of fixed size.
2. Documents that share such a shingle are compared in tiles of bounded size, cut by set size and
   block. Each set has a bitmap of the parities of its hashes; bits that differ bound the overlap
   from above. The pairs that pass connect documents into clusters.
3. Within each cluster the sorted shingle arrays are intersected, skipping pairs that are already
   connected, so a family of thousands of near copies costs about one comparison a member.

Documents with equal sets are one node of the graph from the start.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shockpanel.llm.components import connected_components, store
from shockpanel.llm.grouping import whole_groups
from shockpanel.llm.lookup import split_by_key
from shockpanel.llm.words import SPACE_SEPARATED, mix, shingles, words

FREQUENCY_BITS = 18
#: Bits of a shingle's hash that documents are brought together by. Equal ones only make two documents candidates.
TOKEN_BITS = 40
#: Documents, and shingles, that one side of a tile holds at most, about.
TILE_DOCS = 2048
TILE_SHINGLES = 1 << 22
#: Within a cluster bitmaps have 8 to 16 slots a shingle, so that few dissimilar pairs need an exact comparison.
FINER_SLOTS = 4


def _sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    for found in words(texts, SPACE_SEPARATED):
        hashes, first = shingles(found, size)
        for i in range(found.texts):
            yield found.row + i, np.unique(hashes[first[i] : first[i + 1]])


def _count_shingles(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << FREQUENCY_BITS, np.int64)
        for batch in batches:
            for found in words(batch.column(0), SPACE_SEPARATED):
                hashes, _ = shingles(found, size)
                counts += np.bincount((hashes >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64), minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])

    return run


def parities(values: np.ndarray, finer: int = 0) -> np.ndarray:
    """Bitmap of which hash slots hold an odd number of the set's values; larger sets get more slots.

    ``finer`` doubles their number so many times, which brings the bound close to the true overlap.
    """
    slots = 1 << (max(8, int(len(values) - 1).bit_length() - 1) + finer)
    odd = np.bincount((values & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


def fold(bits: np.ndarray, length: int) -> np.ndarray:
    """The bitmap of ``length`` 64-bit numbers that the same set has with fewer slots."""
    return np.bitwise_xor.reduce(bits.reshape(-1, length), axis=0)


def _sketches(size: int, percent: int, frequency: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, nodes, bitmaps, rare = [], [], [], []
            for _, values in _sets(batch.column(1), size):
                n = len(values)
                common = frequency[(values >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)]
                first = np.argsort(common, kind="stable")[: n - -(-percent * n // 100) + 1]
                counts.append(n)
                nodes.append(int(mix(np.array([np.bitwise_xor.reduce(mix(values)) + np.uint64(n)] if n else [0], np.uint64)).view(np.int64)[0]))
                bitmaps.append(parities(values).tobytes() if n else b"")
                rare.append((values[first] >> np.uint64(64 - TOKEN_BITS)).view(np.int64))
            lengths = np.cumsum([0, *map(len, rare)]).astype(np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(lengths), pa.array(np.concatenate(rare) if rare else np.zeros(0, np.int64)))
            columns = [batch.column(0), pa.array(counts, pa.int32()), pa.array(nodes, pa.int64()), pa.array(bitmaps, pa.binary()), tokens]
            yield pa.RecordBatch.from_arrays(columns, ["_id", "n_shingles", "_node", "_bits", "_rare"])

    return run


def forest(sizes: np.ndarray, bits: list[np.ndarray], percent: int, similar: Callable[[int, int], bool] | None = None) -> list[tuple[int, int]]:
    """Pairs that connect whatever the similar pairs connect, without those already connected.

    ``similar`` decides on a pair that the bitmaps let through; without it, all of those count.
    """
    length = min(map(len, bits))
    table = np.stack([fold(b, length) for b in bits])
    order = np.argsort(sizes, kind="stable")
    sizes, table = sizes[order].astype(np.int64), table[order]
    component, pairs = np.arange(len(sizes)), []
    for i in range(len(sizes) - 1):
        end = int(np.searchsorted(sizes, sizes[i] * 100 // percent, side="right"))
        others = i + 1 + np.flatnonzero(component[i + 1 : end] != component[i])
        if not len(others):
            continue
        differ = np.bitwise_count(table[others] ^ table[i]).sum(axis=1, dtype=np.int64)
        for j in others[(100 + percent) * differ <= (100 - percent) * (sizes[others] + sizes[i])].tolist():
            if component[j] != component[i] and (similar is None or similar(int(order[i]), int(order[j]))):
                pairs.append((int(order[i]), int(order[j])))
                component[component == component[j]] = component[i]
    return pairs


def _connect_tiles(percent: int):
    """Candidate pairs of each tile: keys token, band and tile; then node, set size, bitmap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for rows, cuts in whole_groups(batches, 3):
            nodes, sizes, bitmaps = rows.column(3).to_numpy(), rows.column(4).to_numpy(), rows.column(5).combine_chunks()
            for start in np.flatnonzero(np.diff(cuts) > 1):
                start, end = cuts[start], cuts[start + 1]
                bits = [np.frombuffer(b.as_buffer(), np.uint64) for b in bitmaps[start:end]]
                found += [(nodes[start + i], nodes[start + j]) for i, j in forest(sizes[start:end], bits, percent)]
        yield _pairs(found)

    return run


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    table = np.array(found, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(table[:, 0]), pa.array(table[:, 1])], ["a", "b"])


def _compare(size: int, percent: int):
    """Similar pairs of each tile of a cluster: keys cluster and tile; then node and text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, cuts in whole_groups(batches, 2):
            found = []
            for start, end in zip(cuts, cuts[1:]):
                nodes = rows.column(2)[start:end].to_numpy()
                sets = [s for _, s in _sets(rows.column(3)[start:end], size)]

                def similar(i: int, j: int) -> bool:
                    few, many = sorted((sets[i], sets[j]), key=len)
                    at = np.minimum(np.searchsorted(many, few), len(many) - 1)
                    shared = int(np.count_nonzero(many[at] == few))
                    return 100 * shared >= percent * (len(few) + len(many) - shared)

                lengths = np.array([len(s) for s in sets])
                found += [(nodes[i], nodes[j]) for i, j in forest(lengths, [parities(s, FINER_SLOTS) for s in sets], percent, similar)]
            yield _pairs(found)

    return run


def _clusters(nodes: DataFrame, percent: int) -> DataFrame:
    """Nodes connected by pairs that share a rare shingle and that their bitmaps let through."""
    # Postings are brought together once, for counting and for the join; both must read the same columns.
    # The token comes last, as its leading zeros then compress together with the head of the next row.
    postings = nodes.select("_node", F.explode("_rare").alias("_token")).repartition("_token")
    repeated = postings.groupBy("_token").agg(F.min("_node").alias("_low"), F.max("_node").alias("_high")).where("_low <> _high").select("_token")
    shared = store(postings.join(repeated, "_token").distinct())
    # Near copies share most of their shingles: of the shingles with the same documents, one is enough.
    alike = shared.groupBy("_token").agg(F.count(F.lit(1)).alias("_docs"), F.sum(F.xxhash64("_node").cast("decimal(38,0)")).alias("_who"))
    groups = alike.groupBy("_docs", "_who").agg(F.min("_token").alias("_token")).select("_token", "_docs")

    band = F.floor(F.log(F.col("n_shingles").cast("double")) / F.log(F.lit(100 / percent)) + 1e-9).cast("long")
    sizes = nodes.groupBy("_node").agg(F.first("n_shingles").alias("n_shingles"), F.first("_bits").alias("_bits"))
    blocks = F.ceil(F.col("_docs") / F.lit(TILE_DOCS))
    members = shared.join(groups, "_token").join(sizes, "_node").withColumns({"_blocks": blocks, "_block": F.pmod("_node", blocks)})
    tiles = members.withColumn("_band", F.explode(F.array(band, band - 1))).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    tile = F.least("_block", "_other") * F.col("_blocks") + F.greatest("_block", "_other")
    keys = ["_token", "_band", "_tile"]
    rows = tiles.select("_token", "_band", tile.alias("_tile"), "_node", "n_shingles", "_bits").repartition(*keys).sortWithinPartitions(*keys)
    return connected_components(rows.mapInArrow(_connect_tiles(percent), "a long, b long")).select(F.col("node").alias("_node"), F.col("component").alias("_cluster"))


def _similar_pairs(docs: DataFrame, tiles: DataFrame, size: int, percent: int) -> DataFrame:
    """Compare the texts of each tile. ``tiles``: cluster, tile, node and the id of its text.

    Most texts resemble no other, so those in no tile stay where they are.
    """
    texts = tiles.join(split_by_key(docs, tiles, "_id")[1], "_id").select("_cluster", "_tile", "_node", "_text")
    rows = texts.repartition("_cluster", "_tile").sortWithinPartitions("_cluster", "_tile")
    return rows.mapInArrow(_compare(size, percent), "a long, b long")


def similar_components(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 4, percent: int = 85) -> DataFrame:
    """One row per document: key, ``n_shingles`` and ``component_id``.

    Words are separated by white space and compared without the case of A-Z. A text of fewer than
    ``size`` words has one shingle, its whole word sequence; a text without words, or null, has none
    and is linked with nothing. Two documents are linked if their shingle sets have a Jaccard index
    of at least ``percent`` / 100. ``component_id`` is the smallest key that links lead to. Rows
    repeated with one key are joined by it; an empty table gives an empty result.
    """
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("_id"), F.col(text).alias("_text"))
    slots = store(texts.select("_text").mapInArrow(_count_shingles(size), "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))).toPandas()
    frequency = np.zeros(1 << FREQUENCY_BITS, np.uint8)
    frequency[slots["slot"].to_numpy(np.int64)] = np.log2(slots["n"].to_numpy(np.float64)).astype(np.uint8)

    schema = f"_id {kind}, n_shingles int, _node long, _bits binary, _rare array<long>"
    sketches = store(texts.mapInArrow(_sketches(size, percent, frequency), schema), "jaccard-sketches")
    nodes = sketches.where("n_shingles > 0")
    clusters = _clusters(nodes, percent)

    # One text for each node; a cluster too large for one task is cut into blocks.
    chosen = nodes.groupBy("_node").agg(F.min("_id").alias("_id"), F.first("n_shingles").alias("_n")).join(clusters, "_node")
    weights = chosen.groupBy("_cluster").agg(F.ceil(F.sum("_n") / F.lit(TILE_SHINGLES)).alias("_blocks"))
    chosen = store(chosen.join(weights, "_cluster").withColumn("_block", F.pmod("_node", F.col("_blocks"))))
    all_blocks = F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)
    first = chosen.withColumn("_tile", F.explode(F.when(F.col("_block") == 0, all_blocks).otherwise(F.array("_block"))))
    linked = connected_components(_similar_pairs(texts, first, size, percent))

    # Blocks were compared with the first block and within themselves; the rest only where it can matter.
    placed = chosen.where("_blocks > 2").join(linked, chosen["_node"] == linked["node"], "left")
    split = placed.groupBy("_cluster").agg(F.countDistinct(F.coalesce("component", "_node")).alias("_parts")).where("_parts > 1").select("_cluster")
    rest = chosen.where("_blocks > 2 AND _block > 0").join(split, "_cluster").withColumn("_other", F.explode(all_blocks)).where("_other > 0 AND _other <> _block")
    if not rest.isEmpty():
        tiled = rest.withColumn("_tile", F.least("_block", "_other") * F.col("_blocks") + F.greatest("_block", "_other"))
        more = _similar_pairs(texts, tiled, size, percent)
        linked = connected_components(more.union(linked.select("node", "component")))

    ids = sketches.select("_id", "n_shingles", "_node")
    roots = ids.where("n_shingles > 0").join(linked, ids["_node"] == linked["node"], "left").select("_id", "n_shingles", F.coalesce("component", "_node").alias("_root"))
    lowest = roots.groupBy("_root").agg(F.min("_id").alias("component_id"))
    found = roots.join(lowest, "_root").select("_id", "n_shingles", "component_id")
    empty = ids.where("n_shingles = 0").select("_id", "n_shingles", F.col("_id").alias("component_id"))
    return found.unionByName(empty).select(F.col("_id").alias(key), F.col("n_shingles").cast("long").alias("n_shingles"), "component_id")
