"""Near duplicates by SimHash fingerprints of word runs.

A bit of a text's fingerprint is the majority vote of that bit in the hashes of its word runs, so
texts with few differences have fingerprints with few differing bits. Fingerprints are cut into
blocks of bits. If two of them differ in at most ``d`` bits, at least ``blocks - d`` blocks are equal,
so it is enough to join on every choice of so many blocks and to compare what meets there. With more
fingerprints there are more blocks, which keeps the groups that meet small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shockpanel.llm.components import connected_components, store
from shockpanel.llm.frequent_keys import join_facts
from shockpanel.llm.grouping import whole_groups

BITS = 64
#: Fingerprints that meet by chance in a group, at most, on average.
MEETING = 64
#: Fingerprints that one side of a comparison holds at most, about; larger groups are compared in tiles.
TILE = 2048
#: Hashes whose bits are counted at once.
VOTES = 1 << 16


def fingerprint(text: str | None, size: int, seed: int = 42) -> int:
    """The majority of each bit in the hashes of all runs of ``size`` words, as a signed number.

    A text with fewer words has one run; without words the fingerprint is zero.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined, digest = b" ".join(found), xxhash.xxh64_digest
    ends = np.cumsum([len(w) + 1 for w in found])
    starts = np.concatenate([[0], ends[:-1]])
    runs = max(len(found) - size + 1, 1)
    ends = ends[min(size, len(found)) - 1 :] - 1
    votes = np.zeros(BITS, np.int64)
    for first in range(0, runs, VOTES):
        spans = zip(starts[first : min(first + VOTES, runs)].tolist(), ends[first : first + VOTES].tolist())
        hashes = np.frombuffer(b"".join([digest(joined[s:e], seed) for s, e in spans]), np.uint8)
        votes += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > runs).tobytes(), "big", signed=True)


def _fingerprints(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(text.as_py(), size) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], ["_id", "_bits"])

    return run


def masks_for(count: int, distance: int) -> list[int]:
    """The bits of every choice of blocks that must be equal, as signed numbers."""
    wanted = math.log2(max(count, 1) / MEETING) if count > MEETING else 0
    blocks = next((b for b in range(distance + 1, BITS) if BITS * (b - distance) // b >= wanted), BITS)
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << end) - (1 << start) for start, end in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - distance)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def spanning_links(bits: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Index pairs of close fingerprints that connect whatever all close pairs connect."""
    bits = bits.view(np.uint64)  # of a signed number, the bits of its absolute value would be counted
    component, links = np.arange(len(bits)), []
    for i in range(len(bits) - 1):
        close = i + 1 + np.flatnonzero(np.bitwise_count(bits[i + 1 :] ^ bits[i]) <= distance)
        for j in close[component[close] != component[i]].tolist():
            if component[j] != component[i]:
                links.append((i, j))
                component[component == component[j]] = component[i]
    return links


def _close_pairs(distance: int):
    """Links within each tile: keys mask, equal bits and tile; then the fingerprint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, cuts in whole_groups(batches, 3):
            bits, found = rows.column(3).to_numpy(), []
            for start in np.flatnonzero(np.diff(cuts) > 1):
                own = np.unique(bits[cuts[start] : cuts[start + 1]])
                found += [(own[i], own[j]) for i, j in spanning_links(own, distance)]
            table = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(table[:, 0]), pa.array(table[:, 1])], ["a", "b"])

    return run


def _compared(tiles: DataFrame, distance: int) -> DataFrame:
    keys = ["_mask", "_equal", "_tile"]
    rows = tiles.select(*keys, "_bits").repartition(*keys).sortWithinPartitions(*keys)
    return rows.mapInArrow(_close_pairs(distance), "a long, b long")


def close_fingerprints(nodes: DataFrame, distance: int) -> DataFrame:
    """``node`` and ``component`` for every fingerprint (``_bits``, distinct) that has a close one."""
    masks = masks_for(nodes.count(), distance)
    met = nodes.withColumn("_mask", F.explode(F.array(*map(F.lit, masks)))).withColumn("_equal", F.col("_bits").bitwiseAND(F.col("_mask")))
    keys = ["_mask", "_equal"]
    large = store(met.groupBy(*keys).count().where(F.col("count") > TILE).select(*keys, F.ceil(F.col("count") / TILE).alias("_blocks")))
    block = F.pmod(F.xxhash64("_bits"), F.col("_blocks"))
    placed = met.join(large, keys, "left").withColumn("_block", F.coalesce(block, F.lit(0).cast("long")))
    # In a large group, every block is compared with itself and the first block. That connects a family of copies.
    blocks = F.sequence(F.lit(0).cast("long"), F.coalesce("_blocks", F.lit(1).cast("long")) - 1)
    linked = connected_components(_compared(placed.withColumn("_tile", F.explode(F.when(F.col("_block") == 0, blocks).otherwise(F.array("_block")))), distance))
    if large.isEmpty():
        return linked

    # What is not connected with most of its group is compared with all of it.
    groups = store(met.join(large.drop("_blocks"), keys).join(linked, F.col("_bits") == F.col("node"), "left").select(*keys, "_bits", F.coalesce("component", "_bits").alias("_part")))
    parts = groups.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_n"))
    main = parts.groupBy(*keys).agg(F.max_by("_part", "_n").alias("_main"), F.sum("_n").alias("_all"), F.max("_n").alias("_most")).where("_all > _most")
    sides = main.select(*keys, "_main", F.ceil((F.col("_all") - F.col("_most")) / TILE).alias("_few"), F.ceil(F.col("_all") / TILE).alias("_many"))
    split = groups.join(sides, keys)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    apart = split.where("_part <> _main").withColumn("_row", F.pmod(F.xxhash64("_bits"), F.col("_few"))).withColumn("_column", every("_many"))
    whole = split.withColumn("_column", F.pmod(F.xxhash64("_bits"), F.col("_many"))).withColumn("_row", every("_few"))
    tiles = apart.unionByName(whole).withColumn("_tile", F.col("_row") * F.col("_many") + F.col("_column"))
    return connected_components(_compared(tiles, distance).union(linked.select("node", "component")))


def close_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 4, distance: int = 4) -> DataFrame:
    """One row per document: key, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    Words are separated by white space and compared without the case of A-Z; runs of ``size`` words are
    hashed, repeated ones as often as they occur. Documents whose fingerprints differ in at most
    ``distance`` bits are linked, and ``component_id`` is the smallest key that links lead to.

    Null and empty texts have the fingerprint zero and are linked like any other. Rows repeated with one
    key are rows of their own; the keys of a component may all be null, and then so is its id. Other
    columns are ignored, and an empty table gives an empty result.
    """
    kind = docs.schema[key].dataType.simpleString()
    sketches = store(docs.select(F.col(key).alias("_id"), F.col(text).alias("_text")).mapInArrow(_fingerprints(size), f"_id {kind}, _bits long"))
    nodes = store(sketches.groupBy("_bits").agg(F.min("_id").alias("_low"), F.count(F.lit(1)).alias("_docs")))
    parts = close_fingerprints(nodes.select("_bits"), distance)
    rooted = store(nodes.join(parts, F.col("_bits") == F.col("node"), "left").select("_bits", "_low", "_docs", F.coalesce("component", "_bits").alias("_root")))
    roots = store(rooted.groupBy("_root").agg(F.min("_low").alias("component_id"), F.count(F.lit(1)).alias("_nodes")))
    named = store(join_facts(rooted.select("_bits", "_docs", "_root"), roots, "_root", "_nodes").drop("_root"))
    found = join_facts(sketches, named, "_bits", "_docs")
    return found.select(F.col("_id").alias(key), F.lower(F.lpad(F.hex("_bits"), 16, "0")).alias("fingerprint"), "component_id")
