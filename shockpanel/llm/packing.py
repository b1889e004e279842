"""Packing of tokenised documents into sequences of a fixed length with little padding.

Documents are cut into full sequences and a rest. The rests are packed by their length histogram,
which has one entry per length however many documents there are: lengths are placed from the
longest to the shortest, each into the shortest packs so far, and a pack is a pattern of lengths
with a count. The documents then take the places of the patterns by their rank within a length.
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shockpanel.llm.positions import buckets_for, unit_hash, with_positions
from shockpanel.session import new_run_dir

END_OF_DOCUMENT = 0
#: How byte-level BPE files cut a text before merging.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class ByteTokenizer:
    """Token ids of a byte-level BPE file of the ``tokenizers`` library, without special tokens added.

    Texts are encoded with ``tiktoken``, several times as fast, after a check that the file's ids
    rank its merges. Texts that hold one of the file's special tokens go through ``tokenizers``, which
    is only loaded for them: every Python worker has a tokenizer of its own.
    """

    def __init__(self, path: str):
        import tiktoken

        self._path = path
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        vocabulary = stored["model"]["vocab"]
        self.special = [token["content"] for token in stored.get("added_tokens", [])]
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in the file
        others = [b for b in range(256) if b not in set(printable)]
        letters = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(letters[c] for c in word): i for word, i in vocabulary.items() if word not in self.special}
        merged = [(m if isinstance(m, str) else " ".join(m)).replace(" ", "") for m in stored["model"]["merges"]]
        if [vocabulary[m] for m in merged] != list(range(256, 256 + len(merged))):
            raise ValueError(f"{path}: token ids do not follow the order of the merges")
        self._fast = tiktoken.Encoding("byte-bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def _plain(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self._path)

    def encode(self, text: str) -> list[int]:
        if any(token in text for token in self.special):
            return self._plain.encode(text, add_special_tokens=False).ids
        return self._fast.encode_ordinary(text)


def _cut(path: str, room: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(path)
        for batch in batches:
            row, starts, lengths, sums, totals = [], [], [], [], []
            for i, text in enumerate(batch.column(1)):
                ids = np.array([*tokenizer.encode(text.as_py() or ""), END_OF_DOCUMENT], "<u4")
                for start in range(0, len(ids), room):
                    piece = ids[start : start + room]
                    row.append(i), starts.append(start), lengths.append(len(piece)), totals.append(len(ids))
                    sums.append(zlib.crc32(piece))
            columns = [batch.column(0).take(pa.array(row, pa.int64())), *(pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals))]
            yield pa.RecordBatch.from_arrays(columns, ["_id", "start", "length", "ids_crc32", "doc_tokens"])

    return run


def pack_lengths(histogram: dict[int, int], room: int) -> list[tuple[int, tuple[int, ...]]]:
    """Patterns of lengths that fill packs of ``room``, with the number of packs of each pattern."""
    by_fill: dict[int, dict[tuple[int, ...], int]] = defaultdict(lambda: defaultdict(int))
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            fill = min(by_fill, default=room)
            if fill + length > room:
                by_fill[length][(length,)] += left
                break
            pattern, packs = by_fill[fill].popitem()
            used = min(packs, left)
            by_fill[fill + length][(*pattern, length)] += used
            if packs > used:
                by_fill[fill][pattern] = packs - used
            elif not by_fill[fill]:
                del by_fill[fill]
            left -= used
    return [(packs, pattern) for fill in sorted(by_fill) for pattern, packs in by_fill[fill].items()]


def _places(patterns: list[tuple[int, tuple[int, ...]]]) -> list[tuple[int, int, int, int, int]]:
    """For each length: ranks from, ranks to, first sequence, offset in the sequence."""
    places, taken, sequence = [], defaultdict(int), 0
    for packs, pattern in patterns:
        offset = 0
        for length in pattern:
            places.append((length, taken[length], taken[length] + packs, sequence, offset))
            taken[length] += packs
            offset += length
        sequence += packs
    return places


def packed_sequences(spark: SparkSession, docs: DataFrame, tokenizer_path: str, room: int = 1024, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document with its place: ``sequence_id`` and ``offset`` in it.

    Every document ends with token 0; a null or empty text is that token alone. ``start`` counts the
    document's tokens before the piece, ``ids_crc32`` is the checksum of its ids as little-endian
    32-bit numbers, ``doc_tokens`` the document's length. ``tokenizer_path`` must be readable on
    every executor. The pieces are written once to the shared work folder, so texts are tokenised
    a single time. An empty table gives an empty result.
    """
    kind = docs.schema[key].dataType.simpleString()
    schema = f"_id {kind}, start long, length long, ids_crc32 long, doc_tokens long"
    stored = new_run_dir(spark, "packing")
    docs.select(F.col(key).alias("_id"), text).mapInArrow(_cut(tokenizer_path, room), schema).write.parquet(stored)
    pieces = spark.read.parquet(stored)
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # one row per length up to room
    places = _places(pack_lengths(histogram, room))
    table = spark.createDataFrame(places, "length long, _from long, _to long, _first long, offset long")
    buckets = buckets_for(max(histogram.values(), default=0))
    draw = pieces.withColumn("_draw", unit_hash("_id", "start"))
    ranked = with_positions(draw, F.floor(F.col("_draw") * buckets), ["_draw", "_id", "start", "ids_crc32"], ["length"], "_rank")
    placed = ranked.join(F.broadcast(table), (ranked["length"] == table["length"]) & F.col("_rank").between(F.col("_from"), F.col("_to") - 1))
    sequence = F.col("_first") + F.col("_rank") - F.col("_from")
    return placed.select(F.col("_id").alias(key), "start", ranked["length"], "ids_crc32", "doc_tokens", sequence.alias("sequence_id"), "offset")
