"""Spelling variants: words of a corpus that are one letter away from a far more frequent word.

Two words with one edit between them keep the first or the last half of their letters. Words are
grouped by these halves, and each group is searched with a bit-sliced index: for every letter at
every position, a bitset says which words of the group have it there. One pass over the letters of
all words at a time updates the set of words that agree so far, and the sets that agree but for one
letter replaced, added or left out, where the index is read one position ahead or behind.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shockpanel.llm.components import store
from shockpanel.llm.grouping import whole_groups

LETTERS = "A-Za-zÀ-ÿ"
#: Words that one side of a comparison holds at most, about; larger groups are compared in blocks.
BLOCK_WORDS = 4096


def word_counts(docs: DataFrame, text: str = "text", letters: str = LETTERS, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """``word`` and ``n`` for every run of letters that is long and frequent enough, A-Z in lower case."""
    folded = F.translate(F.col(text), string.ascii_uppercase, string.ascii_lowercase)
    runs = docs.select(F.explode(F.regexp_extract_all(folded, F.lit(f"[{letters}]{{{least_letters},}}"), F.lit(0))).alias("word"))
    return runs.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def bitsets(flags: np.ndarray) -> np.ndarray:
    """Rows of flags as rows of 64-bit numbers, the first flag in the lowest bit."""
    padded = np.zeros((len(flags), -(-flags.shape[1] // 64) * 64), np.uint8)
    padded[:, : flags.shape[1]] = flags
    return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)


class PositionIndex:
    """For every letter at every position, the bitset of the words that have it there."""

    def __init__(self, letters: np.ndarray):
        places = (np.arange(letters.shape[1], dtype=np.uint64) << np.uint64(32)) | letters
        self.slots, slot = np.unique(places, return_inverse=True)
        rows = np.broadcast_to(np.arange(len(letters))[:, None], letters.shape).ravel()
        self.bits = np.zeros((len(self.slots) + 1, -(-len(letters) // 64)), np.uint64)  # the last row is empty
        np.bitwise_or.at(self.bits, (slot.ravel(), rows // 64), np.uint64(1) << (rows % 64).astype(np.uint64))

    def having(self, position: int, letters: np.ndarray) -> np.ndarray:
        """One bitset for each of ``letters``: the words that have it at ``position``."""
        if position < 0:
            return np.zeros((len(letters), self.bits.shape[1]), np.uint64)
        wanted = np.uint64(position << 32) | letters
        at = np.minimum(np.searchsorted(self.slots, wanted), len(self.slots) - 1)
        return self.bits[np.where(self.slots[at] == wanted, at, len(self.slots))]


def near_words(words: list[str], length: int, half: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of some words, and for each the bitset of all words one edit away from it.

    ``words`` are distinct and have ``length`` letters or one more; two of the longer ones are not
    compared. With ``half``, pairs that agree in so many first letters are left out.
    """
    letters = np.array(words, dtype=np.str_)
    letters = letters.view(np.uint32).reshape(len(words), -1).astype(np.uint64)
    sizes = np.array([len(w) for w in words])
    index = PositionIndex(letters)
    short, long = bitsets((sizes == length)[None]), bitsets((sizes > length)[None])
    for own in (length, length + 1):
        of_length = np.flatnonzero(sizes == own)
        for start in range(0, len(of_length), BLOCK_WORDS):
            rows = of_length[start : start + BLOCK_WORDS]
            exact = np.full((len(rows), index.bits.shape[1]), ~np.uint64(0))
            replaced, added, left_out = np.zeros_like(exact), np.zeros_like(exact), np.zeros_like(exact)
            halves = exact if half == 0 else None
            for i in range(own):
                letter = letters[rows, i]
                here = index.having(i, letter)
                if own == length:
                    replaced = (replaced & here) | (exact & ~here)
                    added = (added | exact) & (index.having(i + 1, letter) if i + 1 < letters.shape[1] else np.uint64(0))
                else:
                    left_out = (left_out & index.having(i - 1, letter)) | exact
                exact = exact & here
                if i + 1 == half:
                    halves = exact
            near = (replaced & short) | ((added | exact) & long) if own == length else left_out & short
            yield rows, near & ~halves if half else near


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of each tile: keys length, side, half and tile; then block, n and word, most frequent first."""
    for table, cuts in whole_groups(batches, 4):
        lengths, from_end = table.column(0).to_numpy(), table.column(1).to_pylist()
        blocks, counts, words = table.column(4).to_numpy(), table.column(5).to_numpy(), table.column(6).to_pylist()
        near_counts, best = np.zeros(len(words), np.int64), np.full(len(words), -1)
        for start, end in zip(cuts, cuts[1:]):
            if end - start < 2:
                continue
            length, own = int(lengths[start]), blocks[start:end]
            others = {b: bitsets((own != b)[None]) for b in np.unique(own) if b >= 0}
            for rows, near in near_words(words[start:end], length, half_of(length) if from_end[start] else 0):
                for b, mask in others.items():
                    near[own[rows] == b] &= mask
                near_counts[start + rows] = np.bitwise_count(near).sum(axis=1)
                found = np.flatnonzero(near.any(axis=1))
                first = (near[found] != 0).argmax(axis=1)
                bits = near[found, first]
                lowest = np.bitwise_count((bits & (~bits + np.uint64(1))) - np.uint64(1))
                best[start + rows[found]] = start + first * 64 + lowest
        nearest = pa.array([words[b] if b >= 0 else None for b in best.tolist()], pa.string())
        nearest_n = pa.array(np.where(best >= 0, counts[best], 0), pa.int64(), mask=best < 0)
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts), pa.array(near_counts), nearest, nearest_n], ["word", "n", "near", "nearest", "nearest_n"])


def half_of(length: int) -> int:
    """How many first or last letters a word of so many letters keeps, at least, when one letter changes."""
    return length // 2


def nearest_words(vocabulary: DataFrame) -> DataFrame:
    """Each word of ``vocabulary`` (``word``, ``n``) with ``n_near``, the number of words one edit away.

    ``nearest`` is the most frequent of those, the first in code-point order among equals, and
    ``nearest_n`` its count.
    """
    size = F.length("word")
    # A pair is compared under the length of its shorter word, so each word also stands under one letter less.
    placed = vocabulary.withColumn("length", F.explode(F.array(size, size - 1))).where("length > 0")
    placed = placed.withColumn("from_end", F.explode(F.array(F.lit(False), F.lit(True)))).where("length > 1 OR NOT from_end")
    half = F.expr("length div 2").cast("int")
    placed = placed.withColumn("half", F.when(F.col("from_end"), F.right("word", half)).otherwise(F.left("word", half)))
    keys = ["length", "from_end", "half"]
    large = placed.groupBy(*keys).count().where(F.col("count") > BLOCK_WORDS).select(*keys, F.ceil(F.col("count") / BLOCK_WORDS).alias("blocks"))
    blocked = placed.join(large, keys, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
    blocked = blocked.withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")))
    tiled = blocked.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    tiled = tiled.withColumn("tile", F.least("block", "other") * F.col("blocks") + F.greatest("block", "other"))
    # A tile of two blocks leaves out the pairs within a block, which has a tile of its own.
    tiled = tiled.withColumn("block", F.when(F.col("block") == F.col("other"), -1).otherwise(F.col("block")))
    rows = tiled.select(*keys, "tile", "block", "n", "word").repartition(*keys, "tile").sortWithinPartitions(*keys, "tile", F.desc("n"), "word")
    found = rows.mapInArrow(_search, "word string, n long, near long, nearest string, nearest_n long")
    best = F.min(F.when(F.col("nearest").isNotNull(), F.struct((-F.col("nearest_n")).alias("rank"), F.col("nearest").alias("word"))))
    merged = found.groupBy("word", "n").agg(F.sum("near").alias("n_near"), best.alias("best"))
    return merged.select("word", "n", "n_near", F.col("best.word").alias("nearest"), (-F.col("best.rank")).alias("nearest_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms that begins with the word.

    Counts grow along a chain, so it has an end; every pass doubles the steps taken.
    """
    ends = store(forms.select("word", F.col("form").alias("root")))
    while True:
        further = ends.select(F.col("word").alias("_from"), F.col("root").alias("_to"))
        if ends.join(further, F.col("root") == F.col("_from"), "left_semi").isEmpty():
            return ends
        ends = store(ends.join(further, F.col("root") == F.col("_from"), "left").select("word", F.coalesce("_to", "root").alias("root")))


def spelling_variants(docs: DataFrame, text: str = "text", letters: str = LETTERS, least_letters: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """Every word with the word that it is a variant of.

    Words are the runs of ``letters`` in the texts, A-Z in lower case, with at least ``least_letters``
    letters and ``least_count`` occurrences ``n``. ``form`` is the most frequent word that one replaced,
    added or missing letter leads to (the first in code-point order among equals) if it occurs at least
    ``times`` (2 or more) as often, else null. ``root`` is where following the forms ends, the word
    itself if it has none. ``n_near`` counts the words one edit away, and ``form_n`` is the count of the form.

    Null and empty texts hold no words; repeated rows count as often as they occur; other columns are
    ignored; a table without words gives an empty result.
    """
    near = nearest_words(store(word_counts(docs, text, letters, least_letters, least_count)))
    is_variant = F.col("nearest_n") >= times * F.col("n")
    words = store(near.select("word", F.when(is_variant, F.col("nearest")).alias("form"), "n", "n_near", F.when(is_variant, F.col("nearest_n")).alias("form_n")))
    found = words.join(_roots(words.where("form IS NOT NULL")), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
