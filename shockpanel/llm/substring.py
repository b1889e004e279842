"""Passages that documents share, exactly or with small changes, by chaining common seeds.

1. Half of all word k-mers are seeds, picked by their own hash, so that a changed word spoils only
   the seeds that hold it. Of 50 words with 10 changed, four in a row are always unchanged.
2. Seeds found in several documents are joined: rare ones with each other, and each occurrence of a
   frequent one with the first and the last document that hold it. Where these documents change
   within 50 words of frequent seeds, the 50 words as a whole are joined in the same way, as a
   passage may be made of sentences that also stand singly elsewhere. Frequent seeds are joined pair
   by pair afterwards, except between places that the passages found by then already link.
3. The matches of two documents are chained in order of both texts. A Fenwick tree over the second
   text's positions holds the best chain so far, gaps counted against it.
4. Chains long enough are aligned word by word on the texts, and stretched as far as these agree.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shockpanel.llm.components import store
from shockpanel.llm.grouping import whole_groups
from shockpanel.llm.words import LETTER_WORDS, mix, powers, shingles, words

SEED_WORDS = 4
#: Equal k-mers at most this many words apart are numbered.
REPEAT_WORDS = 16
#: What a chain loses for each word that lies between two of its seeds, in either text.
GAP_COST = 0.05
PASSAGE_WORDS = 50
SIMILARITY = 0.8
#: Seeds that occur at most so often are joined pair by pair.
RARE = 8
#: Least distance of a chain's first and last seed; the alignment decides on the rest.
LEAST_SPREAD = 8
#: A seed's place holds its position and, in so many bits each, how far the seeds before and after it are.
GAP_BITS = 6
FAR = (1 << GAP_BITS) - 1
#: Words around a chain that are tried for a longer passage.
MARGIN = PASSAGE_WORDS


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for found in words(batch.column(1), LETTER_WORDS, characters=True):
            values, first = shingles(found, SEED_WORDS, short=False)
            owner = np.repeat(np.arange(found.texts), np.diff(first))
            values = _tell_apart(values, owner)
            at = np.flatnonzero(values & np.uint64(1))
            own, pos = owner[at], at - first[owner[at]]
            same = own[1:] == own[:-1]
            before, after = pos + 1, np.diff(first)[own] - pos  # to the ends of the text
            before[1:][same] = after[:-1][same] = np.diff(pos)[same]
            place = pos << 2 * GAP_BITS | np.minimum(before, FAR) << GAP_BITS | np.minimum(after, FAR)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(found.row + own)), pa.array(values[at].view(np.int64)), pa.array(place)], ["doc", "seed", "place"])


def _tell_apart(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Number equal k-mers that follow each other closely, so that runs of one phrase match in order."""
    order = np.argsort(values, kind="stable")
    v, o, a = values[order], owner[order], order
    again = np.zeros(len(v), dtype=bool)
    again[1:] = (v[1:] == v[:-1]) & (o[1:] == o[:-1]) & (a[1:] - a[:-1] <= REPEAT_WORDS)
    place = np.arange(len(v))
    number = place - np.maximum.accumulate(np.where(again, 0, place))
    told = values.copy()
    told[order] = np.where(number > 0, mix(v + number.astype(np.uint64)), v)
    return told


def _mixed_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of all 50-word stretches whose seeds are all frequent, but not all first or last in the same documents.

    Equal stretches have equal seeds at equal distances from their beginning.
    """
    kmers = PASSAGE_WORDS - SEED_WORDS + 1
    for rows, cuts in whole_groups(batches, 1):
        doc, place, seed, low, high = (rows.column(k).to_numpy() for k in range(5))
        pos, before, after = place >> 2 * GAP_BITS, place >> GAP_BITS & FAR, place & FAR
        begins = np.ones(len(doc), dtype=bool)
        begins[1:] = (doc[1:] != doc[:-1]) | (pos[1:] != pos[:-1] + after[:-1])
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(doc))
        first = pos[starts] - before[starts] + 1
        count = np.maximum(pos[ends - 1] + after[ends - 1] - first - kmers + 1, 0)
        run = np.repeat(np.arange(len(starts)), count)
        start = first[run] + np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
        where = (np.cumsum(begins) - 1 << 40) + pos
        i, j = (np.searchsorted(where, (run << 40) + start + more) for more in (0, kmers))
        changes = np.concatenate([[0, 0], np.cumsum((low[1:] != low[:-1]) | (high[1:] != high[:-1]))])
        kept = (j > i) & (changes[j] > changes[np.minimum(i + 1, j)])
        i, j, start, run = i[kept], j[kept], start[kept], run[kept]
        up, down = powers(int(pos.max()) + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(seed.view(np.uint64) * up[pos])])
        hashes = mix((sums[j] - sums[i]) * down[start])
        yield pa.RecordBatch.from_arrays([pa.array(doc[starts[run]]), pa.array(hashes.view(np.int64)), pa.array(start)], ["doc", "seed", "pos"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Frequent seeds that follow each other within 50 words, one row for each such group.

    ``alike`` is equal for groups of the same seeds at the same distances. ``near`` has a bit for each
    seed that can be in one chain with this one and is far enough away for a chain.
    """
    for rows, _ in whole_groups(batches, 1):
        doc, place, seed = (rows.column(k).to_numpy() for k in range(3))
        pos, value = place >> 2 * GAP_BITS, mix(seed.view(np.uint64))
        near, bit = np.zeros(len(doc), np.uint64), np.uint64(1) << (value >> np.uint64(58))
        for step in range(1, min(PASSAGE_WORDS + LEAST_SPREAD + 1, len(doc))):
            apart = np.where(doc[step:] == doc[:-step], pos[step:] - pos[:-step], 0)
            linked = (apart >= LEAST_SPREAD) & (apart <= PASSAGE_WORDS + LEAST_SPREAD)
            near[:-step] |= np.where(linked, bit[step:], np.uint64(0))
            near[step:] |= np.where(linked, bit[:-step], np.uint64(0))
        starts = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (np.diff(pos) > PASSAGE_WORDS)))
        ends = np.append(starts[1:], len(doc))
        up, down = powers(int(pos.max()) + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(value * up[pos])])
        alike = mix((sums[ends] - sums[starts]) * down[pos[starts]])
        wide = pos[ends - 1] - pos[starts] >= LEAST_SPREAD
        kept = np.repeat(wide, ends - starts)
        offsets = pa.array(np.concatenate([[0], np.cumsum((ends - starts)[wide])]), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(c[kept])) for c in (seed, pos, near.view(np.int64))]
        columns = [pa.array(c[wide]) for c in (alike.view(np.int64), doc[starts], pos[starts], pos[ends - 1])]
        yield pa.RecordBatch.from_arrays([*columns, *lists], ["alike", "doc", "start", "end", "seed", "pos", "near"])


def _with_ends(seeds: DataFrame) -> DataFrame:
    """Seeds that several documents hold, with the first and last of these and the number of occurrences.

    The seeds are brought together once, for counting and for the join. That only works if both read the
    same columns, so every column is counted.
    """
    together = seeds.repartition("seed")
    repeated = together.groupBy("seed").agg(F.min("doc").alias("low"), F.max("doc").alias("high"), F.count(seeds.columns[-1]).alias("times"))
    return together.join(repeated.where("low <> high"), "seed")


def _matches_with_ends(shared: DataFrame) -> DataFrame:
    """Each occurrence with the seed's first place in the first and in the last document."""
    together = shared.select("seed", "doc", "pos", "low", "high").repartition("seed")  # for both uses, as above
    first = lambda end: F.min(F.when(F.col("doc") == F.col(end), F.col("pos"))).alias(f"{end}_pos")
    placed = together.join(together.groupBy("seed").agg(first("low"), first("high")), "seed")
    matches = """array(named_struct('a', low, 'b', doc, 'a_pos', low_pos, 'b_pos', pos),
        named_struct('a', if(doc = low, NULL, doc), 'b', high, 'a_pos', pos, 'b_pos', high_pos))"""
    return placed.select(F.inline(F.expr(matches))).where("a < b")


def _matches_between_classes(groups: DataFrame, found: DataFrame) -> DataFrame:
    """Frequent seeds, pair by pair, of all places that passages found so far do not link with one another.

    A place in a passage belongs to the smallest document that has been found to share it, any other to its
    own. Two places that belong to one place there are linked already. Groups with the same seeds at the same
    distances are matched with the first of them, which stands for them with all others.
    """
    first = groups.groupBy("alike").agg(F.min(F.struct("doc", "start", "end", "seed", "pos", "near")).alias("one")).select("alike", "one.*")
    ends = first.select("alike", F.col("doc").alias("a"), F.col("start").alias("a_start"), F.col("end").alias("a_end"))
    alike = groups.select("alike", F.col("doc").alias("b"), "start", "end").join(ends, "alike").where("a < b")
    alike = alike.selectExpr("a", "b", "inline(array(named_struct('a_pos', a_start, 'b_pos', start), named_struct('a_pos', a_end, 'b_pos', end)))")

    places = first.select("doc", F.inline(F.arrays_zip("seed", "pos", "near")))
    spans = found.groupBy(F.col("b").alias("doc"), F.col("b_at").alias("from"), (F.col("b_at") + F.col("words")).alias("to"))
    spans = spans.agg(F.min(F.struct("a", F.expr("a_at - b_at").alias("shift"))).alias("home"))
    within = (places.doc == spans.doc) & (F.col("pos") >= F.col("from")) & (F.col("pos") < F.col("to"))
    places = places.join(spans, within, "left").groupBy("seed", places.doc, "pos", "near").agg(F.min("home").alias("home"))
    places = places.selectExpr("seed", "doc", "pos", "near", "coalesce(home.a, doc) AS home", "pos + coalesce(home.shift, 0) AS home_pos")
    places = places.repartition("seed")
    one, other = (places.toDF("seed", side, *(f"{side}_{c}" for c in places.columns[2:])) for side in "ab")
    apart = f"(a_home <> b_home OR abs(a_home_pos - b_home_pos) > {PASSAGE_WORDS})"
    pairs = one.join(other, "seed").where(f"a < b AND (a_near & b_near) <> 0 AND {apart}")
    return pairs.select("a", "b", "a_pos", "b_pos").union(alike)


def chains(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Best chains of matches (words ``a[i]`` and ``b[i]`` begin a common seed), each match used once.

    Returns the first and last position of each chain in both texts.
    """
    order = np.lexsort((-b, a))  # matches with one position in a can't follow each other
    a, b = a[order], b[order]
    steps = np.diff(a) + np.diff(b)
    if (np.diff(a) > 0).all() and (np.diff(b) > 0).all() and (steps * GAP_COST < SEED_WORDS).all():
        return [(int(a[0]), int(a[-1]), int(b[0]), int(b[-1]))]
    ranks = np.unique(b, return_inverse=True)[1] + 1
    tree = [(-np.inf, -1)] * (int(ranks.max()) + 1)
    score, before = [0.0] * len(a), [-1] * len(a)
    for i, (x, y, rank) in enumerate(zip(a.tolist(), b.tolist(), ranks.tolist())):
        best, k = (-np.inf, -1), rank - 1
        while k > 0:
            best, k = max(best, tree[k]), k & (k - 1)
        gain = best[0] - GAP_COST * (x + y)
        if gain > 0 and max(x - a[best[1]], y - b[best[1]]) > PASSAGE_WORDS:
            gain = 0.0  # the parts are passages of their own
        score[i] = SEED_WORDS + max(gain, 0.0)
        before[i] = best[1] if gain > 0 else -1
        entry, k = (score[i] + GAP_COST * (x + y), i), rank
        while k < len(tree):
            tree[k], k = max(tree[k], entry), k + (k & -k)
    used, found = [False] * len(a), []
    for end in np.argsort(score)[::-1].tolist():
        start, i = end, end
        if used[end]:
            continue
        while i >= 0 and not used[i]:
            used[i], start, i = True, i, before[i]
        found.append((int(a[start]), int(a[end]), int(b[start]), int(b[end])))
    return found


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chains that can belong to a passage of the wanted length. Columns: a, b, both positions in one number."""
    for rows, cuts in whole_groups(batches, 2):
        left, right, places = (rows.column(k).to_numpy() for k in range(3))
        at, to = places >> 32, places & 0xFFFFFFFF
        spread = np.maximum.reduceat(at, cuts[:-1]) - np.minimum.reduceat(at, cuts[:-1])
        found = []
        for k in np.flatnonzero(spread >= LEAST_SPREAD):
            start, end = cuts[k], cuts[k + 1]
            found += [(left[start], right[start], *c) for c in chains(at[start:end], to[start:end]) if min(c[1] - c[0], c[3] - c[2]) >= LEAST_SPREAD]
        columns = list(zip(*found)) or [()] * 6
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b", "a_from", "a_to", "b_from", "b_to"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The part of each text from ``MARGIN`` words before the chain to as many after it."""
    for batch in batches:
        start, end = batch.column(5).to_numpy(), batch.column(6).to_numpy()
        parts, chars, lead = [], [], []
        for found in words(batch.column(7), LETTER_WORDS, characters=True):
            for i in range(found.texts):
                row, first = found.row + i, found.first[i]
                begin = max(start[row] - MARGIN, 0)
                stop = min(end[row] + SEED_WORDS + MARGIN, found.first[i + 1] - first)
                low, high = found.starts[first + begin], found.ends[first + stop - 1]
                parts.append(found.data[low:high].tobytes())
                chars.append(_characters(found.data[found.offsets[i] : low]))
                lead.append(start[row] - begin)
        columns = [pa.array(parts, pa.binary()).cast(pa.string()), pa.array(chars, pa.int64()), pa.array(lead, pa.int64()), pa.array(end - start)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:5], *columns], [*batch.schema.names[:5], "part", "chars", "lead", "reach"])


def _characters(data: np.ndarray) -> int:
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def common_words(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence; a text's positions are the bits of one number."""
    where: dict[int, int] = defaultdict(int)
    for i, word in enumerate(a):
        where[word] |= 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b:
        hit = row & where.get(word, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def _stretch(a: np.ndarray, b: np.ndarray) -> int:
    """How far two word sequences agree from their beginning, with a changed word now and then."""
    n = min(len(a), len(b))
    gain = np.cumsum(np.where(a[:n] == b[:n], 1, -3))
    return int(np.argmax(gain)) + 1 if n and gain.max() > 0 else 0


def _best_run(a: np.ndarray, b: np.ndarray, shift: int) -> tuple[int, int, int, int] | None:
    """The most similar passage of ``a[i]`` and ``b[i - shift]`` that is long and similar enough."""
    low, high = max(shift, 0), min(len(a), len(b) + shift)
    if high - low < PASSAGE_WORDS:
        return None
    equal = a[low:high] == b[low - shift : high - shift]
    gain = np.concatenate([[0], np.cumsum(np.where(equal, 1 - SIMILARITY, -SIMILARITY))])
    lowest = np.minimum.accumulate(gain[:-PASSAGE_WORDS])
    end = int(np.argmax(gain[PASSAGE_WORDS:] - lowest))
    start = int(np.argmin(gain[: end + 1]))
    if gain[end + PASSAGE_WORDS] - gain[start] < -1e-9:
        return None
    start, end = start + low, end + PASSAGE_WORDS + low
    return start, end, start - shift, end - shift


def _passage(a: np.ndarray, b: np.ndarray, i: int, j: int, x: int, y: int) -> tuple[int, int, int, int, float] | None:
    """The passage around a chain from ``a[i]``, ``b[j]`` to ``a[x]``, ``b[y]``, and its similarity."""
    back, ahead = _stretch(a[:i][::-1], b[:j][::-1]), _stretch(a[x:], b[y:])
    whole = (i - back, x + ahead, j - back, y + ahead)
    for found in (whole, _best_run(a, b, i - j), _best_run(a, b, x - y)):
        if found is None or min(found[1] - found[0], found[3] - found[2]) < PASSAGE_WORDS:
            continue
        one, other = a[found[0] : found[1]], b[found[2] : found[3]]
        likeness = 1.0 if np.array_equal(one, other) else common_words(one.tolist(), other.tolist()) / max(len(one), len(other))
        if likeness >= SIMILARITY:
            return *found, likeness
    return None


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages of the wanted length and similarity. The two sides of a chain are adjacent rows."""
    for rows, cuts in whole_groups(batches, 4):
        texts = []
        for found in words(rows.column("part"), LETTER_WORDS, characters=True):
            for i in range(found.texts):
                own = slice(found.first[i], found.first[i + 1])
                data = found.data[found.offsets[i] : found.offsets[i + 1]]
                texts.append((found.hashes[own], found.starts[own] - found.offsets[i], found.ends[own] - found.offsets[i], data))
        keys, chars, lead, reach = (rows.column(c).to_numpy() for c in ("a", "chars", "lead", "reach"))
        begins = [rows.column(c).to_numpy() for c in ("a_from", "b_from")]
        others, passages = rows.column("b").to_numpy(), []
        for left, right in zip(cuts, cuts[1:] - 1):
            (a, *_), (b, *_) = texts[left], texts[right]
            i, j = lead[left], lead[right]
            x, y = i + reach[left] + SEED_WORDS, j + reach[right] + SEED_WORDS
            if (passage := _passage(a, b, i, j, x, y)) is None:
                continue
            i, x, j, y, likeness = passage
            spans = []
            for row, begin, end in ((left, i, x), (right, j, y)):
                _, starts, ends, data = texts[row]
                first = chars[row] + _characters(data[: starts[begin]])
                spans += [first, first + _characters(data[starts[begin] : ends[end - 1]])]
            at = begins[0][left] + i - lead[left], begins[1][left] + j - lead[right]
            passages.append((others[left], spans[2], spans[3], keys[left], spans[0], spans[1], y - j, likeness, *at))
        columns = list(zip(*passages)) or [()] * 10
        kinds = [*[pa.int64()] * 7, pa.float64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["b", "b1", "b2", "a", "a1", "a2", "words", "similarity", "a_at", "b_at"])


def _aligned(matches: DataFrame, texts: DataFrame) -> DataFrame:
    """Passages around the chains of these matches, with the words at which they begin in both texts."""
    matches = matches.select("a", "b", F.shiftleft("a_pos", 32).bitwiseOR(F.col("b_pos")).alias("places"))
    rows = matches.repartition("a", "b").sortWithinPartitions("a", "b")
    # Chains are few. Once they are stored, the matches need no disk while the texts are brought together.
    chained = store(rows.mapInArrow(_chain, "a long, b long, a_from long, a_to long, b_from long, b_to long"), "passages")

    both = [F.struct(F.lit(side).alias("side"), F.col(doc).alias("doc"), F.col(f"{doc}_from").alias("start"), F.col(f"{doc}_to").alias("end")) for side, doc in enumerate("ab")]
    sides = chained.select("a", "b", "a_from", "b_from", F.inline(F.array(*both)))
    keys = ["a", "b", "a_from", "b_from"]
    parts = sides.join(texts, "doc").select(*keys, "side", "start", "end", "text")
    parts = parts.mapInArrow(_cut_out, "a long, b long, a_from long, b_from long, side int, part string, chars long, lead long, reach long")
    kinds = "b long, b1 long, b2 long, a long, a1 long, a2 long, words long, similarity double, a_at long, b_at long"
    return parts.repartition(*keys).sortWithinPartitions(*keys, "side").mapInArrow(_align, kinds)


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages of at least 50 words that a document shares with one of a smaller key.

    Returns the key, ``start`` and ``end`` (characters from 0, end excluded), the same of the other
    document, ``words`` and ``similarity``, the share of words in common order (0.8 or more). Words
    are runs of letters and digits, compared without the case of A-Z. ``key`` is an integer column;
    rows without one, and null or short texts, have no passages. Passages that many documents share form
    classes: each is reported against the first or the last document with its seeds where these are similar
    enough, and against all other similar ones that do not share it with the same document already.
    """
    texts = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).where("doc IS NOT NULL")
    seeds = texts.mapInArrow(_seeds, "doc long, seed long, place long")
    shared = store(_with_ends(seeds), "passages", "zstd").withColumn("pos", F.shiftright("place", 2 * GAP_BITS))
    rare, frequent = shared.where(F.col("times") <= RARE), shared.where(F.col("times") > RARE)
    one, other = (rare.select("seed", F.col("doc").alias(side), F.col("pos").alias(f"{side}_pos")) for side in "ab")
    pairs = one.join(other, "seed").where("a < b").select("a", "b", "a_pos", "b_pos")

    by_text = frequent.select("doc", "place", "seed", "low", "high").repartition("doc").sortWithinPartitions("doc", "place")
    stretches = by_text.mapInArrow(_mixed_stretches, "doc long, seed long, pos long")
    whole = _matches_with_ends(store(_with_ends(stretches), "passages", "zstd"))
    last = PASSAGE_WORDS - SEED_WORDS
    whole = whole.select("a", "b", F.explode(F.array(F.lit(0), F.lit(last // 2), F.lit(last))).alias("on"), "a_pos", "b_pos").selectExpr("a", "b", "a_pos + on", "b_pos + on")
    found = store(_aligned(pairs.union(_matches_with_ends(frequent)).union(whole), texts), "passages")
    groups = by_text.mapInArrow(_surroundings, "alike long, doc long, start long, end long, seed array<long>, pos array<long>, near array<long>")
    found = found.union(_aligned(_matches_between_classes(groups, found), texts)).drop("a_at", "b_at")
    return found.distinct().toDF(key, "start", "end", f"other_{key}", "other_start", "other_end", "words", "similarity")
