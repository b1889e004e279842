"""SimHash fingerprints and their components against plain versions."""

import random

import numpy as np
import pytest
import xxhash

from shockpanel.llm import simhash
from shockpanel.llm.simhash import close_documents, close_fingerprints, fingerprint, masks_for


def plain_fingerprint(text: str | None, size: int = 4) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").translate({c: " " for c in range(9, 14)}).split(" ")
    words = [w for w in words if w]
    runs = [" ".join(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(bits: list[int], distance: int) -> list[int]:
    """For each fingerprint the smallest position that close ones lead to."""
    lowest = list(range(len(bits)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(bits):
            for j, b in enumerate(bits):
                if lowest[j] > lowest[i] and ((a ^ b) % (1 << 64)).bit_count() <= distance:
                    lowest[j], changed = lowest[i], True
    return lowest


TEXTS = [None, "", " \t\n", "One two", "one TWO", "É é x y z w", "a b c d", "a  b\nc d e", "ab " * 9000]


def test_fingerprints_equal_the_plain_ones(monkeypatch):
    monkeypatch.setattr(simhash, "VOTES", 1000)
    assert [fingerprint(t, 4) % (1 << 64) for t in TEXTS] == [plain_fingerprint(t) for t in TEXTS]


def test_documents_join_near_copies(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    texts = list(TEXTS)
    for _ in range(12):
        base = rng.choices(words, k=600)
        for edits in (0, 0, 1, 1, 2, 3):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in close_documents(docs).collect()}
    bits = [plain_fingerprint(t) for t in texts]
    assert found == {i: (f"{b:016x}", low) for i, (b, low) in enumerate(zip(bits, components(bits, 4)))}
    assert len({low for _, low in found.values()}) < len(texts) - 20


@pytest.mark.parametrize("tile", [2048, 8])
def test_close_fingerprints_meet(spark, monkeypatch, tile):
    """A family whose members share most bits, chains of four-bit steps, and far ones."""
    monkeypatch.setattr(simhash, "TILE", tile)
    rng = random.Random(tile)
    family = rng.getrandbits(64)
    flip = lambda x, n: x ^ sum(1 << b for b in rng.sample(range(64), n))
    bits = {flip(family, rng.randint(0, 5)) for _ in range(150)} | {rng.getrandbits(64) for _ in range(50)}
    for _ in range(20):
        last = rng.getrandbits(64)
        for _ in range(4):
            bits.add(last)
            last = flip(last, rng.choice([3, 4, 5]))
    bits = sorted(b - (1 << 64) if b >> 63 else b for b in bits)  # as Spark stores them
    found = {r.node: r.component for r in close_fingerprints(spark.createDataFrame([(b,) for b in bits], "_bits long"), 4).collect()}
    assert {b: found.get(b, b) for b in bits} == {b: bits[low] for b, low in zip(bits, components(bits, 4))}


def test_more_fingerprints_need_more_equal_bits():
    rng = np.random.default_rng(1)
    for count, blocks in ((100, 5), (10**8, 6), (10**10, 8)):
        masks = masks_for(count, 4)
        assert len(masks) == len(set(masks)) and min((m % (1 << 64)).bit_count() for m in masks) >= 64 * (blocks - 4) // blocks - blocks
        for _ in range(200):  # any four bits leave one choice of blocks untouched
            changed = sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
            assert any(m % (1 << 64) & changed == 0 for m in masks)


def test_repeated_and_missing_keys(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (None, "x y z w v")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in close_documents(docs).collect()) == [(0, 0), (0, 1), (1, 1), (1, 1)]
    assert close_documents(docs.limit(0)).count() == 0
