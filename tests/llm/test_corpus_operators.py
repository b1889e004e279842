"""Sharding, packing, URL rules, site quality and secrets on small tables made up for the test."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from shockpanel.llm.packing import ByteTokenizer, pack_lengths, packed_sequences
from shockpanel.llm.quality import learn_evidence, quality_posteriors
from shockpanel.llm.secrets import find_secrets, learn_secrets, secret_candidates
from shockpanel.llm.sharding import interleaved_shards
from shockpanel.llm.urls import url_verdicts


def test_shards_match_the_mixture(spark):
    rows = [(i if i % 9 else None, "hot" if i % 3 else f"s{i % 4}" if i % 5 else None) for i in range(1000)]
    placed = interleaved_shards(spark.createDataFrame(rows, "doc_id long, source string"), 16).collect()
    sizes, slots, mixture = Counter(r.shard for r in placed), defaultdict(set), defaultdict(Counter)
    for r in placed:
        slots[r.shard].add(r.slot)
        mixture[r.source][r.shard] += 1
    assert len(placed) == 1000 and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(slots[s] == set(range(n)) for s, n in sizes.items())
    spread = {source: max(c[s] for s in range(16)) - min(c[s] for s in range(16)) for source, c in mixture.items()}
    assert spread.pop("hot") < 6 and set(spread.values()) == {1}  # a cut may fall before or after one row of each source
    assert interleaved_shards(spark.createDataFrame([], "doc_id long, source string"), 16).count() == 0


def test_small_sources_spread_over_all_shards(spark):
    rows = [(i, "large" if i % 3 else f"host {i}") for i in range(6000)]
    placed = interleaved_shards(spark.createDataFrame(rows, "doc_id long, source string"), 16)
    large = Counter(r.shard for r in placed.where("source = 'large'").collect())
    assert all(abs(large[shard] - 250) < 50 for shard in range(16))


def test_packs_hold_every_length_once():
    histogram = {n: 1 + n % 5 for n in range(1, 1025)}
    patterns = pack_lengths(histogram, 1024)
    placed = Counter()
    for packs, pattern in patterns:
        assert sum(pattern) <= 1024
        for length in pattern:
            placed[length] += packs
    assert placed == Counter(histogram)
    assert sum(n * c for n, c in histogram.items()) > 0.97 * 1024 * sum(packs for packs, _ in patterns)


def test_packing_restores_every_token(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rng = random.Random(3)
    texts = [None, "", " ", "a  b\n\n c", "before <|endoftext|> after", "é " * 900] + [" ".join(rng.choices(["the", "of", "zebra", "x1"], k=n)) for n in (10, 1023, 5000)]
    found = packed_sequences(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    filled, pieces = defaultdict(list), defaultdict(list)
    for r in found:
        filled[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
    for spans in filled.values():
        spans.sort()
        assert [o for o, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))] and sum(n for _, n in spans) <= 1024
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted(pieces[i], key=lambda r: r.start)
        assert [r.start for r in own] == [sum(p.length for p in own[:k]) for k in range(len(own))] and sum(r.length for r in own) == len(ids)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) and r.doc_tokens == len(ids) for r in own)


def test_tokenizer_for_special_tokens_is_loaded_when_needed():
    tokenizer = ByteTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert tokenizer.encode("plain text") and "_plain" not in vars(tokenizer)
    assert tokenizer.encode("a<|endoftext|>")[-1] == 50256 and "_plain" in vars(tokenizer)


def test_url_rules(spark):
    rules = [("net/", "block"), ("example.net/en/", "allow")]
    cases = {
        None: ("", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "http://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://notnet/": ("notnet", "/", None, "allow"),
        "http://a.org/?u=http://b.net/": ("a.org", "/", None, "allow"),
        "http://a.org/x.ZIP": ("a.org", "/x.ZIP", None, "block"),
    }
    pages = spark.createDataFrame([(u, "old") for u in cases for _ in range(2)], "url string, rule string")
    found = url_verdicts(pages, rules).collect()
    assert len(found) == 2 * len(cases)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found} == cases


def test_quality_heeds_text_and_site(spark):
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(1200):
        bad_site, bad = i % 3 == 0, rng.random() < (0.9 if i % 3 == 0 else 0.05)
        text = " ".join(rng.choices("red green blue tree house river".split(), k=30)) + (" spamword" if bad and i % 10 else "")
        rows.append((i, text, "poor" if bad_site else "good", "p"))
        if i < 900:
            labels.append((i, int(not bad)))
    docs = spark.createDataFrame([*rows, (5000, None, None, None)], "doc_id long, text string, host string, path string")
    model = learn_evidence(docs, spark.createDataFrame(labels, "doc_id long, quality int"), ["quality"])
    found = {r.doc_id: r for r in quality_posteriors(docs, model).collect()}
    assert len(found) == 1201
    held_out = [(found[i].quality < 0.5) == ("spamword" in rows[i][1]) for i in range(900, 1200)]
    assert sum(held_out) / len(held_out) > 0.9
    assert found[0].quality_host < found[1].quality_host


def test_secrets_are_told_from_checksums(spark):
    rng = random.Random(7)  # all strings below are random, none is a credential
    value = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    texts = [f'é the api_token = "{value()}" ok' if i % 2 else f"see commit {value()} there" for i in range(80)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate([*texts, None, ""])], "doc_id long, text string, source string")
    candidates = secret_candidates(docs).cache()
    assert all(texts[r.key][r.start : r.start + len(r.value)] == r.value for r in candidates.collect()) and candidates.count() == 80
    words = spark.createDataFrame([("commit",)], "word string")
    model = learn_secrets(candidates.where("key < 40").withColumn("secret", F.col("key") % 2), words)
    assert {r.key for r in find_secrets(candidates.where("key >= 40"), words, model).collect()} == set(range(41, 80, 2))
    assert learn_secrets(candidates.limit(0).withColumn("secret", F.lit(1)), words) is None
    assert find_secrets(candidates, words, None).count() == 80


def test_secrets_of_common_forms_are_candidates(spark):
    # All credentials here are made up for the test.
    wanted = {
        "export API_KEY=": "9f8b7c6d5e4f3a2b1c0d",
        "MY_SERVICE_API_KEY_2=": "QmFzZTY0IHBhZGRlZCB2YWx1ZTE=",
        "Authorization: Bearer ": "abc123def456ghi789",
        "password: '": "p&ss!w",
        "secret_key = ": "qWeRtZuIoPaSdFgHjK",
    }
    texts = [f"first line\n{before}{value}\nlast line" for before, value in wanted.items()]
    docs = spark.createDataFrame([(i, t, "a.sh") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = {(r.key, r.start, r.value) for r in secret_candidates(docs).collect()}
    assert found >= {(i, texts[i].index(value), value) for i, value in enumerate(wanted.values())}
