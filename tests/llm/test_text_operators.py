"""Operators on texts, each against a plain version of its rule on small tables made up for the test."""

import hashlib
import random
import re
import time
import tracemalloc

import pyarrow as pa
import pytest

from shockpanel.llm.components import connected_components, store
from shockpanel.llm.decontamination import contained_items
from shockpanel.llm.exact import exact_duplicates
from shockpanel.llm.jaccard import similar_components
from shockpanel.llm.language import learn_languages, with_language
from shockpanel.llm.substring import chains, common_words, repeated_passages
from shockpanel.llm.words import LETTER_WORDS, words

DOCS = "doc_id long, text string, lang string, source string, _id int"  # the last name clashes with inner ones


def fold(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def invented(rng, words, alphabet="abcdefghij"):
    return " ".join("".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [None, "", "  \n", "One", "one", "É a", "é a", "123 !", "x " * 3000]
    for size in (3, 20, 60, 200, 200, 900):
        base = invented(rng, size).split()
        texts.append(" ".join(base))
        for changes in (0, 1, size // 60, size // 30, size // 15):
            other = base.copy()
            for at in rng.sample(range(size), min(changes, size)):
                other[at] = "changed"
            texts.append(" ".join(other).upper() if changes == 1 else "\t".join(other))
    return [(i * 7 % 101, t, None, None, 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


def test_working_memory_of_many_texts():
    texts = pa.array(["made up words for a test " * 80] * 2000)  # 4 MB
    tracemalloc.start()
    try:
        assert sum(found.texts for found in words(texts, LETTER_WORDS, characters=True)) == 2000
        assert tracemalloc.get_traced_memory()[1] < 24 << 20
    finally:
        tracemalloc.stop()


def test_equal_texts(docs, rows):
    groups = {}
    for key, text, *_ in rows:
        groups.setdefault(fold(text), []).append(key)
    expected = {k: (max(ks), len(ks), k == max(ks), hashlib.sha256(t.encode()).hexdigest()) for t, ks in groups.items() for k in ks}
    assert {r[0]: tuple(r[1:]) for r in exact_duplicates(docs, all_digests=True).collect()} == expected
    lazy = exact_duplicates(docs).collect()
    assert {r[0]: tuple(r[1:4]) for r in lazy} == {k: v[:3] for k, v in expected.items()}
    assert exact_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_similar_texts(docs, rows, size, percent):
    sets = {}
    for key, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", fold(text))
        sets[key] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = similar_components(docs, size=size, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(s), group[k]) for k, s in sets.items()}
    assert similar_components(docs.limit(0)).count() == 0


def shuffle_files(spark):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return set(re.findall(r"shuffle_\d+_\d+_\d+\.data", manager.getAllFiles().mkString(" ")))


def left_after(spark, before):
    """Shuffle files that are new and stay; Spark removes the others in the background."""
    until = time.monotonic() + 10
    while (left := shuffle_files(spark) - before) and time.monotonic() < until:
        time.sleep(0.1)
    return left


def test_stored_tables_leave_no_shuffle_files(spark):
    before = shuffle_files(spark)
    numbers = spark.range(1000).repartition(4, "id")
    assert len(store(numbers).collect()) == 1000
    assert not left_after(spark, before)


def test_passages_free_the_disk_of_each_step(spark):
    text = invented(random.Random(3), 80)
    docs = spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string")
    before = shuffle_files(spark)
    passages = repeated_passages(docs)
    assert not left_after(spark, before)
    assert [(r.doc_id, r.other_doc_id, r.words) for r in passages.collect()] == [(2, 1, 80)]


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(12)] + [(50, i) for i in range(51, 90)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert found == {**dict.fromkeys(range(13), 0), **dict.fromkeys(range(50, 90), 50)}


def test_benchmark_items_in_documents(spark):
    rng = random.Random(8)
    items = [(1, invented(rng, 30)), (2, invented(rng, 12)), (3, "quite short"), (4, None), (5, "")]
    around = [invented(rng, 400, "klmnop") for _ in range(5)]
    cut = " ".join(items[0][1].split()[:28])  # 24 of 26 shingles
    half = " ".join(items[0][1].split()[:16])
    texts = [f"{around[0]} {items[0][1].upper()}. {around[1]}", f"{around[2]} {cut}", f"{around[3]} {half}", f"a Quite, short b {items[1][1]}", None, around[4]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = contained_items(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, round(r.containment, 3)) for r in found.collect()} == {(0, 1, 1.0), (1, 1, 0.923), (3, 2, 1.0), (3, 3, 1.0)}
    assert contained_items(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_texts_without_spaces_and_with_other_typography(spark):
    rng = random.Random(14)
    han, thai = ("".join(rng.choices(letters, k=900)) for letters in ([chr(c) for c in range(0x4E00, 0x5200)], [chr(c) for c in range(0x0E01, 0x0E2F)]))
    plain = invented(rng, 60)
    typeset = plain.replace(" ", "\u00a0", 20).replace(" ", "\u2014", 20).replace(" ", "\u201d \u201c")
    texts = [han[:500], han[600:] + han[100:200] + "\u3002", thai[:500], thai[600:] + thai[100:200], plain, typeset]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, han[110:140]), (2, thai[110:140]), (3, " ".join(plain.split()[5:50]))], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contained_items(docs, items).collect()} == {(0, 1), (1, 1), (2, 2), (3, 2), (4, 3), (5, 3)}
    found = {(r.doc_id, r.other_doc_id): texts[r.doc_id][r.start : r.end] for r in repeated_passages(docs).collect()}
    assert found == {(1, 0): han[100:200], (3, 2): thai[100:200], (5, 4): typeset}


def test_passages_shared_by_documents(spark):
    rng = random.Random(9)
    passage = invented(rng, 80).split()
    changed = passage.copy()
    changed[40] = "other"
    around = [invented(rng, 150, "klmnopé") for _ in range(6)]
    texts = [f"{around[0]} {' '.join(passage)} {around[1]}", f"{around[2]}\n{' '.join(changed)}", f"{' '.join(passage[:30])} {around[3]}", around[4], None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = repeated_passages(docs).collect()
    assert {(r.doc_id, r.other_doc_id) for r in found} == {(1, 0)}
    row = found[0]
    assert texts[1][row.start : row.end] == " ".join(changed) and texts[0][row.other_start : row.other_end] == " ".join(passage)
    assert row.words == 80 and row.similarity == pytest.approx(79 / 80)
    assert repeated_passages(docs.limit(0)).count() == 0


def test_passages_with_many_changed_words(spark):
    rng = random.Random(12)
    texts = []
    for size in (50, 60, 100):
        for percent in (5, 10, 15, 20):
            for _ in range(8):
                passage = invented(rng, size, "abcdefghijklmnopqrst").split()
                changed = passage.copy()
                for at in rng.sample(range(size), size * percent // 100):
                    changed[at] = "changed"
                texts += [f"{invented(rng, 70)} {' '.join(part)} {invented(rng, 70)}" for part in (passage, changed)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.other_doc_id) for r in repeated_passages(docs).collect()} >= {(i + 1, i) for i in range(0, len(texts), 2)}


def test_passages_of_sentences_that_stand_elsewhere(spark):
    rng = random.Random(13)
    texts, wanted = [], set()
    for length, count in ((17, 3), (12, 5), (10, 5)):
        sentences = [invented(rng, length, "abcdefghijklmnopqrst") for _ in range(count)]
        neighbours = [" ".join(two) for two in zip(sentences, sentences[1:])]
        alone = [f"{invented(rng, 70)} {two} {invented(rng, 70)}" for _ in range(10) for two in neighbours]
        both = [f"{invented(rng, 70)} {' '.join(sentences)} {invented(rng, 70)}" for _ in range(12)]
        wanted |= {len(texts) + len(alone) // 2 + i for i in range(1, 12)}
        texts += alone[: len(alone) // 2] + both + alone[len(alone) // 2 :]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in repeated_passages(docs).collect()} == wanted


def test_passages_similar_to_one_document_of_many(spark):
    rng = random.Random(15)
    texts, wanted = [], set()
    for _ in range(5):
        passage = invented(rng, 60, "abcdefghijklmnopqrst").split()
        family = []
        for _ in range(24):
            changed = passage.copy()
            for at in rng.sample(range(60), 9):
                changed[at] = invented(rng, 1, "uvwxyz")
            family.append(changed)
        family.insert(12, passage)
        middle = len(texts) + 12
        wanted |= {(max(i, middle), min(i, middle)) for i in range(len(texts), len(texts) + 25) if i != middle}
        texts += [f"{invented(rng, 70)} {' '.join(part)} {invented(rng, 70)}" for part in family]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.other_doc_id) for r in repeated_passages(docs).collect()}
    smaller = {i: {a for b, a in found if b == i} | {i} for i in range(len(texts))}
    assert [pair for pair in wanted if not smaller[pair[0]] & smaller[pair[1]]] == []  # else both share it with one document


def test_chains_follow_both_texts():
    import numpy as np

    crossing = chains(np.array([0, 8, 16, 24, 500]), np.array([100, 108, 3, 124, 600]))
    assert (0, 24, 100, 124) in crossing and len(crossing) == 3


def test_common_words_is_the_longest_common_subsequence():
    rng = random.Random(2)
    for _ in range(50):
        a, b = ([rng.randint(0, 5) for _ in range(rng.randint(0, 30))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        assert common_words(a, b) == best[-1][-1]


def test_languages_of_mixed_texts(spark):
    rng = random.Random(4)
    kinds = {"aa": "abcdef", "bb": "uvwxyz", "cc": "абвгд"}
    taught = spark.createDataFrame([(invented(rng, 100, letters), lang) for lang, letters in kinds.items() for _ in range(10)], "text string, lang string")
    mixed = f"{invented(rng, 30, kinds['aa'])} {invented(rng, 60, kinds['bb'])}"
    texts = [None, "", "12 — !", invented(rng, 5, kinds["cc"]), mixed]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, lang_pred string")
    found = {r.doc_id: r for r in with_language(docs, learn_languages(taught)).collect()}
    assert [found[i].lang_pred for i in range(5)] == ["und", "und", "und", "cc", "bb"]
    assert [(s.first_word, s.words, s.lang) for s in found[4].lang_spans] == [(0, 30, "aa"), (30, 60, "bb")]
    assert {r.lang_pred for r in with_language(docs, learn_languages(taught.limit(0))).collect()} == {"und"}


def test_languages_without_spaces(spark):
    rng = random.Random(6)
    letters = {"th": range(0x0E01, 0x0E2F), "zh": range(0x4E00, 0x4E80), "hi": range(0x0905, 0x0939), "ka": range(0x10D0, 0x10F0), "km": range(0x1780, 0x17B0), "en": range(97, 123)}

    def text(lang, length):
        return "".join(map(chr, rng.choices(letters[lang], k=length)))

    taught = spark.createDataFrame([(text(lang, 300), lang) for lang in letters for _ in range(5)], "text string, lang string")
    thai, chinese = text("th", 300), text("zh", 80)
    texts = [thai[:150] + chinese[0] + thai[150:], thai + chinese, *(text(lang, 40) for lang in ("hi", "ka", "km")), text("en", 60) + text("hi", 60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in with_language(docs, learn_languages(taught)).collect()}
    assert [found[i].lang_pred for i in range(5)] == ["th", "th", "hi", "ka", "km"]
    assert [(s.first_word, s.words, s.lang) for s in found[1].lang_spans] == [(0, 300, "th"), (300, 80, "zh")]
    assert [s.lang for s in found[5].lang_spans] == ["en", "hi"]
