"""Spelling variants against a plain comparison of all words."""

import random
from collections import Counter

import numpy as np
import pytest

from shockpanel.llm import spelling


def edits(a: str, b: str) -> bool:
    """Whether one replaced, added or missing letter turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts: dict[str, int], times: int) -> set[tuple]:
    rows, forms = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if edits(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= times * n:
            forms[word] = best
        rows[word] = (n, len(near))
    found = set()
    for word, (n, near) in rows.items():
        root = word
        while root in forms:
            root = forms[root]
        found.add((word, forms.get(word), root, n, near, counts.get(forms.get(word))))
    return found


def made_up_words(seed: int, letters: str, lengths: range, size: int) -> list[str]:
    """Random words and some that lie one or two edits away from them."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(letters, k=rng.choice(lengths))) for _ in range(size)]
    for word in words[: size // 2]:
        for _ in range(rng.randint(1, 3)):
            i = rng.randrange(len(word))
            word = rng.choice([word[:i] + word[i + 1 :], word[:i] + rng.choice(letters) + word[i:], word[:i] + rng.choice(letters) + word[i + 1 :]]) or word
            words.append(word)
    return words


@pytest.mark.parametrize("block_words", [4096, 16])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, block_words):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)
    rng = random.Random(block_words)
    words = made_up_words(1, "abÿ", range(1, 9), 60) + made_up_words(2, "abcdeéz", range(6, 14), 80) + ["q" * 300, "q" * 299, "Qq", "qq"]
    texts = [" ".join([w] * rng.choice([1, 2, 3, 30, 400])) for w in words for _ in range(1)]
    counts = Counter(w.lower() for t in texts for w in t.split())
    docs = spark.createDataFrame([(t, "old") for t in [*texts, None, "", "12 -"]], "text string, word string")
    found = spelling.spelling_variants(docs, least_letters=1, least_count=2, times=10).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == expected({w: n for w, n in counts.items() if n > 1}, 10)


def test_words_are_long_and_frequent_runs_of_letters(spark):
    texts = ["Straßen-Strasse STRASSE strasse", "aÀbÿcde9aÀbÿcde aàbÿcde", "sixsix sixsix"]
    found = spelling.word_counts(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {tuple(r) for r in found} == {("strasse", 3), ("aÀbÿcde", 2)}


def test_no_words_give_no_rows(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_index_finds_letters_by_position():
    letters = np.array(["abc", "xbc", "ab"]).view(np.uint32).reshape(3, 3).astype(np.uint64)
    index = spelling.PositionIndex(letters)
    assert index.having(0, letters[:2, 0]).tolist() == [[0b101], [0b010]]
    assert index.having(-1, letters[:1, 0]).tolist() == [[0]] and index.having(2, letters[2:, 1]).tolist() == [[0]]
