"""Word and shingle hashes of whole Arrow text columns, computed without a Python loop over words.

A text is a run of UTF-8 bytes.  A table of 256 flags says which bytes separate words, so that
every text, however long, is cut the same way.  Each word's hash is a difference of one running
sum over the bytes: with ``S[i] = b[0] + b[1]*r + ... + b[i-1]*r^(i-1)`` (modulo 2^64, ``r`` odd),
the word from ``s`` to ``e`` has the hash ``(S[e] - S[s]) * r^-s``, the same wherever it stands.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD1342543DE82EF95)
#: Texts are hashed in groups of about this many bytes, which bounds the working memory: about 200 bytes
#: for each of them, in every Python worker.
GROUP_BYTES = 1 << 18

#: Lower-cases A-Z and leaves every other byte alone.
FOLD_ASCII = np.arange(256, dtype=np.uint8)
FOLD_ASCII[65:91] += 32

#: White space alone separates words: space, and tab to carriage return.
SPACE_SEPARATED = np.zeros(256, dtype=bool)
SPACE_SEPARATED[[0x20, *range(0x09, 0x0E)]] = True

#: Everything but ASCII letters, digits and non-ASCII characters separates words.
LETTER_WORDS = np.ones(256, dtype=bool)
LETTER_WORDS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False

#: How the Unicode names of characters begin whose scripts put no spaces between words.
UNSPACED = ("CJK", "IDEOGRAPHIC", "HIRAGANA", "KATAKANA", "HALFWIDTH KATAKANA", "BOPOMOFO", "YI ", "THAI", "LAO", "KHMER", "MYANMAR", "TAI ", "NEW TAI", "JAVANESE", "BALINESE")
_LETTER, _SEPARATOR, _OWN_WORD = range(3)

_tables = {"powers": np.ones(1, np.uint64), "inverses": np.ones(1, np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse."""
    if len(_tables["powers"]) < n:
        size = max(n, GROUP_BYTES + 1)
        for name, base in (("powers", _BASE), ("inverses", _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _tables[name] = np.multiply.accumulate(steps)
    return _tables["powers"][:n], _tables["inverses"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _character_kinds() -> np.ndarray:
    """For each code point up to the last ideograph: part of a word, a separator, or a word of its own."""
    kinds = np.full(0x34000, _LETTER, np.uint8)
    for code in range(0x80, len(kinds)):
        char = chr(code)
        if unicodedata.category(char)[0] in "ZPS" or code < 0xA0 or code in (0x200B, 0xFEFF):
            kinds[code] = _SEPARATOR
        elif unicodedata.name(char, "").startswith(UNSPACED):
            kinds[code] = _OWN_WORD
    return kinds


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the non-ASCII characters of UTF-8 bytes begin, and their code points."""
    lead = np.flatnonzero(data >= 0xC0)
    first = data[lead].astype(np.int64)
    length = 2 + (first >= 0xE0) + (first >= 0xF0)
    code = first & (0x7F >> length)
    for step in range(1, 4):
        more = data[np.minimum(lead + step, len(data) - 1)] & 0x3F
        code = np.where(length > step, code << 6 | more, code)
    return lead, code


def _heed_characters(data: np.ndarray, inside: np.ndarray, cuts: np.ndarray) -> None:
    """Take non-ASCII separators out of ``inside``, and mark in ``cuts`` where characters that are words begin and end."""
    lead, code = code_points(data)
    if not len(lead):
        return
    length = 2 + (code >= 0x800) + (code >= 0x10000)
    kinds = _character_kinds()
    kind = np.where(code < len(kinds), kinds[np.minimum(code, len(kinds) - 1)], _LETTER)
    for step in range(4):
        at = lead[(kind == _SEPARATOR) & (length > step)] + step
        inside[at[at < len(data)]] = False
    own = kind == _OWN_WORD
    cuts[lead[own]] = True
    cuts[np.minimum(lead[own] + length[own], len(data))] = True


@dataclass
class Words:
    """The words of a group of consecutive texts.

    ``first[i]:first[i + 1]`` are the words of text ``row + i``; ``starts`` and ``ends`` are byte
    offsets into ``data``, and ``offsets`` those of the texts.
    """

    row: int
    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.first) - 1


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    return offsets.astype(np.int64), np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)


def groups(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into groups: first row, bytes of the group, offsets of its texts in them."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    offsets, data = _buffers(texts)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + GROUP_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def words(texts: pa.Array, separators: np.ndarray = SPACE_SEPARATED, characters: bool = False) -> Iterator[Words]:
    """Hash every word of every text, ignoring the case of A-Z. A null text has no words.

    With ``characters``, non-ASCII spaces, punctuation and symbols separate words too, and each
    character of a script written without spaces is a word.
    """
    for row, data, offsets in groups(texts):
        inside, cuts = ~separators[data], np.zeros(len(data) + 1, dtype=bool)
        if characters:
            _heed_characters(data, inside, cuts)
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1] | cuts[1:-1]
        stops[:-1] &= ~inside[1:] | cuts[1:-1]
        edges = offsets[(offsets > 0) & (offsets < len(data))]  # a word never runs on into the next text
        begins[edges] = inside[edges]
        stops[edges - 1] = inside[edges - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        up, down = powers(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((FOLD_ASCII[data].astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * down[starts])
        yield Words(row, hashes, np.searchsorted(starts, offsets), starts, ends, data, offsets)


def shingles(found: Words, size: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the first run of each text (and the end).

    With ``short``, a text of fewer words has one shingle: its whole word sequence.
    """
    n, counts = len(found.hashes), np.diff(found.first)
    total = np.zeros(n, np.uint64)
    for j in range(size - 1, -1, -1):
        total *= _STEP
        total[: n - j] += found.hashes[j:] if j else found.hashes
    total = mix(total)
    runs = np.maximum(counts - size + 1, 0)
    if short and (few := np.flatnonzero((counts > 0) & (counts < size))).size:
        for i in few:
            value = int(counts[i])
            for h in found.hashes[found.first[i] : found.first[i + 1]].tolist():
                value = (value * int(_STEP) + h) % (1 << 64)
            total[found.first[i]] = value
        runs[few] = 1
    first = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(first[-1]) + np.repeat(found.first[:-1] - first[:-1], runs)
    return total[at], first
