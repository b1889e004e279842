"""Language of documents and of the spans in them.

Every word gets a score for each language: the log-likelihoods of its letter triples, counted on
labelled documents. The script of its letters narrows the languages it can belong to. The best
sequence of languages for a text's words (Viterbi) pays a penalty for every switch, so a foreign
name does not make a span, and a foreign sentence does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shockpanel.llm.words import FOLD_ASCII, Words, code_points, words

SLOT_BITS = 16
SWITCH_PENALTY = 20.0
#: A language is written in a script if at least this share of its letters is.
SCRIPT_SHARE = 0.01
UNDETERMINED = "und"

#: Bytes that are part of a word: ASCII letters and all of other characters.
NOT_LETTERS = np.ones(256, dtype=bool)
NOT_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False

#: First and last code points of the letters of each script.
SCRIPTS = {
    "latin": [(0x41, 0x5A), (0x61, 0x7A), (0xC0, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x531, 0x587)],
    "hebrew": [(0x5D0, 0x5F2)],
    "arabic": [(0x620, 0x6FF), (0x750, 0x77F)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "gurmukhi": [(0xA00, 0xA7F)],
    "gujarati": [(0xA80, 0xAFF)],
    "oriya": [(0xB00, 0xB7F)],
    "tamil": [(0xB80, 0xBFF)],
    "telugu": [(0xC00, 0xC7F)],
    "kannada": [(0xC80, 0xCFF)],
    "malayalam": [(0xD00, 0xD7F)],
    "sinhala": [(0xD80, 0xDFF)],
    "thai": [(0xE00, 0xE7F)],
    "lao": [(0xE80, 0xEFF)],
    "tibetan": [(0xF00, 0xFFF)],
    "burmese": [(0x1000, 0x109F)],
    "georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "ethiopic": [(0x1200, 0x139F)],
    "khmer": [(0x1780, 0x17FF)],
    "mongolian": [(0x1800, 0x18AF)],
    "kana": [(0x3041, 0x30FF), (0xFF66, 0xFF9D)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
    "hangul": [(0x1100, 0x11FF), (0x3131, 0x318E), (0xAC00, 0xD7A3)],
}
#: Script number by code point; 0 for characters that tell nothing, also those after the table's end.
SCRIPT_OF = np.zeros(0x323B1, np.uint8)
for _number, _ranges in enumerate(SCRIPTS.values(), 1):
    for _first, _last in _ranges:
        SCRIPT_OF[_first : _last + 1] = _number


@dataclass
class LanguageModel:
    """Languages, log-likelihood of each letter triple's slot in them, and which scripts they use."""

    languages: list[str]
    weights: np.ndarray
    scripts: np.ndarray


def _scripts(data: np.ndarray) -> np.ndarray:
    """Script number at the first byte of each letter, 0 elsewhere."""
    scripts = np.where(data < 128, SCRIPT_OF[data], 0).astype(np.uint8)
    at, code = code_points(data)
    scripts[at] = SCRIPT_OF[np.minimum(code, len(SCRIPT_OF) - 1)]
    return scripts


def _units(texts: pa.Array) -> Iterator[tuple[Words, np.ndarray]]:
    """Words in one script each, and the scripts of their letters.

    Scripts without spaces have a word for each character; other words end where the script changes.
    """
    for found in words(texts, NOT_LETTERS, characters=True):
        scripts = _scripts(found.data)
        letters = np.flatnonzero(scripts)
        changes = letters[1:][scripts[letters[1:]] != scripts[letters[:-1]]]
        word = np.searchsorted(found.starts, changes, side="right") - 1
        within = (word >= 0) & (changes > found.starts[word]) & (changes < found.ends[word]) if len(found.starts) else np.zeros(len(changes), bool)
        cuts = changes[within]
        if len(cuts):
            starts, ends = np.union1d(found.starts, cuts), np.union1d(found.ends, cuts)
            found = replace(found, hashes=np.zeros(len(starts), np.uint64), first=np.searchsorted(starts, found.offsets), starts=starts, ends=ends)
        yield found, scripts


def _slots(found: Words) -> np.ndarray:
    """Slot of the letter triple around each byte; everything outside a word counts as one sign."""
    letters = np.where(NOT_LETTERS[found.data], 0, FOLD_ASCII[found.data]).astype(np.uint32)
    around = np.zeros(len(letters) + 2, np.uint32)
    around[1:-1] = letters
    triple = around[:-2] << np.uint32(16) | letters << np.uint32(8) | around[2:]
    return (triple * np.uint32(0x9E3779B1)) >> np.uint32(32 - SLOT_BITS)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Letter triples by language and slot, and letters by language and script (as negative slots)."""
    totals: dict[str, np.ndarray] = {}
    size = (1 << SLOT_BITS) + len(SCRIPTS) + 1
    for batch in batches:
        names = batch.column(1).dictionary_encode()
        labels, code = names.dictionary.to_pylist(), names.indices.to_numpy()
        for found, scripts in _units(batch.column(0)):
            slots, inside = _slots(found), ~NOT_LETTERS[found.data]
            for i in range(found.texts):
                own = slice(found.offsets[i], found.offsets[i + 1])
                total = totals.setdefault(labels[code[found.row + i]], np.zeros(size, np.int64))
                np.add.at(total, slots[own][inside[own]], 1)
                total[1 << SLOT_BITS :] += np.bincount(scripts[own], minlength=len(SCRIPTS) + 1)
    for label, total in totals.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([label] * len(used)), pa.array(used), pa.array(total[used])], ["lang", "slot", "n"])


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count the letter triples of all labelled texts. Rows without a text or language teach nothing."""
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    counts = rows.mapInArrow(_count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), (1 << SLOT_BITS) + len(SCRIPTS) + 1))
    table[np.searchsorted(languages, counts["lang"]) if languages else [], counts["slot"].to_numpy(np.int64)] = counts["n"]
    triples, letters = table[:, : 1 << SLOT_BITS] + 0.5, table[:, 1 << SLOT_BITS :]
    weights = np.log(triples / triples.sum(axis=1, keepdims=True)).astype(np.float32)
    letters[:, 0] = 0
    return LanguageModel(languages, weights, letters >= SCRIPT_SHARE * np.maximum(letters.sum(axis=1, keepdims=True), 1))


def _word_scores(found: Words, scripts: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Score of every word in every language, relative to the best one; at most 0."""
    slots = _slots(found)
    scores = np.empty((len(found.hashes), len(model.languages)))
    for k, weights in enumerate(model.weights):
        sums = np.concatenate([[0.0], np.cumsum(weights[slots], dtype=np.float64)])
        scores[:, k] = sums[found.ends] - sums[found.starts]
    if not scores.size:
        return scores
    script = np.maximum.reduceat(scripts, found.starts)  # up to the next word, and no letter stands between words
    possible = model.scripts.T[script]
    possible |= ~possible.any(axis=1, keepdims=True)  # a script of no language decides nothing
    scores = np.where(possible, scores, scores.min(axis=1, keepdims=True) - SWITCH_PENALTY)
    return scores - scores.max(axis=1, keepdims=True)


def best_path(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Language of each word on the path with the highest sum of scores less the penalties."""
    total = scores.sum(axis=0)
    best = int(np.argmax(total))
    gain = np.concatenate([np.zeros((1, scores.shape[1])), np.cumsum(scores - scores[:, [best]], axis=0)])
    if (gain - np.minimum.accumulate(gain, axis=0)).max() <= penalty:  # no stretch in another language pays for a switch
        return np.full(len(scores), best)
    languages = range(scores.shape[1])
    value, came = scores[0].tolist(), []
    for row in scores[1:].tolist():
        top = max(languages, key=value.__getitem__)
        floor = value[top] - penalty
        came.append([k if value[k] >= floor else top for k in languages])
        value = [max(value[k], floor) + row[k] for k in languages]
    path = [max(languages, key=value.__getitem__)]
    for back in reversed(came):
        path.append(back[path[-1]])
    return np.array(path[::-1])


SPANS = "array<struct<first_word: int, words: int, lang: string>>"
_SPANS = pa.list_(pa.struct([("first_word", pa.int32()), ("words", pa.int32()), ("lang", pa.string())]))


def _predict(model: LanguageModel, text: int, columns: int):
    """``text`` is the number of the text's column; the first ``columns`` ones are returned."""

    def label(found: Words, i: int, scores: np.ndarray) -> tuple[str, float, list]:
        first, end = found.first[i], found.first[i + 1]
        data = found.data[found.offsets[i] : found.offsets[i + 1]]
        if first == end or not model.languages or not _has_letter(data):
            return UNDETERMINED, 0.0, []
        path = best_path(scores[first:end])
        begins = np.flatnonzero(np.concatenate([[True], path[1:] != path[:-1]]))
        lengths = np.diff(np.append(begins, len(path)))
        letters = np.bincount(path, found.ends[first:end] - found.starts[first:end], len(model.languages))
        best = int(np.argmax(letters))
        spans = [(int(b), int(n), model.languages[path[b]]) for b, n in zip(begins, lengths)]
        return model.languages[best], float(letters[best] / letters.sum()), spans

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for found, scripts in _units(batch.column(text)):
                scores = _word_scores(found, scripts, model)
                rows += [label(found, i, scores) for i in range(found.texts)]
            names, shares, spans = zip(*rows) if rows else ((), (), ())
            found_columns = [pa.array(names, pa.string()), pa.array(shares, pa.float64()), pa.array([[dict(zip(("first_word", "words", "lang"), s)) for s in x] for x in spans], _SPANS)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:columns], *found_columns], [*batch.schema.names[:columns], "lang_pred", "lang_score", "lang_spans"])

    return run


def _has_letter(data: np.ndarray) -> bool:
    """Whether a text has a letter. ASCII ones are quickly seen; only without them characters are looked at."""
    ascii_letters = ((data | 0x20) >= 97) & ((data | 0x20) <= 122)
    return bool(ascii_letters.any()) or any(c.isalpha() for c in data.tobytes().decode())


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_spans`` to every document, reading its text only.

    The other columns stay, or those of ``keep``.

    ``lang_pred`` is the language with the most letters, ``lang_score`` its share of them (0 to 1),
    and ``lang_spans`` lists the stretches of words in one language. A null text, one without a
    letter, and any text under a model that has learned nothing is ``und`` with score 0. Columns of
    these names are replaced.
    """
    added = ("lang_pred", "lang_score", "lang_spans")
    kept = [c for c in (docs.columns if keep is None else keep) if c not in added]
    read = docs.select(*[F.col(f"`{c}`") for c in kept], *([] if text in kept else [F.col(text)]))
    fields = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept]
    schema = ", ".join([*fields, "lang_pred string, lang_score double", f"lang_spans {SPANS}"])
    return read.mapInArrow(_predict(model, read.columns.index(text), len(kept)), schema)
