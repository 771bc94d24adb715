"""Quality rules: counts over whole texts, and distance from what a language usually looks like.

Each text is described by the shares of nine kinds of characters and by the shares of common words
of its language. The reference of a language is the median of these shares over all its documents.
A text is dropped when its Jensen-Shannon distance from the reference is large; texts with few
characters or words are not judged by a histogram that they can't fill.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlake.llm.words import CASED, SPACED, Words, hash_spans, map_texts, mixed, per_text, slices, split_words, text_bytes

#: Common words whose shares are compared, and the languages that have a reference of their own.
COMMON_WORDS = {
    "en": "the of and to in a is that for it was on as with be by this are from or an at not have he you his they we",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er",
    "fr": "de la le et les des en un du une que est pour qui dans par sur au plus pas ce il avec sont se ou",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero sus le",
}
SYMBOLS = b"#*$%&|<>"
#: Kinds of characters beside that of all others (letters outside ASCII among them).
KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\r\x0b\x0c",
         b".,", b"!?", b";:'\"()-", SYMBOLS)
#: A text is judged by a histogram only from so many characters or words.
MIN_CHARS, MIN_WORDS = 200, 50
#: Levels of a share (of its square root) that medians tell apart.
LEVELS = 400
#: Largest Jensen-Shannon distances (0 to 1) from the reference of the language.
MAX_CHAR_DISTANCE, MAX_WORD_DISTANCE = 0.17, 0.5

KIND_OF_BYTE = np.full(256, len(KINDS))
for number, characters in enumerate(KINDS):
    KIND_OF_BYTE[np.frombuffer(characters, np.uint8)] = number
SYMBOL_BYTES = np.isin(np.arange(256), np.frombuffer(SYMBOLS, np.uint8))
LANGUAGES = [*COMMON_WORDS, "other"]
VOCABULARY = np.unique(split_words(pa.array([" ".join(COMMON_WORDS.values())])).hashes())


def repeated(keys: np.ndarray) -> np.ndarray:
    """Marks the values that occur twice or more."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    marks = np.zeros(len(keys), bool)
    marks[order[1:][same]] = True
    marks[order[:-1][same]] = True
    return marks


def text_counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text."""
    data, offsets = text_bytes(texts)
    first_bytes = (data & 0xC0) != 0x80
    counts = {
        "n_words": words.counts(),
        "word_chars": per_text(first_bytes & (words.data != 32), offsets),
        "n_symbols": per_text(SYMBOL_BYTES[data], offsets),
    }
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    text = np.sort(np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, "right") - 1]))
    ends = np.append(starts[1:] - 1, len(data))
    last = np.append(text[1:] != text[:-1], True)
    ends[last] = offsets[text[last] + 1]
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends, text = starts[filled], ends[filled], text[filled]
    keys = mixed(hash_spans(data, starts, ends) + text.astype(np.uint64))
    earlier = np.ones(len(keys), bool)
    earlier[np.unique(keys, return_index=True)[1]] = False
    counts["n_dup_lines"] = np.bincount(text[earlier], minlength=len(texts))

    hashes, owner = words.hashes(), words.text_of_word()
    inside = np.zeros(len(hashes) + 1, np.int64)
    if len(hashes) >= 5:
        whole = np.flatnonzero(owner[:-4] == owner[4:])
        joined = owner[whole].astype(np.uint64)
        for step in range(5):
            joined = mixed(joined * np.uint64(0x9E3779B97F4A7C15) + hashes[whole + step])
        again = whole[repeated(joined)]
        np.add.at(inside, again, 1)
        np.add.at(inside, again + 5, -1)
    counts["n_repeat_words"] = per_text(np.cumsum(inside)[:-1] > 0, words.offsets)
    return counts


def histograms(texts: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Characters of each kind, and each common word (others last), of each text."""
    data, offsets = text_bytes(texts)
    size, kinds, vocabulary = len(texts), len(KINDS) + 1, len(VOCABULARY) + 1
    first_bytes = np.flatnonzero((data & 0xC0) != 0x80)
    owner = np.repeat(np.arange(size), np.diff(offsets))[first_bytes]
    chars = np.bincount(owner * kinds + KIND_OF_BYTE[data[first_bytes]], minlength=size * kinds)
    hashes = hash_spans(SPACED[data], words.starts, words.ends)
    place = np.minimum(np.searchsorted(VOCABULARY, hashes), len(VOCABULARY) - 1)
    place[VOCABULARY[place] != hashes] = len(VOCABULARY)
    common = np.bincount(words.text_of_word() * vocabulary + place, minlength=size * vocabulary)
    return chars.reshape(size, kinds), common.reshape(size, vocabulary)


def shares(counts: np.ndarray) -> np.ndarray:
    total = counts.sum(axis=-1, keepdims=True)
    return counts / np.where(total > 0, total, 1)


def distances(counts: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row of counts from its reference, 0 to 1."""
    p = shares(counts)
    middle = (p + references) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = [np.where(x > 0, x * np.log2(x / middle), 0).sum(axis=1) for x in (p, references)]
    return np.sqrt(np.clip((parts[0] + parts[1]) / 2, 0, 1))


def language_numbers(lang: pa.Array) -> np.ndarray:
    known = {name: number for number, name in enumerate(LANGUAGES)}
    return np.array([known.get(name, len(LANGUAGES) - 1) for name in lang.to_pylist()], np.int64)


def language_references(documents: DataFrame, text: str = "text", lang: str = "lang") -> tuple[np.ndarray, np.ndarray]:
    """Median shares of character kinds and of common words per language, over all texts long enough.

    A row for each of ``LANGUAGES``; one without texts gets the medians of all languages. Medians
    come from counts of texts per level of a share, so tasks hand over counts, never texts.
    """
    kinds = len(KINDS) + 1
    shape = len(LANGUAGES), kinds + len(VOCABULARY) + 1, LEVELS + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(shape, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                number = language_numbers(part["lang"])
                chars, common = histograms(part["text"], split_words(part["text"], CASED))
                for counts, least, first in ((chars, MIN_CHARS, 0), (common, MIN_WORDS, kinds)):
                    enough = counts.sum(axis=1) >= least
                    level = np.rint(np.sqrt(shares(counts[enough])) * LEVELS).astype(np.int64)
                    np.add.at(seen, (number[enough][:, None], first + np.arange(counts.shape[1]), level), 1)
        where = np.nonzero(seen)
        yield pa.RecordBatch.from_arrays(
            [*map(pa.array, where), pa.array(seen[where])], ["number", "place", "level", "texts"])

    rows = documents.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))
    texts = rows.mapInArrow(run, "number long, place long, level long, texts long")
    seen = np.zeros(shape, np.int64)
    for number, place, level, count in texts.groupBy("number", "place", "level").agg(F.sum("texts")).collect():
        seen[number, place, level] = count
    seen[seen.sum(axis=2).min(axis=1) == 0] = seen.sum(axis=0)
    below = np.cumsum(seen, axis=2)
    medians = ((2 * below >= below[:, :, -1:]).argmax(axis=2) / LEVELS) ** 2
    return shares(medians[:, :kinds]), shares(medians[:, kinds:])


def judge_quality(documents: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``documents`` with counts over each whole text, its distances and the verdict ``kept``.

    ``base_failed``: fewer than ten words, or over a fifth of the words in repeated runs of five.
    Otherwise a text is kept if its histograms are near those of its language. Null and empty
    texts have no words, so they fail; a null or unknown language counts as one of its own.
    """
    char_reference, word_reference = language_references(documents, text, lang)

    def compute(rows: pa.RecordBatch) -> list:
        words = split_words(rows[text], CASED)
        counts = text_counts(rows[text], words)
        chars, common = histograms(rows[text], words)
        number = language_numbers(rows[lang])
        char_distance, word_distance = distances(chars, char_reference[number]), distances(common, word_reference[number])
        failed = (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])
        far = (chars.sum(axis=1) >= MIN_CHARS) & (char_distance > MAX_CHAR_DISTANCE)
        far |= (counts["n_words"] >= MIN_WORDS) & (word_distance > MAX_WORD_DISTANCE)
        return [*counts.values(), char_distance, word_distance, failed, ~failed & ~far]

    fields = dict.fromkeys(["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"], "long")
    fields |= {"char_distance": "double", "word_distance": "double", "base_failed": "boolean", "kept": "boolean"}
    return map_texts(documents, text, fields, compute)
