"""Finds stretches of a text that repeat themselves word by word.

Words are taken as if they were appended one at a time. Each completed block of 1, 2, 4, 8, ...
words has a catcher, which waits for the block's content to come again at a distance of twice to
four times its length: every square (a word sequence twice in a row) whose half is that long holds
such a block. Each appended word completes one window for each length, which at most two catchers
compare with their block. A caught square grows by comparing suffixes on both sides, in jumps of the
same block lengths, and squares that grow into the same stretch are one run.

All texts of an Arrow batch are appended at once, as the steps of one length don't depend on each
other; the work for each word grows with the logarithm of the longest text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlake.llm.words import CASED, FACTOR_A, Words, map_texts, mixed, split_words

#: Words that a run has at least.
LEAST = 12
RUN = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])


def windows(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """A hash of the 1, 2, 4, ... words from each place on, up to a quarter of ``longest`` words."""
    levels = [words]
    while 4 << len(levels) <= longest + 2:
        half, later = 1 << len(levels) - 1, np.zeros_like(words)
        later[:-half] = levels[-1][half:]
        levels.append(mixed(levels[-1] * FACTOR_A + later))
    return levels


def catch(window: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``size`` words that come again after 2 * size - 1 to 4 * size - 2 words, and after how many."""
    waiting = np.repeat(window[::size], size)
    blocks, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for nearest in (2 * size - 1, 3 * size - 1):
        if nearest < len(window):
            ends = np.flatnonzero(window[nearest:] == waiting[: len(window) - nearest])
            blocks.append(ends // size * size)
            periods.append(ends + nearest - blocks[-1])
    block, period = np.concatenate(blocks), np.concatenate(periods)
    # Neighbouring blocks with one period lie in the same stretch; the first of them is enough.
    order = np.lexsort([block, period])
    block, period = block[order], period[order]
    first = np.ones(len(block), bool)
    first[1:] = (np.diff(block) != size) | (np.diff(period) != 0)
    return block[first], period[first]


def reach(levels: list[np.ndarray], left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
    """How many words are equal from ``left`` and ``right`` on (step 1), or before them (step -1)."""
    total, size = np.zeros(len(left), np.int64), len(levels[0])
    for level in range(len(levels) - 1, -1, -1):
        length, going = 1 << level, np.arange(len(left))
        while len(going):
            at = total[going] if step > 0 else -total[going] - length
            one, other = left[going] + at, right[going] + at
            inside = (one >= 0) & (other < size)
            equal = inside & (levels[level][np.where(inside, one, 0)] == levels[level][np.where(inside, other, 0)])
            going = going[equal]
            total[going] += length
            if level < len(levels) - 1:
                break
    return total


def find_runs(words: Words, least: int = LEAST) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word, length and smallest period of every run, in order of text, start and period.

    A run has at least ``least`` words and twice its period, and no longer stretch has that period.
    """
    # A mark of its own after each text, so that no two windows across a border are equal.
    texts = len(words.offsets) - 1
    marks = mixed(np.arange(1, texts + 1, dtype=np.uint64) * FACTOR_A)
    appended = np.insert(words.hashes(), words.offsets[1:], marks)
    levels = windows(appended, int(words.counts().max(initial=0)))
    found = []
    for level, window in enumerate(levels):
        block, period = catch(window, 1 << level)
        before = reach(levels, block, block + period, -1)
        length = before + reach(levels, block, block + period, 1) + period
        runs = length >= np.maximum(least, 2 * period)
        found.append(np.stack([(block - before)[runs], length[runs], period[runs]]))
    start, length, period = np.concatenate(found, axis=1)
    # A stretch is also caught with multiples of its period; the smallest one counts.
    order = np.lexsort([period, length, start])
    start, length, period = start[order], length[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (np.diff(start) != 0) | (np.diff(length) != 0)
    start, length, period = start[new], length[new], period[new]
    begins = words.offsets[:-1] + np.arange(texts)
    text = np.searchsorted(begins, start, "right") - 1
    order = np.lexsort([period, start, text])
    return text[order], (start - begins[text])[order], length[order], period[order]


def collapse(words: Words, text: np.ndarray, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> pa.Array:
    """Each text's words joined by blanks, without those after the first period of a run."""
    change = np.zeros(len(words.starts) + 1, np.int64)
    first = words.offsets[text] + start
    np.add.at(change, first + period, 1)
    np.add.at(change, first + length, -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    owner = np.searchsorted(words.offsets, kept, "right") - 1
    # The separator behind a word stays, too, unless it is the last of its text.
    more = np.append(owner[1:] == owner[:-1], False)[: len(kept)]
    size = words.ends[kept] - words.starts[kept] + more
    stays = np.zeros(len(words.data) + 1, np.int8)
    stays[words.starts[kept]] += 1
    np.subtract.at(stays, words.starts[kept] + size, 1)
    data = words.data[np.cumsum(stays[:-1], dtype=np.int8) > 0]
    sizes = np.bincount(owner, size, len(words.offsets) - 1).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())]
    return pa.Array.from_buffers(pa.large_string(), len(sizes), buffers).cast(pa.string())


def find_periodic_runs(documents: DataFrame, text: str = "text", least: int = LEAST) -> DataFrame:
    """``documents`` with ``runs`` (start, length and period, in words) and the ``collapsed`` text.

    Words are compared as they are written. ``collapsed`` keeps the first period of each run and joins
    words by one blank. Null, empty and blank texts have no runs and an empty ``collapsed``; repeated
    rows are handled each on its own; columns named ``runs`` or ``collapsed`` are replaced. A task holds
    about 2 MB of text at once, or one longer text, with 8 bytes for each word and power of two.
    """

    def compute(batch: pa.RecordBatch) -> list:
        words = split_words(batch[text], CASED)
        owner, *runs = find_runs(words, least)
        offsets = np.searchsorted(owner, np.arange(len(batch) + 1)).astype(np.int32)
        lists = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(x) for x in runs], fields=list(RUN)))
        return [lists, collapse(words, owner, *runs)]

    fields = {"runs": "array<struct<start:long,length:long,period:long>>", "collapsed": "string"}
    return map_texts(documents, text, fields, compute)


def run_digests(found: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """One row per document of :func:`find_periodic_runs`: its longest run, and checksums of all runs and of the collapsed text."""
    longest = F.element_at(F.array_sort(F.transform("runs", lambda run: F.struct(
        (-run["length"]).alias("shorter"), run["start"].alias("start"), run["period"].alias("period")))), 1)
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    rows = found.withColumn("longest", F.when(F.size("runs") > 0, longest))
    length, period = -F.col("longest.shorter"), F.col("longest.period")
    return rows.select(
        doc_id, F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
