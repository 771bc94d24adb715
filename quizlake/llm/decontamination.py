"""Finds passages of benchmark items in documents with a Wu-Manber search over words.

Every run of ten words of an item is a pattern. A table tells for each pair of words how far the
search can jump without missing a pattern that ends there; only where the jump is 0 are the
patterns with that ending compared, word by word. Items with fewer words are one pattern each and
are searched for in a pass of their length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlake.llm.words import ALPHANUMERIC, Words, hash_spans, map_texts, mixed, per_text, split_words

WINDOW = 10
#: Bytes of benchmark text whose patterns a task holds at once; more take further passes.
BLOCK_BYTES = 16 << 20
#: Bits of the jump table, and words of a text that one cursor covers.
TABLE_BITS, STRETCH = 20, 256
LOW = np.uint64((1 << TABLE_BITS) - 1)


def sequence_hash(words: np.ndarray) -> np.ndarray:
    """One hash for each row of word hashes."""
    joined = np.zeros(len(words), np.uint64)
    for column in words.T:
        joined = mixed(joined * np.uint64(0x9E3779B97F4A7C15) + column)
    return joined


@dataclass
class Patterns:
    """Patterns of one length, sorted by their hash: word hashes, jump table, and items of each."""

    words: np.ndarray
    hashes: np.ndarray
    jumps: np.ndarray
    items: list[list[int]]

    @property
    def length(self) -> int:
        return self.words.shape[1]

    @property
    def block(self) -> int:
        return min(2, self.length)


def build_patterns(items: list[tuple[int | None, str | None]], window: int = WINDOW, least: int = 1) -> list[Patterns]:
    """Patterns of the items, one group for each length; items of fewer than ``least`` words have none."""
    words = split_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
    hashes, counts = words.hashes(), words.counts()
    groups = []
    for length in sorted(set(np.minimum(counts[counts >= least], window).tolist())):
        owners: dict[bytes, set] = {}
        for i in np.flatnonzero(np.minimum(counts, window) == length):
            own = hashes[words.offsets[i] : words.offsets[i + 1]]
            for run in np.lib.stride_tricks.sliding_window_view(own, length):
                owners.setdefault(run.tobytes(), set()).add(items[i][0])
        rows = np.frombuffer(b"".join(owners), np.uint64).reshape(-1, length)
        keys = sequence_hash(rows)
        order, names = np.argsort(keys), list(owners.values())
        block = min(2, length)
        jumps = np.full(1 << TABLE_BITS, length - block + 1, np.uint8)
        for end in range(block, length + 1):
            at = sequence_hash(rows[:, end - block : end]) & LOW
            jumps[at] = np.minimum(jumps[at], length - end)
        groups.append(Patterns(rows[order], keys[order], jumps, [sorted(x for x in names[i] if x is not None) for i in order]))
    return groups


def candidates(words: Words, patterns: Patterns) -> np.ndarray:
    """Word positions at which a pattern may end: the cursors of all texts jump on together."""
    last = words.offsets[1:]
    first = words.offsets[:-1] + patterns.length - 1
    cursors = np.maximum(-(-(last - first) // STRETCH), 0)
    text = np.repeat(np.arange(len(first)), cursors)
    at = first[text] + STRETCH * (np.arange(len(text)) - np.repeat(np.cumsum(cursors) - cursors, cursors))
    limit = np.minimum(at + STRETCH, last[text])
    found = [np.zeros(0, np.int64)]
    while len(at):
        block = at[:, None] + np.arange(1 - patterns.block, 1)
        hashes = hash_spans(words.data, words.starts[block].ravel(), words.ends[block].ravel())
        jump = patterns.jumps[sequence_hash(hashes.reshape(block.shape)) & LOW].astype(np.int64)
        found.append(at[jump == 0])
        at = at + np.maximum(jump, 1)
        going = at < limit
        at, limit = at[going], limit[going]
    return np.concatenate(found)


def occurrences(words: Words, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """First word of each occurrence, and its pattern."""
    ends = candidates(words, patterns)
    run = ends[:, None] + np.arange(1 - patterns.length, 1)
    hashes = hash_spans(words.data, words.starts[run].ravel(), words.ends[run].ravel()).reshape(run.shape)
    place = np.minimum(np.searchsorted(patterns.hashes, sequence_hash(hashes)), len(patterns.hashes) - 1)
    same = (patterns.words[place] == hashes).all(axis=1)
    return run[same, 0], place[same]


def find_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
    block_bytes: int = BLOCK_BYTES, least_words: int = 1,
) -> DataFrame:
    """``documents`` with the benchmark passages found in each whole text.

    Adds ``n_words``, ``hit_runs`` (first word and word after the last, in turn, of each stretch
    inside occurrences), ``n_hit`` (words in them) and ``items`` (distinct ids of items found).
    Null and empty texts have no words; items without an id count as hits but are not named;
    without items nothing is found. Items of fewer than ``least_words`` words are not searched for: so
    few words also occur in texts that never saw the item. A benchmark beyond ``block_bytes`` is searched for in several
    passes, between which the documents are checkpointed, so a task holds one block at a time.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col(item).cast("long").alias("item"), F.col(item_text).alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    out = documents.withColumns({"hit_runs": F.array().cast("array<long>"), "items": F.array().cast("array<long>")})
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast(build_patterns([tuple(row) for row in part.collect()], least=least_words))

        def compute(rows: pa.RecordBatch, shared=shared) -> list:
            words = split_words(rows[text], ALPHANUMERIC)
            depth = np.zeros(len(words.starts) + 1, np.int64)
            before = rows["hit_runs"].to_pylist()
            for base, runs in zip(words.offsets, before):
                np.add.at(depth, base + np.array(runs[::2], np.int64), 1)
                np.add.at(depth, base + np.array(runs[1::2], np.int64), -1)
            named = [set(x) for x in rows["items"].to_pylist()]
            for patterns in shared.value:
                first, which = occurrences(words, patterns)
                np.add.at(depth, first, 1)
                np.add.at(depth, first + patterns.length, -1)
                owner = np.searchsorted(words.offsets, first, "right") - 1
                for i, j in np.unique(np.stack([owner, which], 1), axis=0).tolist():
                    named[i].update(patterns.items[j])
            hit = np.cumsum(depth)[:-1] > 0
            return [words.counts(), stretches(hit, words.offsets), per_text(hit, words.offsets),
                    pa.array([sorted(x) for x in named], pa.list_(pa.int64()))]

        fields = {"n_words": "long", "hit_runs": "array<long>", "n_hit": "long", "items": "array<long>"}
        out = map_texts(out, text, fields, compute)
        if block < blocks - 1:
            out = out.checkpoint()
    return out


def stretches(hit: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Starts and ends, in turn, of the runs of marked words of each text, counted within the text."""
    lead, tail = hit.copy(), hit.copy()
    lead[1:] &= ~hit[:-1]
    tail[:-1] &= ~hit[1:]
    first = np.unique(offsets[:-1][np.diff(offsets) > 0])
    lead[first] = hit[first]
    tail[first[1:] - 1] = hit[first[1:] - 1]
    starts, ends = np.flatnonzero(lead), np.flatnonzero(tail) + 1
    owner = np.searchsorted(offsets, starts, "right") - 1
    bounds = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(offsets) - 1) * 2)])
    values = (np.stack([starts, ends], 1) - offsets[owner][:, None]).ravel()
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, pa.int64()))
