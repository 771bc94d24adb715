"""Words of whole texts as arrays, batch by batch.

Helpers for code that runs inside Spark tasks on Arrow batches: the bytes of many texts lie in
one array, words are spans of it, and a word is compared by a 64-bit hash of its bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Bytes of text handled at once; bounds the arrays that a task holds beside its batch.
SLICE_BYTES = 2 << 20
#: Words longer than this many bytes are hashed one by one.
LONG_WORD = 512

FACTOR_A, FACTOR_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
HALF, LATE = np.uint64(32), np.uint64(29)
#: Masks that keep the first n bytes of an 8-byte little-endian word.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def translation(keep: bytes | None = None) -> np.ndarray:
    """Byte table that lower-cases A-Z and turns separators into blanks.

    Without ``keep`` the separators are the blank and the control characters 9 to 13; with it,
    every ASCII character outside ``keep``. Bytes of other characters always belong to words.
    """
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    if keep is None:
        table[9:14] = 32
    else:
        inside = np.zeros(256, bool)
        inside[np.frombuffer(keep.lower() + keep.upper(), np.uint8)] = True
        inside[128:] = True
        table[~inside] = 32
    return table


SPACED = translation()
#: As SPACED, with letters as they are.
CASED = np.where(SPACED == 32, 32, np.arange(256)).astype(np.uint8)
ALPHANUMERIC = translation(b"0123456789abcdefghijklmnopqrstuvwxyz")


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit integers over the whole word."""
    x = (x ^ (x >> HALF)) * FACTOR_B
    x = (x ^ (x >> LATE)) * FACTOR_A
    return x ^ (x >> HALF)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, eight bytes of all spans at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded, 0, (1,))
    left = ends - starts
    hashes = mixed(left.astype(np.uint64) * FACTOR_A + np.uint64(seed))
    long = np.flatnonzero(left > LONG_WORD)
    at, which = starts, np.arange(len(starts))
    if len(long):
        which = np.flatnonzero(left <= LONG_WORD)
        at, left = at[which], left[which]
    while len(which):
        chunk = eight[at] & FIRST_BYTES[np.minimum(left, 8)]
        hashes[which] = mixed(hashes[which] * FACTOR_B + chunk)
        more = np.flatnonzero(left > 8)
        which, at, left = which[more], at[more] + 8, left[more] - 8
    for i in long:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]].tobytes(), seed)
    return hashes


@dataclass
class Words:
    """Words of consecutive texts: text i has those from offsets[i] to offsets[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch with about ``limit`` bytes of text each (one row at least)."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    group = (np.cumsum(sizes) - sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts one after another, and where each text starts (null: empty)."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, table: np.ndarray = SPACED) -> Words:
    """Words of each text after translating its bytes by ``table``; null and blank texts have none."""
    data, offsets = text_bytes(texts)
    data = table[data]
    inside = data != 32
    first = np.unique(offsets[:-1][np.diff(offsets) > 0])
    lead, tail = inside.copy(), inside.copy()
    lead[1:] &= ~inside[:-1]
    tail[:-1] &= ~inside[1:]
    lead[first] = inside[first]
    tail[first[1:] - 1] = inside[first[1:] - 1]
    starts = np.flatnonzero(lead)
    return Words(data, starts, np.flatnonzero(tail) + 1, np.searchsorted(starts, offsets))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the text of each.

    A text with fewer words has one shingle, its whole word sequence; one without words has none.
    """
    hashes, counts = words.hashes(), words.counts()
    own = np.where(counts == 0, 0, np.maximum(counts - size + 1, 1))
    text = np.repeat(np.arange(len(counts)), own)
    at = words.offsets[text] + np.arange(len(text)) - np.repeat(np.cumsum(own) - own, own)
    end = words.offsets[text + 1]
    hashes = np.append(hashes, np.uint64(0))
    joined = np.zeros(len(text), np.uint64)
    for step in range(size):
        there = np.where(at + step < end, at + step, len(hashes) - 1) if step else at
        joined = mixed(joined * FACTOR_A + hashes[there] + np.uint64(step))
    return joined, text


def map_texts(
    df: DataFrame, text: str, fields: dict[str, str], compute: Callable[[pa.RecordBatch], list]
) -> DataFrame:
    """``df`` with columns computed from the whole texts of column ``text``, in one narrow pass.

    ``compute`` gets an Arrow batch of some rows and returns one array for each of ``fields``
    (name: Spark type). Columns of ``df`` with such a name are replaced.
    """
    others = [name for name in df.columns if name not in fields]
    schema = T.StructType([df.schema[name] for name in others])
    for name, kind in fields.items():
        schema = schema.add(name, T.DataType.fromDDL(kind))
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                made = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(part)]
                yield pa.RecordBatch.from_arrays([*(part[name] for name in others), *made], names)

    return df.mapInArrow(run, schema)


def per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``marks`` from each offset to the next."""
    sums = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]
