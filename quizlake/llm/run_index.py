"""Removes passages that earlier documents hold, found with run-length compressed text indexes.

Every 50-byte string is filed under the smallest hash of the 16-byte strings inside it, so equal
strings have one key and neighbours mostly share theirs: a document is cut into stretches of equal
key. Only stretches whose key occurs in several documents are looked at. Those of one key range
are gathered in a task, each distinct stretch once, and indexed: their Burrows-Wheeler transform
is kept as runs, with the place of each stretch's end as a sample. Walking each stretch backwards
through the index gives for each of its strings the first document that holds it.

A key with very many stretches, such as that of a line with other text around it in each document,
is not gathered: its strings are dealt over all tasks by a hash of their own and matched by it.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlake.llm.words import FACTOR_A, FACTOR_B, HALF, hash_spans, slices, text_bytes

#: Bytes of a string that counts as repeated, and of the strings inside whose hash files it.
LENGTH, INNER = 50, 16
#: Strings of a stretch at most, and bytes that one index covers (unless one key has more).
STRETCH, INDEX_BYTES = 200, 1 << 18
#: Stretches of one key that are gathered in a task; with more, its strings are dealt out.
GATHERED = 1 << 14
#: Bytes of text in a chunk, and spans hashed at once. A task takes up to about 100 times the text of its chunk.
CHUNK_BYTES, HASHED = 8 << 20, 1 << 19
SPREAD = np.uint32(0x9E3779B1)
#: Stands after each indexed stretch; no UTF-8 text holds this byte.
BREAK = 255
#: Marks keys whose strings are dealt out.
CROWDED = 2
NOBODY = np.iinfo(np.int64).max


def stretches(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes and offsets of a chunk's texts; start, number of strings and key of each stretch."""
    parts, found, base = [], [], 0
    for batch in chunk.to_batches():
        for part in slices(batch, "text", 1 << 20):
            data, offsets = text_bytes(part["text"])
            parts.append((data, offsets + base))
            if len(data) >= LENGTH:
                starts, counts, keys = cut(data, offsets)
                found.append((starts + base, counts, keys))
            base += len(data)
    data = np.concatenate([x[0] for x in parts])
    offsets = np.concatenate([[0], *(x[1][1:] for x in parts)])
    empty = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)
    return data, offsets, *(np.concatenate(x) for x in zip(empty, *found))


def cut(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded, 0, (1,))
    size = len(data) - INNER + 1
    hashes = (eight[:size] * FACTOR_A + eight[INNER - 8 : INNER - 8 + size]) * FACTOR_B
    least = ((hashes ^ (hashes >> HALF)) * FACTOR_A >> HALF).astype(np.uint32)
    wide = 1
    while 2 * wide <= LENGTH - INNER + 1:
        least, wide = np.minimum(least[:-wide], least[wide:]), 2 * wide
    if rest := LENGTH - INNER + 1 - wide:
        least = np.minimum(least[:-rest], least[rest:])
    # Strings must lie inside one text: those that start in the last 49 bytes of a text do not.
    border = np.zeros(len(least) + LENGTH, np.int8)
    np.add.at(border, np.maximum(offsets[1:] - LENGTH + 1, offsets[:-1]), 1)
    np.add.at(border, offsets[1:], -1)
    inside = np.cumsum(border, dtype=np.int8)[: len(least)] == 0
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
    new[offsets[offsets < len(new)]] = True
    starts = np.flatnonzero(new)
    counts = np.diff(np.append(starts, len(least)))
    kept = inside[starts]
    starts, counts = starts[kept], counts[kept]
    pieces = -(-counts // STRETCH)
    step = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts, counts = np.repeat(starts, pieces) + step * STRETCH, np.repeat(counts, pieces) - step * STRETCH
    # Smallest hashes are small numbers; an odd factor spreads them over all key ranges.
    return starts, np.minimum(counts, STRETCH), least[starts] * SPREAD


def send_keys(buckets: int):
    """Sends the distinct keys of a chunk to their buckets, each with a byte about its stretches.

    The lowest bit tells whether several documents have the key; the others hold the number of
    its stretches as a power of two, rounded up.
    """

    def run(chunk: pa.Table) -> pa.Table:
        _, offsets, starts, _, keys = stretches(chunk)
        text = np.searchsorted(offsets, starts, "right") - 1
        order = np.lexsort((text, keys))
        keys, text = keys[order], text[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))[: len(keys)]
        last = np.append(first[1:], len(keys))[: len(first)] - 1
        power = np.ceil(np.log2(last - first + 1)).astype(np.uint8)
        return packed(buckets, chunk, keys[first], {"keys": keys[first], "spread": 2 * power + (text[first] != text[last])})

    return run


def packed(buckets: int, chunk: pa.Table, keys: np.ndarray, columns: dict[str, np.ndarray], **more: list[bytes]) -> pa.Table:
    """One row for each bucket with its range of the arrays, which are ordered by key."""
    cuts = np.searchsorted(keys, np.array([(i << 32) // buckets for i in range(1, buckets)], np.uint32))
    rows = {"bucket": pa.array(range(buckets), pa.int32()), "chunk": pa.array([chunk["chunk"][0].as_py()] * buckets, pa.int32())}
    return pa.table(rows | {name: pa.array([x.tobytes() for x in np.split(value, cuts)], pa.binary()) for name, value in columns.items()})


def unpacked(table: pa.Table, name: str, kind) -> list[np.ndarray]:
    return [np.frombuffer(x, kind) for x in table[name].to_pylist()]


def find_shared(gathered: int):
    """Tells each chunk which of its keys are in one document, are shared, or are CROWDED."""

    def run(bucket: pa.Table) -> pa.Table:
        sent, spread = unpacked(bucket, "keys", np.uint32), np.concatenate(unpacked(bucket, "spread", np.uint8))
        values, place, seen = np.unique(np.concatenate(sent), return_inverse=True, return_counts=True)
        shared = (seen > 1).astype(np.uint8)
        shared[place[spread % 2 == 1]] = 1
        shared[(shared == 1) & (np.bincount(place, 2.0 ** (spread // 2), len(values)) > gathered)] = CROWDED
        cuts = np.cumsum([len(x) for x in sent])[:-1]
        return pa.table({"chunk": bucket["chunk"], "bucket": bucket["bucket"],
                         "shared": pa.array([x.tobytes() for x in np.split(shared[place], cuts)], pa.binary())})

    return run


def joined_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of many spans one after another."""
    ends = np.cumsum(sizes)
    return data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


def content(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Two independent 64-bit hashes of each span; spans that agree in both have the same bytes."""
    parts = range(0, len(starts), HASHED) or [0]
    return [np.concatenate([hash_spans(data, starts[i : i + HASHED], ends[i : i + HASHED], seed) for i in parts]) for seed in (0, 1)]


def distinct(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place of each distinct row, in ascending order of the rows, and which of them each row is."""
    order = np.lexsort(columns[::-1])
    new = np.arange(len(order)) == 0
    for column in columns:
        new[1:] |= column[order[1:]] != column[order[:-1]]
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    return order[new], which


@dataclass
class Shared:
    """What a chunk has to ask about: its stretches with shared keys, and the strings of crowded keys.

    ``first`` and ``place`` tell the distinct stretches, ordered by key, and which of them each
    stretch is; ``first_string`` and ``string_place`` tell the same of the strings, ordered by hash.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    keys: np.ndarray
    first: np.ndarray
    place: np.ndarray
    strings: np.ndarray
    hashes: list[np.ndarray]
    first_string: np.ndarray
    string_place: np.ndarray

    def first_documents(self, numbers: np.ndarray, starts: np.ndarray, place: np.ndarray, size: int) -> np.ndarray:
        """The smallest of the chunk's documents that has each distinct stretch or string."""
        owner = np.full(size, NOBODY)
        np.minimum.at(owner, place, numbers[np.searchsorted(self.offsets, starts, "right") - 1])
        return owner


def each_string(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Where each string of the stretches starts."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def shared_parts(chunk: pa.Table, answered: pa.Table) -> Shared:
    data, offsets, starts, counts, keys = stretches(chunk)
    flags = np.frombuffer(b"".join(answered.sort_by("bucket")["shared"].to_pylist()), np.uint8)
    flags = flags[np.unique(keys, return_inverse=True)[1]]
    strings = each_string(starts[flags == CROWDED], counts[flags == CROWDED])
    hashes = content(data, strings, strings + LENGTH)
    starts, counts, keys = starts[flags == 1], counts[flags == 1], keys[flags == 1]
    return Shared(data, offsets, starts, counts, keys, *distinct(keys, *content(data, starts, starts + counts + LENGTH - 1)),
                  strings, hashes, *distinct(*hashes))


def document_numbers(chunk: pa.Table) -> np.ndarray:
    """Ids by which documents are ordered; those without come last."""
    return chunk["doc_id"].combine_chunks().fill_null(NOBODY).to_numpy()


def send_stretches(buckets: int):
    """Sends each distinct shared stretch of a chunk to its bucket, with the first document that has it."""

    def run(chunk: pa.Table, answered: pa.Table) -> pa.Table:
        own, numbers = shared_parts(chunk, answered), document_numbers(chunk)
        first, owner = own.first, own.first_documents(numbers, own.starts, own.place, len(own.first))
        keys, sizes = own.keys[first], own.counts[first] + LENGTH - 1
        rows = packed(buckets, chunk, keys, {"keys": keys, "counts": own.counts[first].astype(np.uint8), "owners": owner})
        cuts = np.cumsum([len(x) for x in rows["counts"].to_pylist()])
        spelled, at = joined_spans(own.data, own.starts[first], sizes), np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], cuts])]
        rows = rows.append_column("bytes", pa.array([spelled[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary()))
        high, low = (x[own.first_string] for x in own.hashes)
        owner = own.first_documents(numbers, own.strings, own.string_place, len(high))
        dealt = packed(buckets, chunk, (high >> HALF).astype(np.uint32), {"high": high, "low": low, "string_owners": owner})
        for name in dealt.column_names[2:]:
            rows = rows.append_column(name, dealt[name])
        return rows

    return run


def ranks(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    ordered, rank = keys[order], np.empty(len(keys), np.uint64)
    rank[order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
    return rank


def side_by_side(rank: np.ndarray, steps: tuple[int, ...]) -> np.ndarray:
    """One number for the rank at each place and those ``steps`` further on; the last one goes on for ever."""
    key, bits = rank, np.uint64(64 // (len(steps) + 1))
    for step in steps:
        key = (key << bits) | np.append(rank[step:], np.full(step, rank[-1]))
    return key


def first_owners(texts: np.ndarray, sizes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For each 50-byte string of each text, in order, the smallest owner of a text that has it.

    ``texts`` holds the texts one after another, each followed by BREAK, which ``sizes`` count.
    """
    size, ends = len(texts), np.cumsum(sizes)
    padded = np.concatenate([texts, np.full(LENGTH + 8, BREAK, np.uint8)])
    # Rank all suffixes by their first 8, 24 and then 50 bytes, or by 8, 16, 32 and 50 if three ranks don't fit into a number.
    rank = ranks(np.ndarray((size + LENGTH,), ">u8", padded, 0, (1,)).astype(np.uint64))
    *longer, whole = [(8, 16), (24, LENGTH - 24)] if len(rank) < 1 << 21 else [(8,), (16,), (LENGTH - 32,)]
    for steps in longer:
        rank = ranks(side_by_side(rank, steps))
    rank = side_by_side(rank, whole)
    order = np.argsort(rank[:size])
    same = rank[order]
    classes = np.flatnonzero(np.append(True, same[1:] != same[:-1]))
    class_of = np.repeat(np.arange(len(classes)), np.diff(np.append(classes, size)))
    # Who first has the string that starts at each place (nobody where it would leave the text).
    strings = sizes - LENGTH
    holder = np.full(size, NOBODY)
    at = np.arange(strings.sum()) + np.repeat(ends - sizes - np.cumsum(strings) + strings, strings)
    holder[at] = np.repeat(owners, strings)
    holder = np.minimum.reduceat(holder[order], classes)

    # The transform as runs, ordered by letter: start of each run, and equal letters before it.
    before = texts[order - 1].astype(np.int64)
    runs = np.flatnonzero(np.append(True, before[1:] != before[:-1]))
    letters, lengths = before[runs], np.diff(np.append(runs, size))
    by_letter = np.argsort(letters, kind="stable")
    letters, runs, lengths = letters[by_letter], runs[by_letter], lengths[by_letter]
    total = np.cumsum(lengths) - lengths
    # Smaller letters come first in the order of suffixes too, so ``total`` is already a place there.
    places = letters * size + runs
    smaller = np.concatenate([[0], np.cumsum(np.bincount(texts, minlength=256))])

    # Samples: the class of the last string of each text. From there, walk backwards.
    last = ends - sizes + strings - 1
    row = np.empty(size, np.int64)
    row[order] = np.arange(size)
    current = class_of[row[last]]
    result, out, going = np.empty(len(at), np.int64), np.cumsum(strings) - 1, np.arange(len(sizes))
    while len(going):
        result[out[going]] = holder[current]
        more = strings[going] > 1
        going, current = going[more], current[more]
        if not len(going):
            break
        strings = strings.copy() if strings.base is None else strings
        strings[going] -= 1
        out[going] -= 1
        last[going] -= 1
        letter, top = texts[last[going]].astype(np.int64), classes[current]
        run = np.searchsorted(places, letter * size + top, "right") - 1
        within = (run >= 0) & (letters[run] == letter)
        target = np.where(within, total[run] + np.minimum(top - runs[run], lengths[run]), smaller[letter])
        current = class_of[target]
    return result


def match_strings(bucket: pa.Table) -> pa.Array:
    """Tells each chunk which of the strings it sent a smaller document of another chunk has."""
    sent = unpacked(bucket, "string_owners", np.int64)
    owners = np.concatenate(sent)
    first, place = distinct(*(np.concatenate(unpacked(bucket, name, np.uint64)) for name in ("high", "low")))
    least = np.full(len(first), NOBODY)
    np.minimum.at(least, place, owners)
    cuts = np.cumsum([len(x) for x in sent])[:-1]
    return pa.array([x.tobytes() for x in np.split(least[place] < owners, cuts)], pa.binary())


def index_bucket(bucket: pa.Table) -> pa.Table:
    """Tells each chunk, for the strings of each stretch it sent, the first document that has them."""
    sent = unpacked(bucket, "keys", np.uint32)
    keys = np.concatenate(sent)
    counts = np.concatenate(unpacked(bucket, "counts", np.uint8)).astype(np.int64)
    data = np.frombuffer(b"".join(bucket["bytes"].to_pylist()), np.uint8)
    ends = np.cumsum(counts + LENGTH - 1)
    starts = ends - counts - LENGTH + 1
    first, place = distinct(keys, *content(data, starts, ends))
    owners = np.full(len(first), NOBODY)
    np.minimum.at(owners, place, np.concatenate(unpacked(bucket, "owners", np.int64)))
    keys, starts, strings = keys[first], starts[first], counts[first]
    offsets = np.concatenate([[0], np.cumsum(strings)])
    found = np.repeat(owners, strings)
    # A stretch that is alone with its key has no other place to match.
    alone = np.append(True, keys[1:] != keys[:-1]) & np.append(keys[1:] != keys[:-1], True)
    rest = np.flatnonzero(~alone[: len(keys)])
    sizes = strings[rest] + LENGTH
    block = np.cumsum(sizes) // INDEX_BYTES
    new_key = np.append(True, keys[rest][1:] != keys[rest][:-1])[: len(rest)]
    block = np.maximum.accumulate(np.where(new_key, block, 0))
    for part in np.split(rest, np.flatnonzero(np.diff(block)) + 1):
        if len(part):
            size = strings[part] + LENGTH
            texts = np.insert(joined_spans(data, starts[part], size - 1), np.cumsum(size - 1), BREAK)
            at = np.arange(strings[part].sum()) + np.repeat(offsets[part] - np.cumsum(strings[part]) + strings[part], strings[part])
            found[at] = first_owners(texts, size, owners[part])
    answers = {"lengths": [], "first": []}
    for own in np.split(place, np.cumsum([len(x) for x in sent])[:-1]):
        values = joined_spans(found, offsets[own], strings[own])
        change = np.flatnonzero(np.append(True, values[1:] != values[:-1]))[: len(values)]
        answers["lengths"].append(np.diff(np.append(change, len(values))).astype(np.uint32).tobytes())
        answers["first"].append(values[change].tobytes())
    return pa.table({"chunk": bucket["chunk"], "bucket": bucket["bucket"]} | {k: pa.array(v, pa.binary()) for k, v in answers.items()}
                    | {"earlier": match_strings(bucket)})


def remove_repeats(chunk: pa.Table, answered: pa.Table) -> pa.Table:
    """Marks the bytes of strings that a smaller document has, and describes what is left."""
    if not chunk.num_rows:
        return pa.table({name: pa.array([], kind) for name, kind in RESULT.items()})
    flags, found = answered.filter(pc.is_valid(answered["shared"])), answered.filter(pc.is_valid(answered["first"]))
    own, numbers = shared_parts(chunk, flags), document_numbers(chunk)
    data, offsets, counts = own.data, own.offsets, own.counts
    found = found.sort_by("bucket")
    owners = np.repeat(np.concatenate(unpacked(found, "first", np.int64)), np.concatenate(unpacked(found, "lengths", np.uint32)))
    strings = counts[own.first]
    owner = joined_spans(owners, (np.cumsum(strings) - strings)[own.place], counts)
    texts = np.searchsorted(offsets, own.starts, "right") - 1
    earlier = each_string(own.starts, counts)[owner < np.repeat(numbers[texts], counts)]
    # A string of a crowded key goes if another chunk or this one has it in a smaller document.
    elsewhere = np.concatenate(unpacked(found, "earlier", bool))[own.string_place]
    here = own.first_documents(numbers, own.strings, own.string_place, len(own.first_string))[own.string_place]
    texts = np.searchsorted(offsets, own.strings, "right") - 1
    earlier = np.concatenate([earlier, own.strings[elsewhere | (here < numbers[texts])]])
    depth = np.zeros(len(data) + 1, np.int32)
    np.add.at(depth, earlier, 1)
    np.add.at(depth, earlier + LENGTH, -1)
    gone = np.cumsum(depth[:-1]) > 0
    rows = []
    for start, end in zip(offsets, offsets[1:]):
        cut_out = gone[start:end]
        runs = np.count_nonzero(cut_out[1:] & ~cut_out[:-1]) + int(cut_out[:1].sum())
        left = data[start:end][~cut_out].tobytes() if runs else data[start:end].tobytes()
        rows.append((end - start, np.count_nonzero(cut_out), runs, hashlib.sha256(left).hexdigest(), left))
    columns = [chunk["doc_id"], *(pa.array(x, kind) for x, kind in zip(zip(*rows), list(RESULT.values())[1:]))]
    return pa.table(dict(zip(RESULT, columns)))


RESULT = {"doc_id": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(),
          "kept_sha256": pa.string(), "kept": pa.binary()}


def count_chunks(documents: DataFrame, text: str = "text") -> int:
    """One chunk for each shuffle partition, or more, so that none has much more than CHUNK_BYTES."""
    size = documents.agg(F.sum(F.octet_length(F.col(text).cast("string")))).first()[0] or 0
    return max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // CHUNK_BYTES))


def remove_repeated_passages(documents: DataFrame, text: str = "text", doc_id: str = "doc_id", chunks: int | None = None,
                             gathered: int = GATHERED) -> DataFrame:
    """Every document without the bytes covered by a 50-byte string that also starts in a smaller one.

    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes), kept_sha256 and ``kept``,
    the bytes that are left (a cut may split a character). Null and empty texts have no bytes.
    Rows with one id do not remove each other's text; a null id counts as the largest. A task holds
    one of the ``chunks`` at a time; by default their number follows the size of the texts. Up to about
    ``gathered`` stretches of one key are indexed together; it changes the work, not the result.
    """
    chunks = chunks or count_chunks(documents, text)
    rows = documents.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"),
        F.pmod(F.xxhash64(doc_id, text), F.lit(chunks)).cast("int").alias("chunk"))
    keys = rows.groupBy("chunk").applyInArrow(send_keys(chunks), "bucket int, chunk int, keys binary, spread binary")
    shared = keys.groupBy("bucket").applyInArrow(find_shared(gathered), "chunk int, bucket int, shared binary")
    sent = rows.groupBy("chunk").cogroup(shared.groupBy("chunk")).applyInArrow(
        send_stretches(chunks), "bucket int, chunk int, keys binary, counts binary, owners binary, bytes binary, "
        "high binary, low binary, string_owners binary")
    found = sent.groupBy("bucket").applyInArrow(index_bucket, "chunk int, bucket int, lengths binary, first binary, earlier binary")
    answers = shared.unionByName(found, allowMissingColumns=True)
    return rows.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        remove_repeats, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
