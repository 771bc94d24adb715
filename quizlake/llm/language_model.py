"""Scores texts with a backoff automaton over words, learned from the corpus itself.

A state is the word just read. It has an arc for each word that followed it in training, and a
failure arc to the empty state, which has an arc for every word. What smoothing takes from the known
words goes to those not seen in training; these are taken to be as many as the known ones, and share it
equally. Arc weights are smoothed log probabilities, so one walk over a text adds up its log probability.

The automaton of a large corpus fits in no task. Documents are dealt into chunks; each chunk sends
its distinct words and word pairs to buckets by hash range, where they are counted over the whole
corpus, and gets back the counts of just these. From them it builds the part of the automaton that
its own texts can reach.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizlake.llm.words import mixed, per_text, slices, split_words

#: Taken from the count of every known word, for words not seen in training.
DISCOUNT = 0.75
#: Hash of the end of a text, which is also the state before its first word.
END = np.uint64(0x5851F42D4C957F2D)
PAIR = np.uint64(0x2545F4914F6CDD1D)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts with END after each, and the number of tokens of each text."""
    words = split_words(texts)
    return np.insert(words.hashes(), words.offsets[1:], END), words.counts() + 1


def pairs(read: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A hash of each token with the one before it (END before the first)."""
    before = np.roll(read, 1)
    before[np.cumsum(counts) - counts] = END
    return mixed(before * PAIR + read)


def read_chunk(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of a chunk's texts, their number in each text, and whether each token is learned from."""
    parts = [tokens(part["text"]) for batch in chunk.to_batches() for part in slices(batch, "text")]
    read, counts = (np.concatenate(x) for x in zip(*parts))
    return read, counts, np.repeat(chunk["learn"].to_numpy(), counts)


def distinct(grams: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes with the number of their occurrences in training texts."""
    values, place = np.unique(grams, return_inverse=True)
    return values, np.bincount(place, learned, len(values)).astype(np.uint32)


def to_buckets(buckets: int):
    """Sends the distinct words and pairs of a chunk to the bucket of their hash range."""

    def run(chunk: pa.Table) -> pa.Table:
        read, counts, learned = read_chunk(chunk)
        columns = {"bucket": pa.array(range(buckets), pa.int32()), "chunk": pa.array([chunk["chunk"][0].as_py()] * buckets, pa.int32())}
        borders = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)
        for name, grams in (("words", read), ("pairs", pairs(read, counts))):
            values, seen = distinct(grams, learned)
            cuts = np.searchsorted(values, borders)
            columns[name] = pa.array([x.tobytes() for x in np.split(values, cuts)], pa.binary())
            columns[f"{name}_seen"] = pa.array([x.tobytes() for x in np.split(seen, cuts)], pa.binary())
        return pa.table(columns)

    return run


def count_bucket(bucket: pa.Table) -> pa.Table:
    """Corpus counts of a bucket's words and pairs, for each chunk in the order it sent them."""
    columns = {"chunk": bucket["chunk"], "bucket": bucket["bucket"]}
    for name in ("words", "pairs"):
        sent = [np.frombuffer(x, np.uint64) for x in bucket[name].to_pylist()]
        seen = np.frombuffer(b"".join(bucket[f"{name}_seen"].to_pylist()), np.uint32)
        values, place = np.unique(np.concatenate(sent), return_inverse=True)
        totals = np.bincount(place, seen, len(values))
        cuts = np.cumsum([len(x) for x in sent])[:-1]
        columns[name] = pa.array([x.astype(np.uint32).tobytes() for x in np.split(totals[place], cuts)], pa.binary())
        if name == "words":
            columns["known"] = pa.array([int(np.count_nonzero(totals))] * len(bucket), pa.int64())
            columns["total"] = pa.array([int(totals.sum())] * len(bucket), pa.int64())
    return pa.table(columns)


def score_chunk(chunk: pa.Table, counted: pa.Table) -> pa.Table:
    """Walks the texts of a chunk through the automaton made from the counts that it got back."""
    if not chunk.num_rows:
        return pa.table({name: pa.array([], kind) for name, kind in RESULT.items()})
    read, counts, _ = read_chunk(chunk)
    counted = counted.sort_by("bucket")
    total, known = sum(counted["total"].to_pylist()), sum(counted["known"].to_pylist())

    def corpus_counts(name: str, grams: np.ndarray) -> np.ndarray:
        back = np.frombuffer(b"".join(counted[name].to_pylist()), np.uint32)
        return back[np.unique(grams, return_inverse=True)[1]].astype(float)

    word, pair = corpus_counts("words", read), corpus_counts("pairs", pairs(read, counts))
    offsets = np.concatenate([[0], np.cumsum(counts)])
    state = np.roll(word, 1)
    state[offsets[:-1]] = word[offsets[1:] - 1]
    # The empty state. The share of an unseen word is DISCOUNT * known / total / known. Without training texts, 1.
    single = np.where(word > 0, word - DISCOUNT, DISCOUNT) / total if total else np.ones(len(word))
    # A word seen n times has about n**growth distinct successors, as the corpus has distinct words;
    # the more there are, the likelier is a new one.
    growth = np.log(max(known, 1)) / np.log(max(total, 2))
    failure = np.where(state > 0, 1 / (1 + np.maximum(state, 1) ** (1 - growth)), 1)
    arc = (1 - failure) * pair / np.maximum(state, 1) + failure * single
    base = np.log10((word + 0.1) / (total + 0.1 * (known + 1)))
    sums = lambda x: np.add.reduceat(x, offsets[:-1])
    values = [chunk["doc_id"], counts, per_text(word > 0, offsets), np.full(len(counts), total), sums(base), sums(np.log10(arc))]
    return pa.table({name: value if isinstance(value, pa.ChunkedArray) else pa.array(value, kind)
                     for (name, kind), value in zip(RESULT.items(), values)})


RESULT = {"doc_id": pa.int64(), "n_tokens": pa.int64(), "n_known": pa.int64(), "train_tokens": pa.int64(),
          "base_score": pa.float64(), "score": pa.float64()}


def score_texts(documents: DataFrame, learn: Column, text: str = "text", doc_id: str = "doc_id", chunks: int | None = None) -> DataFrame:
    """Log10 probability of every whole text under a model of the texts where ``learn`` holds.

    Returns doc_id, n_tokens (with one end), n_known (tokens seen in training), train_tokens,
    base_score (words alone, with 0.1 added to each count) and score. Null and empty texts are
    just their end. ``chunks`` bounds memory: a task holds one chunk of texts, or one of as many
    buckets of counts; by default there are as many as shuffle partitions.
    """
    chunks = chunks or int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"),
        F.pmod(F.xxhash64(doc_id, text), F.lit(chunks)).cast("int").alias("chunk"))
    sent = rows.groupBy("chunk").applyInArrow(
        to_buckets(chunks), "bucket int, chunk int, words binary, words_seen binary, pairs binary, pairs_seen binary")
    counted = sent.groupBy("bucket").applyInArrow(
        count_bucket, "chunk int, bucket int, words binary, known long, total long, pairs binary")
    return rows.groupBy("chunk").cogroup(counted.groupBy("chunk")).applyInArrow(
        score_chunk, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
