"""Token ids of a corpus in Arrow files of equal-length sequences.

Documents are tokenized and written end to end, in the order of their ids or a given one. Each task writes one
shard: an Arrow file whose batches hold fixed-size lists (``ids`` and ``mask``), so sequence i of a
batch is a slice of one buffer that can be mapped without copying, and an Arrow file that says
which tokens belong to which document. A table of the shards names the files that count; files
of attempts that failed are never read.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quizlake.llm.words import CASED, slices, split_words

SEQUENCE_LENGTH = 1024
#: Sequences in a batch of a file.
BATCH_SEQUENCES = 512
#: Words whose ids a Python worker remembers; it starts anew when it has seen more.
REMEMBERED_WORDS = 1_000_000


class WordTokenizer:
    """Token ids of many texts at once, remembering the ids of words.

    Tokenizers that drop white space split a text into words first, so the ids of a text are those
    of its words one after another; only words not seen lately are given to the tokenizer. With
    other tokenizers whole texts are encoded.
    """

    PROBE = " Ab, c'll\n\t12x  d-e.  É́ "

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        encode = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.by_word = encode(self.PROBE) == [i for word in self.PROBE.split() for i in encode(word)]
        self.id_type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[int, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the number of ids of each (null: none)."""
        if not self.by_word:
            every = self.tokenizer.encode_batch([x or "" for x in texts.to_pylist()], add_special_tokens=False)
            counts = np.array([len(x.ids) for x in every], np.int64)
            return np.concatenate([np.zeros(0, self.id_type), *(np.array(x.ids, self.id_type) for x in every)]), counts
        words = split_words(texts, CASED)
        distinct, first, place = np.unique(words.hashes(), return_index=True, return_inverse=True)
        keys = distinct.tolist()
        if len(self.known) + len(keys) > REMEMBERED_WORDS:
            self.known.clear()
        new = [i for i, key in enumerate(keys) if key not in self.known]
        if new:
            data = words.data.tobytes()
            spelled = [data[a:b].decode() for a, b in zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist())]
            encoded = self.tokenizer.encode(spelled, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(encoded.ids, self.id_type)
            owner = np.array(encoded.word_ids, np.int64)
            cuts = np.searchsorted(owner, np.arange(len(new) + 1)) * self.id_type.itemsize
            ids = ids.tobytes()
            for i, a, b in zip(new, cuts.tolist(), cuts[1:].tolist()):
                self.known[keys[i]] = ids[a:b]
        pieces = [self.known[key] for key in keys]
        lengths = np.array([len(x) for x in pieces], np.int64) // self.id_type.itemsize
        flat = np.frombuffer(b"".join(pieces), self.id_type)
        starts, own = (np.cumsum(lengths) - lengths)[place], lengths[place]
        ends = np.cumsum(own)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + own, own)
        return flat[at], np.diff(np.concatenate([[0], ends])[words.offsets])


@cache
def tokenizer_for(path: str) -> WordTokenizer:
    """The tokenizer of a file, kept by the Python worker with the words it remembers."""
    return WordTokenizer(path)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given by URI or by absolute path."""
    return fs.FileSystem.from_uri(uri)


def sequences(ids: np.ndarray, length: int) -> pa.RecordBatch:
    """Ids as rows of equal length; the last is filled up with 0 where the mask is false."""
    rows = -(-len(ids) // length)
    padded, mask = np.zeros(rows * length, ids.dtype), np.zeros(rows * length, bool)
    padded[: len(ids)], mask[: len(ids)] = ids, True
    lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), length) for x in (padded, mask)]
    return pa.RecordBatch.from_arrays(lists, ["ids", "mask"])


def write_token_files(
    documents: DataFrame, folder: str, tokenizer: str, end_id: int = 1, text: str = "text", doc_id: str = "doc_id",
    length: int = SEQUENCE_LENGTH, shards: int | None = None, order: tuple[str, ...] = (),
) -> DataFrame:
    """Writes all documents as token files below ``folder`` and returns the table of shards.

    ``folder`` is an absolute path or URI that all executors and the driver share. ``end_id``
    follows each document; null and empty texts have only that. Documents go in ascending order
    of the columns ``order``, by default of ``doc_id`` (null first), then of a hash of their text.
    Returns
    shard, path, index_path, n_documents and n_tokens; an empty table has no shards.
    """
    spark = documents.sparkSession
    run_folder = f"{folder.rstrip('/')}/tokens-{uuid.uuid4().hex}"
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    by = [F.col(name) for name in order] or [F.col(doc_id).cast("long")]
    # Documents of one place, however many, are told apart by a hash of their text.
    by = {f"order_{i}": key for i, key in enumerate([*by, F.xxhash64(F.col(text).cast("string"))])}
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"),
                            *[key.alias(name) for name, key in by.items()]).repartitionByRange(shards, *by)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        store, base = open_folder(run_folder)
        store.create_dir(base, recursive=True)
        name = f"{base}/shard-{context.partitionId():05d}-{context.taskAttemptId()}"
        encoder = tokenizer_for(tokenizer)
        empty = sequences(np.zeros(0, encoder.id_type), length)
        index_schema = pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64()})
        step, total, documents = length * BATCH_SEQUENCES, 0, 0
        with (store.open_output_stream(f"{name}.arrow") as data_file, pa.ipc.new_file(data_file, empty.schema) as data,
              store.open_output_stream(f"{name}.documents.arrow") as index_file, pa.ipc.new_file(index_file, index_schema) as index):
            rest = np.zeros(0, encoder.id_type)
            for batch in batches:
                for part in slices(batch, "text"):
                    ids, counts = encoder.encode(part["text"])
                    ids = np.insert(ids, np.cumsum(counts), end_id)
                    index.write_batch(pa.RecordBatch.from_arrays([part["doc_id"], pa.array(counts + 1)], schema=index_schema))
                    total, documents = total + len(ids), documents + len(part)
                    rest = np.concatenate([rest, ids])
                    full = len(rest) - len(rest) % step
                    for start in range(0, full, step):
                        data.write_batch(sequences(rest[start : start + step], length))
                    rest = rest[full:]
            if len(rest):
                data.write_batch(sequences(rest, length))
        if documents:
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([context.partitionId()], pa.int32()), "path": [f"{name}.arrow"],
                "index_path": [f"{name}.documents.arrow"], "n_documents": [documents], "n_tokens": [total]})

    written = rows.sortWithinPartitions(*by).select("doc_id", "text").mapInArrow(
        run, "shard int, path string, index_path string, n_documents long, n_tokens long")
    written.write.parquet(f"{run_folder}/shards")
    table = spark.read.parquet(f"{run_folder}/shards")
    return table.withColumn("folder", F.lit(run_folder))


def read_sequences(store: fs.FileSystem, path: str) -> Iterator[np.ndarray]:
    """Token ids of each batch of a token file, without the filling; mapped if the file is local."""
    source = pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)
    with source, pa.ipc.open_file(source) as file:
        for number in range(file.num_record_batches):
            batch = file.get_batch(number)
            ids = batch["ids"].flatten().to_numpy()
            last = np.asarray(batch["mask"][-1].values)
            yield ids[: len(ids) - np.count_nonzero(~last)]


def read_token_files(shards: DataFrame) -> DataFrame:
    """One row per document, from the files: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it; the checksum is over its ids as
    little-endian 32-bit integers.
    """
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = shards.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, _ = open_folder(row["folder"])
                with store.open_input_file(row["index_path"]) as source, pa.ipc.open_file(source) as file:
                    index = file.read_all()
                counts = index["n_tokens"].to_numpy()
                ends = np.cumsum(counts)
                sums, current, at, crc = np.zeros(len(counts), np.int64), 0, 0, 0
                for ids in read_sequences(store, row["path"]):
                    data = ids.astype("<u4")
                    start = 0
                    while start < len(data):
                        end = min(len(data), ends[current] - at)
                        crc = zlib.crc32(data[start:end], crc)
                        if at + end == ends[current]:
                            sums[current], current, crc = crc, current + 1, 0
                        start = end
                    at += len(data)
                yield pa.RecordBatch.from_arrays(
                    [index["doc_id"].combine_chunks(), pa.array(row["base"] + ends - counts), pa.array(counts), pa.array(sums)],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = placed.repartition(max(1, int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))), "shard")
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def default_tokenizer() -> str:
    """Tokenizer file used unless another is given: word_bpe_49k.json in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
