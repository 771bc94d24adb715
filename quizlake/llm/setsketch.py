"""Near-duplicate documents by SetSketch registers and exact comparison of word shingles.

A register holds the smallest of the random times that a document's shingles draw, on an
exponential scale cut off at both ends. Equal registers are likely in similar documents, and a
union's registers are the extremes of its parts' registers, so sketches can be merged. Four
registers at a time make a band value. Documents that share one are compared by the likelihood of
all their registers; those that may be similar form a group, and inside a group links are decided
on the full shingle sets. Groups, however large, are compared block by block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlake.llm.words import mixed, shingles, slices, split_words
from quizlake.operators.graph import connected_components
from quizlake.plans.storage import new_run_dir, saved

#: Bands and registers in each. At similarity 0.8, three pairs in a million share no band.
BANDS, ROWS = 24, 4
REGISTERS = BANDS * ROWS
#: Registers that the likelihood looks at, and the estimate from which a pair may be similar.
COMPARED, MAYBE = 64, 0.58
#: Logarithm of the ratio of two neighbouring register values, and the largest value.
STEP, TOP = 5e-4, 65_535
#: Documents of one group that a task compares with each other or with another such block.
BLOCK = 8192

SEED = np.uint64(0xD1B54A32D192ED03)


def registers(hashes: np.ndarray, owner: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """SetSketch registers (a row per document) of distinct shingle hashes ordered by document.

    Each shingle draws ever later times, each for a random register. Times after which hardly any
    register of so large a set is still empty are not drawn.
    """
    times = np.full(len(counts) * REGISTERS, np.inf)
    limit = (np.log(REGISTERS) + 14) / np.maximum(counts, 1)
    state, at, time = hashes, owner, np.zeros(len(hashes))
    while len(state):
        state = mixed(state + SEED)
        time = time - np.log((state >> np.uint64(11)).astype(float) * 2.0**-53 + 2.0**-54) / REGISTERS
        early = time < limit[at]
        state, at, time = state[early], at[early], time[early]
        place = (mixed(state ^ SEED) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(times, at * REGISTERS + place, time)
    with np.errstate(divide="ignore"):
        level = TOP / 2 - np.log(times) / STEP
    return np.clip(np.floor(level), 0, TOP).astype(np.uint16).reshape(-1, REGISTERS)


def estimated_similarity(one: np.ndarray, others: np.ndarray, size: float, sizes: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of a set to others, from registers and set sizes jointly."""
    above, equal = (others < one).sum(axis=1), (others == one).sum(axis=1)
    below = one.shape[-1] - above - equal
    grid = np.linspace(0.02, 0.98, 49)
    share = size / (size + sizes)[:, None]
    only_one = np.maximum(share - grid * (1 - share), 1e-4)
    only_other = np.maximum((1 - share) - grid * share, 1e-4)
    fit = above[:, None] * np.log(only_one) + below[:, None] * np.log(only_other) + equal[:, None] * np.log(grid)
    return grid[fit.argmax(axis=1)]


def forest(count: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Edges that connect the same members as all similar pairs do.

    Only members of different trees are compared; ``similar`` tells which of others are similar
    to one member.
    """
    tree, edges = np.arange(count), []
    for one in range(count - 1):
        others = one + 1 + np.flatnonzero(tree[one + 1 :] != tree[one])
        if not len(others):
            if (tree == tree[0]).all():
                break
            continue
        found = others[similar(one, others)]
        if len(found):
            joined, first = np.unique(tree[found], return_index=True)
            edges += [(one, int(found[i])) for i in first]
            tree[np.isin(tree, joined)] = tree[one]
    return edges


def groups(batches: Iterator[pa.RecordBatch], names: tuple[str, ...]) -> Iterator[pa.Table]:
    """Rows of consecutive equal keys, over the borders of batches."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        keys = [table[name].to_numpy() for name in names]
        cuts = np.flatnonzero(np.any([key[1:] != key[:-1] for key in keys], axis=0)) + 1
        for start, end in zip([0, *cuts[:-1].tolist()], cuts.tolist()):
            yield table.slice(start, end - start)
        rest = table.slice(cuts[-1]) if len(cuts) else table
    if rest is not None and rest.num_rows:
        yield rest


def in_blocks(members: DataFrame, key: str, block: int) -> DataFrame:
    """Members with the two blocks of their group that a task compares; singles are left out.

    A group over ``block`` members is dealt into blocks, and each pair of blocks is a task's work.
    """
    sizes = members.groupBy(key).agg(F.count("*").alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / block).cast("int")
    placed = members.join(sizes, key).withColumn("own", F.pmod(F.xxhash64("doc"), blocks).cast("int"))
    other = F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")
    return placed.select("*", other).withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")}).drop("own", "other", "members")


def sketch_documents(documents: DataFrame, text: str, doc_id: str, size: int) -> DataFrame:
    """doc_id, n_shingles, a fingerprint of the shingle set, its registers and band values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, owner, counts = shingle_sets(part["text"], size)
                found = registers(hashes, owner, counts)
                bands = np.zeros((len(counts), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for row in range(ROWS):
                    bands = mixed(bands * SEED + found[:, row::ROWS])
                sums = [np.add.reduceat(np.append(x, np.uint64(0)), np.cumsum(counts) - counts) * (counts > 0)
                        for x in (mixed(hashes), mixed(hashes ^ SEED))]
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], pa.array(counts), *(pa.array(x.view(np.int64)) for x in sums),
                    pa.array([x.tobytes() for x in found[:, :COMPARED]], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(counts) + 1) * BANDS, pa.int32()), pa.array(bands.view(np.int64).ravel())),
                ], ["doc_id", "n_shingles", "set_a", "set_b", "registers", "bands"])

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, registers binary, bands array<bigint>")


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in order, the text of each, and their number."""
    hashes, owner = shingles(split_words(texts), size)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], owner[new], np.bincount(owner[new], minlength=len(texts))


def candidate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges between documents of one band value that may be similar by their registers."""
    edges: list[tuple[int, int]] = []
    for group in groups(batches, ("band", "i", "j")):
        docs, sizes = group["doc"].to_numpy(), group["n_shingles"].to_numpy().astype(float)
        values = np.frombuffer(b"".join(group["registers"].to_pylist()), np.uint16).reshape(-1, COMPARED)
        near = lambda one, others: estimated_similarity(values[one], values[others], sizes[one], sizes[others]) >= MAYBE
        edges += [(docs[a], docs[b]) for a, b in forest(len(docs), near)]
        if len(edges) > 100_000:
            yield edge_batch(edges)
            edges = []
    yield edge_batch(edges)


def edge_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    ends = np.unique(np.array(edges, np.int64).reshape(-1, 2), axis=0)
    return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])


def link_edges(size: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Edges between documents of a group whose full shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, ("candidate", "i", "j")):
            parts = [shingle_sets(part["text"], size) for batch in group.select(["text"]).combine_chunks().to_batches() for part in slices(batch, "text")]
            hashes, counts = np.concatenate([x[0] for x in parts]), np.concatenate([x[2] for x in parts])
            names, codes = np.unique(hashes, return_inverse=True)
            bounds, inside = np.concatenate([[0], np.cumsum(counts)]), np.zeros(len(names), bool)

            def similar(one: int, others: np.ndarray) -> np.ndarray:
                own = codes[bounds[one] : bounds[one + 1]]
                inside[own] = True
                if len(others) * 4 > len(counts):
                    sums = np.concatenate([[0], np.cumsum(inside[codes])])
                    common = (sums[bounds[1:]] - sums[bounds[:-1]])[others]
                else:
                    common = np.array([np.count_nonzero(inside[codes[bounds[i] : bounds[i + 1]]]) for i in others])
                inside[own] = False
                return 100 * common >= percent * (counts[one] + counts[others] - common)

            docs = group["doc"].to_numpy()
            yield edge_batch([(docs[a], docs[b]) for a, b in forest(len(docs), similar)])

    return run


def near_duplicate_groups(
    documents: DataFrame, text: str = "text", doc_id: str = "doc_id", size: int = 5, percent: int = 80, block: int = BLOCK,
) -> DataFrame:
    """doc_id, n_shingles and component_id of every row: the smallest id linked to it, over any steps.

    Documents are linked if their sets of ``size``-word shingles have a Jaccard similarity of
    ``percent`` or more; a text with fewer words is one shingle. Null, empty and blank texts have
    no shingles and stay alone. Rows with one id are one node, so their links count for each;
    rows with a null id have no component.
    """
    spark = documents.sparkSession
    work = new_run_dir(spark, "near_duplicates")
    sketches = saved(sketch_documents(documents, text, doc_id, size), f"{work}/sketches")
    filled = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    same = ["n_shingles", "set_a", "set_b"]
    distinct = saved(filled.groupBy(*same).agg(
        F.min("doc_id").alias("doc"), F.first("registers").alias("registers"), F.first("bands").alias("bands")), f"{work}/distinct")

    shared = in_blocks(distinct.select("doc", F.explode("bands").alias("band")), "band", block)
    compared = shared.join(distinct.select("doc", "n_shingles", "registers"), "doc")
    order = ["band", "i", "j"]
    maybe = compared.repartition(*order).sortWithinPartitions(*order, "doc").mapInArrow(candidate_edges, "a long, b long")
    candidates = connected_components(maybe, f"{work}/candidates").select(F.col("node").alias("doc"), F.col("component").alias("candidate"))

    placed = in_blocks(candidates, "candidate", block)
    chosen = distinct.select("doc", *same)
    texts = documents.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).cast("string").alias("text"))
    order = ["candidate", "i", "j"]
    # Nothing bounds the number of members, so they are never broadcast.
    whole = texts.join(placed.hint("merge"), "doc").repartition(*order).sortWithinPartitions(*order, "doc")
    linked = whole.mapInArrow(link_edges(size, percent), "a long, b long")
    copies = filled.select("doc_id", *same).join(chosen, same).select(F.col("doc_id").alias("a"), F.col("doc").alias("b"))
    components = connected_components(linked.union(copies.where("a != b")), f"{work}/links")
    return sketches.select("doc_id", "n_shingles").join(
        components.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left",
    ).select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def drop_near_duplicates(documents: DataFrame, text: str = "text", doc_id: str = "doc_id", **options) -> DataFrame:
    """``documents`` with one document of each group of near copies, that with the smallest id.

    Rows that repeat an id and its text count as one document. Documents without words or without
    an id stay. Options are those of ``near_duplicate_groups``.
    """
    found = near_duplicate_groups(documents, text, doc_id, **options)
    ids = found.groupBy(F.col("doc_id").alias("own_id")).agg(
        F.min("component_id").alias("component_id"), F.count("*").alias("rows")).where("own_id = component_id")
    ids = saved(ids.select("own_id", "rows"), f"{new_run_dir(documents.sparkSession, 'kept_documents')}/ids")
    key = documents[doc_id].cast("long")
    once = documents.join(ids.where("rows = 1"), key == F.col("own_id"), "left_semi")
    repeated = documents.join(ids.where("rows > 1"), key == F.col("own_id"), "left_semi").dropDuplicates([doc_id, text])
    return once.union(repeated).union(documents.where(key.isNull()))
