"""Mixes sources to target weights, in output shards that each look like the whole mix.

Every source is dealt into blocks by a hash, which is also the order in which blocks are drawn. A
source gives as many blocks as its target needs, whole passes over the source first. A splitting
tree then hands these exact quotas down to the shards: at each node a multivariate hypergeometric
draw decides how many blocks of each source go left. The shards take disjoint runs of the drawn
blocks, and each shard is shuffled on its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks of each source. A source misses its target by less than one block or document.
BLOCKS = 1024
#: With more sources than this, the plan of the blocks (some 50 bytes each) is too large to broadcast.
FEW_SOURCES = 1000
#: Weights of the sources in code point order, over and over, and how often a document may repeat.
WEIGHTS, MAX_COPIES = (1, 2, 3), 3
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def share_targets(sizes: np.ndarray, weights: np.ndarray, most: float = MAX_COPIES) -> np.ndarray:
    """Shares the sum of ``sizes`` by weight; no source gets over ``most`` times its own size."""
    limits, targets = most * sizes.astype(float), np.zeros(len(sizes))
    open_ = np.ones(len(sizes), bool)
    while open_.any():
        left = sizes.sum() - targets[~open_].sum()
        targets[open_] = left * weights[open_] / weights[open_].sum()
        above = open_ & (targets > limits)
        if not above.any():
            break
        targets[above] = limits[above]
        open_ &= ~above
    return targets


def choose_blocks(sizes: np.ndarray, target: float) -> np.ndarray:
    """How often each block of a source is drawn: whole passes, then blocks in order while they fit."""
    total = sizes.sum()
    if not total:
        return np.zeros(len(sizes), np.int64)
    passes = min(int(target / total + 1e-9), MAX_COPIES)
    draws, left = np.full(len(sizes), passes), target - passes * total
    if passes < MAX_COPIES:
        for block in np.flatnonzero(sizes):
            if sizes[block] <= left + 1e-6:
                draws[block] += 1
                left -= sizes[block]
        rest = np.flatnonzero((draws == passes) & (sizes > 0))
        if len(rest) and (nearest := rest[np.argmin(sizes[rest])]) is not None and sizes[nearest] < 2 * left:
            draws[nearest] += 1
    return draws


def split_quotas(quotas: np.ndarray, shards: int, random: np.random.Generator) -> np.ndarray:
    """Blocks of each source (column) for each shard (row); columns add up to the quotas."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    drawn = random.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards)
    return np.vstack([split_quotas(drawn, left, random), split_quotas(quotas - drawn, shards - left, random)])


@dataclass
class Mix:
    """Documents with ``size``, ``source_size``, ``target`` and ``copies``, and each ``copy`` with its ``shard``."""

    documents: DataFrame
    placed: DataFrame


def plan_mix(
    documents: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id",
    weights: tuple[float, ...] = WEIGHTS, shards: int | None = None, seed: int = 0,
) -> Mix:
    """Decides how often each document is used and where each copy goes.

    Sources share the size of all documents (in words) by ``weights``, in code point order with
    null last. Null and empty texts have size 0 and go with their block; repeated rows are
    documents of their own; an empty table gives an empty mix. The driver holds the sizes of
    ``BLOCKS`` blocks for each source, never documents.
    """
    spark = documents.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sized = documents.withColumns({
        "size": word_count(text),
        "source_key": F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("null")),
        "block": F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)), F.lit(BLOCKS)),
    })
    found = sized.groupBy("source_key", "block").agg(F.sum("size").alias("size")).toPandas()
    keys = sorted(found["source_key"].unique(), key=lambda key: (key == "null", key))
    sizes = np.zeros((len(keys), BLOCKS), np.int64)
    sizes[[keys.index(key) for key in found["source_key"]], found["block"]] = found["size"]
    targets = share_targets(sizes.sum(axis=1), np.resize(np.array(weights, float), len(keys)))
    draws = np.array([choose_blocks(*x) for x in zip(sizes, targets)], np.int64).reshape(-1, BLOCKS)
    by_shard = split_quotas(draws.sum(axis=1), shards, np.random.default_rng(seed)) if len(keys) else np.zeros((shards, 0))

    blocks = [pd.DataFrame({"source_key": pd.Series(dtype=str), "block": pd.Series(dtype=int), "source_size": pd.Series(dtype=int),
                            "target": pd.Series(dtype=float), "shards": pd.Series(dtype=object)})]
    for number, key in enumerate(keys):
        # Draw by draw through the source: every pass takes the blocks in their order.
        turn, block = np.nonzero(np.arange(MAX_COPIES)[:, None] < draws[number])
        places = np.repeat(np.arange(shards), by_shard[:, number])
        order = np.argsort(block, kind="stable")
        cuts = np.cumsum(draws[number])[:-1]
        blocks.append(pd.DataFrame({"source_key": key, "block": np.arange(BLOCKS), "source_size": sizes[number].sum(),
                                    "target": targets[number], "shards": [x.tolist() for x in np.split(places[order], cuts)]}))
    table = spark.createDataFrame(pd.concat(blocks), "source_key string, block long, source_size long, target double, shards array<int>")
    # Joined where the texts lie, unless there are very many sources.
    joined = sized.join(F.broadcast(table) if len(keys) <= FEW_SOURCES else table, ["source_key", "block"]).withColumn("copies", F.size("shards"))
    return Mix(joined.drop("source_key", "block", "shards"), joined.select("*", F.posexplode("shards").alias("copy", "shard")))


def deal_copies(placed: DataFrame, shards: int, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The copies of a mix in order of their shard, and there of their ``place``, which a hash draws."""
    drawn = placed.withColumn("place", F.xxhash64("shard", doc_id, text, "copy"))
    return drawn.repartitionByRange(shards, "shard", "place").sortWithinPartitions("shard", "place")


def mix_sources(documents: DataFrame, order: tuple[str, str] | None = None, **options) -> DataFrame:
    """The mixed corpus: ``documents`` with rows dropped or repeated, one partition for each shard.

    Within a shard rows are in an order drawn by hash. ``order`` names two columns to add, the shard
    and the place in it, by which later steps find this order again. Options are those of ``plan_mix``.
    """
    columns = documents.columns
    own = documents.select(*[F.col(f"`{name}`").alias(f"column_{i}") for i, name in enumerate(columns)])
    names = {role: f"column_{columns.index(options.pop(role, role_default))}"
             for role, role_default in (("text", "text"), ("source", "source"), ("doc_id", "doc_id"))}
    shards = options.get("shards") or int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = plan_mix(own, **names, **options | {"shards": shards}).placed
    dealt = deal_copies(placed, shards, names["text"], names["doc_id"])
    added = [F.col(own).alias(name) for own, name in zip(("shard", "place"), order or ())]
    return dealt.select(*[F.col(f"column_{i}").alias(name) for i, name in enumerate(columns)], *added)
