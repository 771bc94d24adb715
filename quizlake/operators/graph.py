"""Connected components, and the cohorts of students who are linked through questions.

Components are found by alternating two steps over the edge table until it stops changing: each
node hands its larger neighbours to its smallest one, then its smaller neighbours too. Edges end
up leading straight to the smallest node of the component. The number of rounds grows with the
logarithm of the longest chain, not with its length, so no limit on rounds is needed. Each round
is written to a work folder, which keeps plans short and survives lost executors. Joins carry a
``merge`` hint, so that no table of nodes or edges passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlake.plans.storage import saved


def connected_components(edges: DataFrame, work_dir: str) -> DataFrame:
    """``node, component`` for every node of the 64-bit columns ``a, b``: the smallest node reachable.

    Repeated edges and loops are allowed, edges with a null end are left out.
    """
    given = saved(edges.where("a IS NOT NULL AND b IS NOT NULL").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{work_dir}/given")
    current, before, round_no = given.where("a > b"), None, 0
    while True:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = saved(larger.where("a > b").distinct(), f"{work_dir}/larger{round_no}")
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        current = saved(smaller.union(least).where("a > b").distinct(), f"{work_dir}/smaller{round_no}")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, round_no = state, round_no + 1
    nodes = given.select(F.explode(F.array("a", "b")).alias("a")).distinct()
    return nodes.join(current.hint("merge"), "a", "left").select(F.col("a").alias("node"), F.coalesce("b", "a").alias("component"))


def answer_graph_components(a: DataFrame, work_dir: str) -> DataFrame:
    """``usuario, component``: the smallest question id in the student's component (null for
    a student with no known question).

    A student links every question they answered to the smallest of them, which connects the
    same questions as the student does. ``work_dir`` (on shared storage) holds each round.
    """
    known = a.where("usuario IS NOT NULL").select("usuario", F.col("question_id").cast("long").alias("question_id"))
    first = saved(known.groupBy("usuario").agg(F.min("question_id").alias("node")), f"{work_dir}/first")
    edges = known.distinct().join(first.hint("merge"), "usuario").select(F.col("question_id").alias("a"), F.col("node").alias("b"))
    components = connected_components(edges, work_dir)
    return first.join(components.hint("merge"), "node", "left").select("usuario", "component")
