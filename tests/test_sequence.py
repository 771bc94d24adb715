"""The skew-safe ordering helpers equal plain window functions, whatever the partition count,
on data where one group holds most rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quizlake.operators.sequence import global_row_number, previous_in_group, running_before


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        # One hot group takes about two thirds of the rows; nulls form groups of their own.
        g = "hot" if rng.random() < 0.66 else rng.choice(["a", "b", None, "c"])
        h = rng.choice([1, 2, None])
        t = rng.choice([1, 2, 3, None])
        rows.append((i, g, h, t, rng.randint(-50, 50)))
    return spark.createDataFrame(rows, "id long, g string, h int, t int, v int")


@pytest.mark.parametrize("parts,hot_rows", [(1, 100), (3, 100), (17, 100), (8, 10**9)])
def test_previous_in_group_equals_lag(skewed, parts, hot_rows):
    got = previous_in_group(skewed, ["g", "h"], [("t", False, True), ("id", False, False)],
                            ["v", "t"], num_partitions=parts, hot_rows=hot_rows)
    w = Window.partitionBy("g", "h").orderBy(F.col("t").asc_nulls_last(), "id")
    expected = skewed.select("id", F.lag("v").over(w).alias("prev_v"),
                             F.lag("t").over(w).alias("prev_t"))
    a = {r["id"]: (r["prev_v"], r["prev_t"]) for r in got.collect()}
    b = {r["id"]: (r["prev_v"], r["prev_t"]) for r in expected.collect()}
    assert a == b


@pytest.mark.parametrize("parts", [1, 4, 23])
def test_global_row_number_equals_row_number(skewed, parts):
    order = [("v", True, True), ("g", False, True), ("id", False, False)]
    got = global_row_number(skewed, order, "rn", num_partitions=parts)
    w = Window.orderBy(F.col("v").desc_nulls_last(), F.col("g").asc_nulls_last(), "id")
    expected = skewed.select("id", F.row_number().over(w).alias("rn"))
    assert {r["id"]: r["rn"] for r in got.collect()} == {
        r["id"]: r["rn"] for r in expected.collect()}


@pytest.mark.parametrize("parts", [1, 5])
def test_running_before_equals_window_aggregates(skewed, parts):
    order = [("id", False, False)]
    got = running_before(skewed, order, {"s": ("v", "sum"), "m": ("v", "max")},
                         num_partitions=parts)
    w = Window.orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    expected = skewed.select("id", F.coalesce(F.sum("v").over(w), F.lit(0)).alias("s"),
                             F.max("v").over(w).alias("m"))
    assert {r["id"]: (r["s"], r["m"]) for r in got.collect()} == {
        r["id"]: (r["s"], r["m"]) for r in expected.collect()}


@pytest.mark.parametrize("parts", [1, 6])
def test_grouped_running_before_equals_window(skewed, parts):
    got = running_before(skewed, [("id", False, False)], {"m": ("v", "max"), "s": ("v", "sum")},
                         num_partitions=parts, group_cols=["g"])
    w = Window.partitionBy("g").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    expected = skewed.select("id", F.max("v").over(w).alias("m"),
                             F.coalesce(F.sum("v").over(w), F.lit(0)).alias("s"))
    assert {r["id"]: (r["m"], r["s"]) for r in got.collect()} == {
        r["id"]: (r["m"], r["s"]) for r in expected.collect()}


@pytest.mark.parametrize("hot_rows", [10, 10**9])
def test_running_sum_in_group_equals_window(skewed, hot_rows):
    from quizlake.operators.sequence import running_sum_in_group

    got = running_sum_in_group(skewed, ["g"], [("id", False, False)], "v", "s",
                               hot_rows=hot_rows)
    w = Window.partitionBy("g").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    expected = skewed.select("id", F.sum("v").over(w).alias("s"))
    assert {r["id"]: r["s"] for r in got.collect()} == {
        r["id"]: r["s"] for r in expected.collect()}
