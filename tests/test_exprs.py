"""Exact ratios, strict time and integer parsing, and staging keys."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quizlake.functions.exprs import (
    answer_key,
    exact_percent,
    exact_round2,
    is_correct,
    key_prefix,
    parse_answer_time,
    parse_int32,
)


def _one(spark, expr):
    return spark.range(1).select(expr.alias("x")).first()["x"]


@pytest.mark.parametrize(
    "num,den,expected",
    [(23, 160, 14.38), (1, 3, 33.33), (2, 3, 66.67), (0, 5, 0.0), (5, 5, 100.0), (12, 28, 42.86)],
)
def test_exact_percent(spark, num, den, expected):
    assert _one(spark, exact_percent(F.lit(num), F.lit(den))) == expected


def test_exact_round2_rounds_half_away_from_zero(spark):
    assert _one(spark, exact_round2(F.lit(60), F.lit(201))) == 0.3
    assert _one(spark, exact_round2(F.lit(-1), F.lit(8))) == -0.13
    assert _one(spark, exact_round2(F.lit(1), F.lit(8))) == 0.13
    assert _one(spark, exact_round2(F.lit(5), F.lit(0))) is None


def test_exact_round2_large_denominator(spark):
    # 10**12 + 1 answers: a double quotient would lose the last digits.
    n, d = 5 * 10**11 + 1, 10**12
    assert _one(spark, exact_percent(F.lit(n), F.lit(d))) == 50.0


@pytest.mark.parametrize(
    "text,expected",
    [
        ("19/05/2025 09:47", dt.datetime(2025, 5, 19, 9, 47)),
        ("1/5/2025 9:7", dt.datetime(2025, 5, 1, 9, 7)),
        ("19/05/2025    09:47", dt.datetime(2025, 5, 19, 9, 47)),
        (" 5/05/2025 09:47", dt.datetime(2025, 5, 5, 9, 47)),
        ("31/02/2025 10:00", None),
        ("19/05/25 09:47", None),
        ("19/05/2025 09:47:30", None),
        ("2025-05-19 09:47", None),
        ("05/19/2025 09:47", None),
        ("", None),
        ("19/05/2025 24:00", None),
        ("19/05/2025 09:47\n", None),
    ],
)
def test_parse_answer_time(spark, text, expected):
    assert _one(spark, parse_answer_time(F.lit(text))) == expected


@pytest.mark.parametrize(
    "text,expected",
    [("7", 7), (" 12 ", 12), ("-3", -3), ("+4", 4), ("3000000000", None), ("x1m", None),
     ("1.0", None), ("", None)],
)
def test_parse_int32(spark, text, expected):
    assert _one(spark, parse_int32(F.lit(text))) == expected


def test_answer_key_round_trip_with_colon_in_name(spark):
    key = _one(spark, answer_key(F.lit("a:b"), F.lit(7), F.lit(2)))
    assert key == "answer:a:b:7:2"
    # Parsed from the right: the last two segments are the integers.
    assert key.rsplit(":", 2) == ["answer:a:b", "7", "2"]
    assert _one(spark, answer_key(F.lit(None).cast("string"), F.lit(7), F.lit(2))) is None


def test_key_prefix_and_correctness(spark):
    assert _one(spark, key_prefix(F.lit("pessoa:1"))) == "pessoa"
    assert _one(spark, key_prefix(F.lit("pessoa1"))) == "pessoa1"
    assert _one(spark, is_correct(F.lit("C"), F.lit("c"))) is False
    assert _one(spark, is_correct(F.lit(None).cast("string"), F.lit("c"))) is False
    assert _one(spark, is_correct(F.lit("c"), F.lit("c"))) is True
