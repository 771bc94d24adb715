"""Approximate aggregates stay within their error bounds; the sample is reproducible."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest

import model
from quizlake.plans import jobs

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_distinct_students_per_question_within_five_percent(spark, base):
    exact = defaultdict(set)
    for r in model.table(base, "quiz_answers"):
        if r["question_id"] is not None:
            exact[r["question_id"]]
            if r["usuario"] is not None:
                exact[r["question_id"]].add(r["usuario"])
    got = {r["question_id"]: r["students_estimate"]
           for r in jobs.approx_question_participation(spark, base).collect()}
    assert set(got) == set(exact)
    for q, users in exact.items():
        assert abs(got[q] - len(users)) <= 0.05 * len(users)


def test_daily_students_within_five_percent(spark, base):
    answers, users = Counter(), defaultdict(set)
    for r in model.table(base, "quiz_answers"):
        if r["datahora"] is not None:
            d = r["datahora"].date()
            answers[d] += 1
            if r["usuario"] is not None:
                users[d].add(r["usuario"])
    got = {r["day"]: r for r in jobs.approx_daily_students(spark, base).collect()}
    assert set(got) == set(answers)
    for d, n in answers.items():
        assert got[d]["answers"] == n
        assert abs(got[d]["students_estimate"] - len(users[d])) <= 0.05 * len(users[d])


def test_gap_percentiles_rank_error(spark, base):
    gaps = defaultdict(list)
    for r in jobs.attempt_gaps(spark, base).collect():
        if r["segundos_resposta"] is not None:
            gaps[r["question_id"]].append(r["segundos_resposta"])
    known = {r["question_id"] for r in model.table(base, "quiz_questions")}
    got = {r["question_id"]: r for r in jobs.approx_gap_percentiles(spark, base).collect()}
    assert set(got) == {q for q in gaps if q in known}
    for q, row in got.items():
        values, n = gaps[q], len(gaps[q])
        assert row["gaps"] == n
        for quantile, col in ((0.5, "p50_seconds"), (0.9, "p90_seconds")):
            v = row[col]
            assert v in values
            assert sum(1 for x in values if x <= v) >= (quantile - 0.01) * n
            assert sum(1 for x in values if x >= v) >= (1 - quantile - 0.01) * n


def test_heavy_students(spark, base):
    counts = Counter(r["usuario"] for r in model.table(base, "quiz_answers")
                     if r["usuario"] is not None)
    total = sum(counts.values())
    got = {r["usuario"]: r for r in jobs.approx_heavy_students(spark, base).collect()}
    for u, n in counts.items():
        if n >= 0.01 * total:
            assert u in got
        if n < 0.009 * total:
            assert u not in got
    for u, r in got.items():
        assert abs(r["answers_estimate"] - counts[u]) <= 0.05 * counts[u]
        assert r["share_estimate"] == pytest.approx(r["answers_estimate"] / total)


def test_sample_is_reproducible_and_sized(spark, base):
    rows = model.table(base, "quiz_answers")
    n = len(rows)
    first = jobs.sample_answers(spark, base).collect()
    second = jobs.sample_answers(spark, base).collect()
    assert sorted(r["id"] for r in first) == sorted(r["id"] for r in second)
    assert abs(len(first) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)
    by_id = {r["id"]: r for r in rows}
    for r in first:
        assert r.asDict() == by_id[r["id"]]
