"""Drain pass: classification against a plain-Python model, loading laws, replay safety."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import model
from quizlake.operators import load
from quizlake.plans import jobs
from quizlake.sources.tables import read_answers_table, read_questions_table, read_staged

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(params=FOLDERS)
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_classification_matches_model(spark, base):
    classified = load.classify_staged(read_staged(spark, base))
    got = sorted(tuple(r) for r in load.drain_outcomes(classified).collect())
    expected = sorted(model.classify(model.table(base, "staged_records")))
    assert got == expected


def test_loaded_plus_rejected_plus_skipped_is_staged(spark, base):
    rec = jobs.reconcile_drain(spark, base).collect()
    assert {r["kind"] for r in rec} == {"answer", "question"}
    for r in rec:
        assert r["staged"] == r["loaded"] + r["rejected"] + r["skipped"]
        assert r["remaining"] == r["rejected"] + r["skipped"]


def test_appended_answers(spark, base):
    staged = read_staged(spark, base)
    answers = read_answers_table(spark, base)
    appended = load.append_staged_answers(load.classify_staged(staged), answers)
    rows = appended.collect()
    loaded = [k for k, kind, s, _ in model.classify(model.table(base, "staged_records"))
              if kind == "answer" and s == "loaded"]
    assert sorted(r["key"] for r in rows) == sorted(loaded)
    ids = [r["id"] for r in rows]
    assert len(set(ids)) == len(ids)
    assert not set(ids) & {r["id"] for r in answers.select("id").collect()}
    assert len({r["criado_em"] for r in rows}) <= 1
    fields = {r["key"]: dict(r["fields"]) for r in model.table(base, "staged_records")}
    for r in rows:
        f = fields[r["key"]]
        assert r["usuario"] == f["usuario"]
        assert r["alternativa_escolhida"] == f["alternativa_escolhida"]
        assert r["datahora"] == model.parse_staged_time(f["datahora"])
        assert r["question_id"] == model.parse_staged_int(f["question_id"])


def test_upsert_keeps_ids_and_is_idempotent(spark, base):
    questions = read_questions_table(spark, base)
    latest = load.latest_staged_questions(load.classify_staged(read_staged(spark, base)))
    once = spark.createDataFrame(load.upsert_questions(latest, questions).collect(),
                                 questions.schema)
    twice = load.upsert_questions(latest, once)
    cols = [c for c in questions.columns]
    assert sorted(map(tuple, once.select(cols).collect()), key=repr) == sorted(
        map(tuple, twice.select(cols).collect()), key=repr)
    old = {r["question_id"]: (r["id"], r["criado_em"]) for r in questions.collect()}
    merged = once.collect()
    assert len({r["question_id"] for r in merged}) == len(merged)
    assert len({r["id"] for r in merged}) == len(merged)
    for r in merged:
        if r["question_id"] in old:
            assert (r["id"], r["criado_em"]) == old[r["question_id"]]
    staged_latest = {r["question_id"]: r for r in latest.collect()}
    for r in merged:
        if r["question_id"] in staged_latest:
            assert r["question_text"] == staged_latest[r["question_id"]]["question_text"]


def test_drain_writes_and_replay_adds_nothing(spark, base, scratch_dir):
    staged = read_staged(spark, base)
    q, a = read_questions_table(spark, base), read_answers_table(spark, base)
    outcomes, _ = jobs.run_drain(spark, staged, q, a, scratch_dir, batch=1)
    n_loaded = outcomes.where(F.col("status") == "loaded").count()
    first = spark.read.parquet(f"{scratch_dir}/answers").count()
    jobs.run_drain(spark, staged, q, a, scratch_dir, batch=1)
    assert spark.read.parquet(f"{scratch_dir}/answers").count() == first
    assert first == outcomes.where(
        (F.col("status") == "loaded") & (F.col("kind") == "answer")).count()
    left = spark.read.parquet(f"{scratch_dir}/staging")
    assert left.count() == staged.count() - n_loaded
    rejects = spark.read.parquet(f"{scratch_dir}/rejects")
    assert rejects.count() == outcomes.where(F.col("status") == "rejected").count()
