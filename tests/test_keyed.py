"""Keyed staging operators against a sequential dictionary model of the store."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

import model
from quizlake.operators import keyed
from quizlake.sources.tables import read_requests, read_staged

FOLDERS = ["sf0.001", "odd"]


def _tuples(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


@pytest.fixture(params=FOLDERS)
def tables(request, spark, data_dir):
    base = os.path.join(data_dir, request.param)
    return (read_requests(spark, base), read_staged(spark, base),
            model.table(base, "api_requests"), model.table(base, "staged_records"))


def test_submit_answers(tables):
    req, staged, preq, pstaged = tables
    _, outcomes = keyed.create_answers(req, staged)
    got = _tuples(outcomes, ["seq", "position", "key", "status"])
    assert got == sorted(model.submit(preq, pstaged, "answer"), key=repr)


def test_submit_questions(tables):
    req, staged, preq, pstaged = tables
    _, outcomes = keyed.create_questions(req, staged)
    got = _tuples(outcomes, ["seq", "position", "key", "status"])
    assert got == sorted(model.submit(preq, pstaged, "question"), key=repr)


@pytest.mark.parametrize("kind", ["question", "answer"])
def test_delete(tables, kind):
    req, staged, preq, pstaged = tables
    op = keyed.delete_questions if kind == "question" else keyed.delete_answers
    store, outcomes = op(req, staged)
    expected = model.delete(preq, pstaged, f"/{kind}/{{question_key}}", f"{kind}:")
    assert _tuples(outcomes, ["seq", "key", "status"]) == sorted(expected, key=repr)
    deleted = {k for _, k, s in expected if s == "deleted"}
    assert {r["key"] for r in store.collect()} == {r["key"] for r in pstaged} - deleted


@pytest.mark.parametrize("kind", ["question", "answer"])
def test_update(tables, kind):
    req, staged, preq, pstaged = tables
    if kind == "question":
        store, outcomes = keyed.update_questions(req, staged)
        expected = model.update(preq, pstaged, "/question/{question_key}", "question:",
                                ["question_id"], model.QUESTION_TEXTS, "question_text")
        target = "question_text"
    else:
        store, outcomes = keyed.update_answers(req, staged)
        expected = model.update(preq, pstaged, "/answer/{question_key}", "answer:",
                                model.ANSWER_INTS, model.ANSWER_TEXTS, "alternativa_escolhida")
        target = "alternativa_escolhida"
    assert _tuples(outcomes, ["seq", "key", "status", target]) == sorted(expected, key=repr)
    last = {}
    for _, key, status, value in sorted(expected):
        if status == "updated":
            last[key] = value
    stored = {r["key"]: r["fields"] for r in store.collect()}
    for key, value in last.items():
        assert stored[key][target] == value


@pytest.mark.parametrize("kind", ["question", "answer"])
def test_lookup(tables, kind):
    req, staged, preq, pstaged = tables
    op = keyed.get_questions if kind == "question" else keyed.get_answers
    expected = model.lookup(preq, pstaged, f"/{kind}/{{question_key}}", f"{kind}:")
    assert _tuples(op(req, staged), ["seq", "key", "status"]) == sorted(expected, key=repr)


@pytest.mark.parametrize("kind", ["question", "answer"])
def test_clear(tables, kind):
    req, staged, preq, pstaged = tables
    op = keyed.clear_questions if kind == "question" else keyed.clear_answers
    store, outcomes = op(req, staged)
    expected = model.clear(preq, pstaged, f"/{kind}s", f"{kind}:")
    assert _tuples(outcomes, ["seq", "deleted"]) == sorted(expected, key=repr)
    if expected:
        assert not [r for r in store.collect()
                    if r["key"].startswith(f"{kind}:") and r["fields"]]


def test_grade_answers(tables):
    _, staged, _, pstaged = tables
    store = model.store_of(pstaged)
    expected = []
    for key, fields in store.items():
        if not key.startswith("answer:"):
            continue
        q = store.get(f"question:{fields['question_id']}") if "question_id" in fields else None
        correct = (q or {}).get("alternativa_correta")
        expected.append((key, bool(correct) and fields.get("alternativa_escolhida") == correct))
    got = _tuples(keyed.grade_answers(staged), ["key", "is_correct"])
    assert got == sorted(expected, key=repr)


REQUEST_SCHEMA = (
    "seq bigint, received_at timestamp_ntz, method string, route string, path_key string, "
    "body string"
)
STAGED_SCHEMA = "key string, fields map<string,string>, seq bigint"


def test_hand_written_edge_cases(spark):
    """One key twice in a batch, unknown keys, a user name with ':' and a bad element."""
    t = dt.datetime(2025, 1, 1)
    good = {"question_id": 7, "alternativa_escolhida": "c", "datahora": "1/5/2025 9:7",
            "usuario": "a:b", "nro_tentativa": "2"}
    other = dict(good, alternativa_escolhida="d")
    bad = dict(good, question_id=1.5)
    rows = [
        (1, t, "POST", "/answers", None, json.dumps([good, other, bad])),
        (2, t, "POST", "/answer", None, '{"question_id": 7, "truncated'),
        (3, t, "DELETE", "/answer/{question_key}", "a:b:7:2", None),
        (4, t, "DELETE", "/answer/{question_key}", "a:b:7:2", None),
        (5, t, "GET", "/answer/{question_key}", "nobody:1:1", None),
    ]
    req = spark.createDataFrame(rows, REQUEST_SCHEMA)
    staged = spark.createDataFrame([], STAGED_SCHEMA)
    store, outcomes = keyed.create_answers(req, staged)
    assert _tuples(outcomes, ["seq", "position", "key", "status"]) == sorted([
        (1, 0, "answer:a:b:7:2", "created"),
        (1, 1, "answer:a:b:7:2", "already_exists"),
        (1, 2, None, "invalid"),
        (2, None, None, "invalid"),
    ], key=repr)
    fields = store.collect()[0]["fields"]
    assert fields["alternativa_escolhida"] == "c" and fields["nro_tentativa"] == "2"
    store2, deletes = keyed.delete_answers(req, store)
    assert _tuples(deletes, ["seq", "status"]) == [(3, "deleted"), (4, "not_found")]
    assert store2.count() == 0
    assert _tuples(keyed.get_answers(req, store), ["status"]) == [("not_found",)]
