"""Nightly loader passes against a replay that applies one request after another."""

from __future__ import annotations

import json
import os
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

import model
from quizlake.operators import nightly
from quizlake.plans import jobs
from quizlake.plans.storage import saved
from quizlake.sources.tables import read_requests, read_staged


def replayed(requests: list[dict], staged: list[dict]) -> tuple[Counter, dict, dict]:
    """Appended answers, last texts of each loaded question, and the staging store left at the end."""
    store, arrival = {r["key"]: dict(r["fields"] or {}) for r in staged}, {r["key"]: r["seq"] for r in staged}
    requests, appended, questions = sorted(requests, key=lambda r: r["seq"]), Counter(), {}
    night: list[dict] = []
    for request, following in zip(requests, [*requests[1:], None]):
        night.append(request)
        if following and following["received_at"].date() == request["received_at"].date():
            continue
        touched, before = night, {key: dict(fields) for key, fields in store.items()}
        _, store = model.replay(night, [{"key": key, "fields": fields} for key, fields in store.items()])
        created, night = [key for key in store if key not in before], []
        for key in created:
            arrival[key] = max(arrival.values(), default=0) + 1
        newest: dict = {}
        for key, kind, status, _ in model.classify([{"key": key, "fields": fields} for key, fields in store.items()]):
            if status != "loaded":
                continue
            fields = store.pop(key)
            if kind == "answer":
                appended[touched[-1]["seq"], key, model.parse_staged_int(fields["question_id"]), fields["alternativa_escolhida"],
                         model.parse_staged_time(fields["datahora"]), fields["usuario"], model.parse_staged_int(fields["nro_tentativa"])] += 1
            else:
                number = model.parse_staged_int(key.split(":")[1])
                newest[number] = max(newest.get(number, (-1,)), (arrival[key], fields["question_text"]))
        questions |= {number: text for number, (_, text) in newest.items()}
    return appended, questions, store


def check(spark, base: str, out: str) -> None:
    expected, questions, store = replayed(model.table(base, "api_requests"), model.table(base, "staged_records"))
    for _ in range(2):  # the second replay adds nothing
        rows = jobs.replay_nightly_loads(spark, base, out).collect()
        assert Counter((r.after_seq, r.key, r.question_id, r.alternativa_escolhida, r.datahora, r.usuario, r.nro_tentativa) for r in rows) == expected
    ids = {r.id for r in rows} | {r["id"] for r in model.table(base, "quiz_answers")}
    assert len(ids) == len(rows) + len(model.table(base, "quiz_answers"))
    assert all(len({r.criado_em for r in rows if r.after_seq == seq}) == 1 for seq in {r.after_seq for r in rows})
    written = {r.question_id: r.question_text for r in spark.read.parquet(f"{out}/questions").collect()}
    assert written == {r["question_id"]: r["question_text"] for r in model.table(base, "quiz_questions")} | questions
    left = spark.read.parquet(f"{out}/staging").collect()
    assert {r.key: dict(r.fields) for r in left} == store and len({r.seq for r in left}) == len(left) == len(store)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_nightly_loads_equal_a_replay_request_by_request(spark, data_dir, tmp_path, folder):
    check(spark, os.path.join(data_dir, folder), str(tmp_path / "out"))


def test_records_are_not_dealt_out_by_night(spark, data_dir, tmp_path, monkeypatch):
    """The initial store counts for the first night, so a task for each night would take in all of it."""
    plans, base = {}, os.path.join(data_dir, "sf0.001")

    def noted(df, path):
        plans[os.path.basename(path)] = df._jdf.queryExecution().executedPlan().toString()
        return saved(df, path)

    monkeypatch.setattr(nightly, "saved", noted)
    nightly.replay_nightly_loads(read_requests(spark, base), read_staged(spark, base), str(tmp_path))
    assert "hashpartitioning(key" in plans["records"] and "hashpartitioning(night" not in plans["records"]


def test_few_keys_with_many_requests(spark, tmp_path):
    """Made-up requests that create, change, delete and clear the same few records over and over."""
    rnd, base, when = random.Random(2), str(tmp_path / "tables"), datetime(2026, 3, 1)
    answer = lambda user, attempt: {"question_id": rnd.choice([1, 1, 2**40]), "alternativa_escolhida": rnd.choice("abcd"), "usuario": user,
                                    "datahora": rnd.choice(["01/02/2026 10:00", "2026-02-01"]), "nro_tentativa": attempt}
    question = lambda number: {"question_id": number} | {name: rnd.choice("xyz") for name in model.QUESTION_TEXTS}
    requests = []
    for seq in range(700):
        when += timedelta(hours=rnd.choice([0, 0, 1, 9, -5]))
        user, number = rnd.choice("uvw"), rnd.randint(1, 3)
        key = f"{user}:{rnd.choice([1, 1, 2**40])}:1"
        requests.append((seq, when, *rnd.choice([
            ("POST", "/answer", None, json.dumps(answer(user, 1))), ("POST", "/answers", None, json.dumps([answer(x, 1) for x in "uvvw"])),
            ("POST", "/question", None, json.dumps(question(number))), ("PUT", "/answer/{question_key}", key, json.dumps(answer(user, 1))),
            ("PUT", "/question/{question_key}", str(number), json.dumps(question(number))), ("DELETE", "/answer/{question_key}", key, None),
            ("DELETE", "/question/{question_key}", str(number), None),
            ("DELETE", rnd.choice(["/answers", "/questions"]), None, None) if rnd.random() < 0.2 else ("GET", "/", None, None)])))
    whole = {name: str(value) for name, value in answer("u", 1).items()} | {"question_id": "1", "datahora": "01/02/2026 10:00"}
    staged = [("answer:u:1:1", {k: v for k, v in whole.items() if k != "alternativa_escolhida"}, 1), ("answer:v:1:1", {}, 2),
              ("answer:w:1:1", {"usuario": "w"}, 3), ("question:1", {"assunto": "x"}, 4), ("cache:1", {"a": "b"}, 5), ("question:x", {"question_text": "t"}, 6),
              ("question:2", dict.fromkeys(model.QUESTION_TEXTS[1:], "old"), 7), (f"answer:u:{2**40}:1", whole | {"nro_tentativa": "z"}, 8)]
    make = lambda name, rows, schema: spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{base}/{name}.parquet")
    make("api_requests", requests, "seq long, received_at timestamp_ntz, method string, route string, path_key string, body string")
    make("staged_records", staged, "key string, fields map<string,string>, seq long")
    make("quiz_questions", [], jobs.QUESTIONS_SCHEMA.rpartition(",")[0])
    make("quiz_answers", [(70, 1, "a", None, "x", 1, None)], jobs.ANSWERS_SCHEMA.rpartition(",")[0])
    check(spark, base, str(tmp_path / "out"))
