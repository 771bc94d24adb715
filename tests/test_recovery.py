"""Tracing, repairing, erasing and recommending against plain Python, on the small tables and made-up rows."""

from __future__ import annotations

import json
import math
import os
import re
from collections import Counter
from datetime import datetime

import pytest

import model
from quizlake.plans import jobs


@pytest.fixture(params=["sf0.001", "odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_every_submitted_answer_is_traced(spark, base):
    requests, warehouse = model.table(base, "api_requests"), Counter()
    for r in model.table(base, "quiz_answers"):
        warehouse[r["usuario"], r["question_id"], r["nro_tentativa"]] += 1
    staged = {r["key"] for r in model.table(base, "staged_records") if r["fields"]}
    sent: dict = {}
    for seq, _, v in model.submissions(requests, "/answer", "/answers", model.ANSWER_INTS, model.ANSWER_TEXTS):
        if v:
            sent.setdefault((v["usuario"], v["question_id"], v["nro_tentativa"]), []).append(seq)
    expected = set()
    for parts, seqs in sent.items():
        key = "answer:{}:{}:{}".format(*parts)
        later = [r for r in requests if r["method"] == "DELETE" and r["seq"] > max(seqs) and (
            r["route"] == "/answers" or (r["route"] == "/answer/{question_key}" and "answer:" + (r["path_key"] or "") == key))]
        state = "loaded" if warehouse[parts] else "staged" if key in staged else "deleted" if later else "lost"
        expected.add((key, *parts, len(seqs), max(seqs), warehouse[parts], state))
    assert set(map(tuple, jobs.trace_submitted_answers(spark, base).collect())) == expected


def repaired(key: str, fields: dict) -> tuple | None:
    parts = re.fullmatch(r"answer:(.*):([^:]*):([^:]*)", key, re.DOTALL)
    number = lambda name, i: next((n for n in (model.parse_staged_int(fields.get(name)), model.parse_staged_int(parts and parts[i])) if n is not None), None)
    text, seconds = fields.get("datahora") or "", 0
    if m := re.fullmatch(r"(.*\d:\d{1,2}):(\d{2})", text, re.DOTALL):
        text, seconds = m[1], int(m[2])
    text = re.sub(r"^(\d{4})-(\d{1,2})-(\d{1,2})(?=\s)", r"\3/\2/\1", text)
    text = re.sub(r"^(\d{1,2}| \d)/(\d{1,2})/(\d{2})(?=\s)", r"\1/\2/20\3", text)
    time = model.parse_staged_time(text) if seconds < 60 else None
    name = fields["usuario"] if fields.get("usuario") is not None else parts and parts[1]
    values = number("question_id", 2), fields.get("alternativa_escolhida"), time and time.replace(second=seconds), name, number("nro_tentativa", 3)
    return None if None in values else values


def test_rejected_answers_are_repaired_once(spark, base, tmp_path):
    staged = model.table(base, "staged_records")
    fields = {r["key"]: dict(r["fields"] or {}) for r in staged}
    expected = {key: (reason, repaired(key, fields[key])) for key, kind, status, reason in model.classify(staged) if (kind, status) == ("answer", "rejected")}
    for _ in range(2):  # the second run adds nothing
        out = jobs.repair_rejected_answers(spark, base, str(tmp_path)).collect()
        assert {r["key"]: (r["reason"], tuple(r)[3:] if r["repaired"] else None) for r in out} == expected
    mended = {key for key, (_, values) in expected.items() if values}
    rows = spark.read.parquet(f"{tmp_path}/answers").collect()
    assert mended and sorted(r["key"] for r in rows) == sorted(mended)
    assert len({r["id"] for r in rows} | {r["id"] for r in model.table(base, "quiz_answers")}) == len(rows) + len(model.table(base, "quiz_answers"))
    assert {r["key"] for r in spark.read.parquet(f"{tmp_path}/staging").collect()} == set(fields) - mended


def test_times_are_repaired_only_as_far_as_they_say(spark, tmp_path):
    """Made-up records with every spelling of a time."""
    texts = {"2026-02-03 04:05": datetime(2026, 2, 3, 4, 5), "3/2/26 4:05:59": datetime(2026, 2, 3, 4, 5, 59), "03/02/2026 04:05:07": datetime(2026, 2, 3, 4, 5, 7),
             "2026-02-30 04:05": None, "03/02/2026 04:05:60": None, "03/02/2026 04:05:7": None, "03-02-2026 04:05": None, "2026-02-03T04:05": None, "": None}
    fields = {"alternativa_escolhida": "a", "usuario": "x:y"}
    rows = [(f"answer:x:y:7:{i}", fields | {"datahora": text}, i) for i, text in enumerate(texts)]
    from test_passes import tables

    out = jobs.repair_rejected_answers(spark, tables(spark, str(tmp_path), rows)).collect()
    assert {r["nro_tentativa"]: r["datahora"] for r in out if r["repaired"]} == {i: t for i, t in enumerate(texts.values()) if t}
    assert {(r["question_id"], r["usuario"]) for r in out if r["repaired"]} == {(7, "x:y")}


def test_one_student_is_erased_and_nothing_else(spark, base, tmp_path):
    student, out = "probe.runner", str(tmp_path / "new")
    in_key = lambda key: bool((m := re.fullmatch(r"(.*):[^:]*:[^:]*", key or "", re.DOTALL)) and m[1] == student)
    in_answer = lambda key: key.startswith("answer:") and in_key(key[7:])
    own = lambda item: isinstance(item, dict) and item.get("usuario") == student
    left = {
        "quiz_answers": [r for r in model.table(base, "quiz_answers") if r["usuario"] != student],
        "staged_records": [r for r in model.table(base, "staged_records") if not in_answer(r["key"]) and not (
            r["key"].startswith("answer:") and dict(r["fields"]).get("usuario") == student)],
        "key_changes": [r for r in model.table(base, "key_changes") if not in_answer(r["key"])], "api_requests": []}
    shortened = {}
    for r in model.table(base, "api_requests"):
        body = model.parse_body(r["body"])
        if (r["route"] == "/answer/{question_key}" and in_key(r["path_key"])) or own(body) or (body is None and student in (r["body"] or "")):
            continue
        if isinstance(body, list) and any(map(own, body)):
            shortened[r["seq"]] = [item for item in body if not own(item)]
            if not shortened[r["seq"]]:
                del shortened[r["seq"]]
                continue
        left["api_requests"].append(r)
    counts = {r["table_name"]: tuple(r)[1:] for r in jobs.erase_student(spark, base, out).collect()}
    assert counts == {name: (len(model.table(base, name)) - len(rows), len(shortened) if name == "api_requests" else 0) for name, rows in left.items()}
    for name, rows in left.items():
        plain = lambda r: {k: v for k, v in r.items() if k != "body" or r["seq"] not in shortened}
        assert Counter(map(repr, map(plain, rows))) == Counter(map(repr, map(plain, model.table(out, name))))
    assert {r["seq"]: json.loads(r["body"]) for r in model.table(out, "api_requests") if r["seq"] in shortened} == shortened
    assert {tuple(r)[1:] for r in jobs.erase_student(spark, out).collect()} == {(0, 0)}
