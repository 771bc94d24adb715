"""Audits and summaries without reference SQL, against plain-Python computations."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest

import model
from quizlake.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.1"])
def test_request_traffic_summary(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    expected = Counter()
    bodies, bad = Counter(), Counter()
    for r in model.table(base, "api_requests"):
        k = (r["received_at"].date(), r["method"], r["route"])
        expected[k] += 1
        if r["body"] is not None:
            bodies[k] += 1
            try:
                json.loads(r["body"])
            except ValueError:
                bad[k] += 1
    got = {(r["day"], r["method"], r["route"]): (r["requests"], r["with_body"], r["bad_json"])
           for r in jobs.request_traffic_summary(spark, base).collect()}
    assert got == {k: (n, bodies[k], bad[k]) for k, n in expected.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quarantine_summary_and_reconcile(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    classified = model.classify(model.table(base, "staged_records"))
    expected = Counter((kind, reason) for _, kind, status, reason in classified
                       if status == "rejected")
    got = {(r["kind"], r["reason"]): r["records"]
           for r in jobs.quarantine_reason_summary(spark, base).collect()}
    assert got == dict(expected)
    rec = {r["kind"]: r for r in jobs.reconcile_drain(spark, base).collect()}
    for kind in ("answer", "question"):
        rows = [c for c in classified if c[1] == kind]
        assert rec[kind]["staged"] == len(rows)
        assert rec[kind]["loaded"] == sum(1 for c in rows if c[2] == "loaded")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_question_change_diff(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    staged = model.table(base, "staged_records")
    loaded = {k for k, kind, status, _ in model.classify(staged)
              if kind == "question" and status == "loaded"}
    latest = {}
    for r in sorted(staged, key=lambda r: r["seq"]):
        if r["key"] in loaded:
            latest[int(r["key"].split(":")[1].strip())] = dict(r["fields"])
    old = {r["question_id"]: r for r in model.table(base, "quiz_questions")}
    expected = {}
    for qid, fields in latest.items():
        if qid in old:
            changed = [c for c in model.QUESTION_TEXTS if fields.get(c) != old[qid][c]]
            if changed:
                expected[qid] = changed
    got = {r["question_id"]: list(r["changed"])
           for r in jobs.question_change_diff(spark, base).collect()}
    assert got == expected
