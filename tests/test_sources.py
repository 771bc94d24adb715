"""JSON array files, staged scans and strict answer-time parsing."""

from __future__ import annotations

import json
import os

from quizlake.operators.keyed import scan_staged
from quizlake.plans import jobs
from quizlake.sources.files import read_answers, read_questions
from quizlake.sources.tables import read_staged

import model


def test_json_array_files_keep_file_and_element_order(spark, tmp_path):
    folder = tmp_path / "answers"
    folder.mkdir()
    # Made-up submissions for the test: the second file repeats a key of the first.
    first = [{"question_id": 1, "alternativa_escolhida": "a", "datahora": "02/03/2026 14:05",
              "usuario": "ana.prova", "nro_tentativa": 1},
             {"question_id": "2", "alternativa_escolhida": "b", "datahora": "02/03/2026 14:05",
              "usuario": "Beto", "nro_tentativa": 1.0},
             {"question_id": 3, "usuario": "carla", "nro_tentativa": 1}]
    second = [first[0]]
    (folder / "a.json").write_text(json.dumps(first))
    (folder / "b.json").write_text(json.dumps(second))
    rows = sorted((r["seq"], r["position"], r["key"], r["error"])
                  for r in read_answers(spark, str(folder)).collect())
    assert rows == [(1, 0, "answer:ana.prova:1:1", None), (1, 1, "answer:Beto:2:1", None),
                    (1, 2, None, "invalid"), (2, 0, "answer:ana.prova:1:1", None)]
    qfolder = tmp_path / "questions"
    qfolder.mkdir()
    (qfolder / "q.json").write_text(json.dumps([{
        "question_id": 7, "question_text": "t", "alternativa_a": "a", "alternativa_b": "b",
        "alternativa_c": "c", "alternativa_d": "d", "alternativa_correta": "c",
        "dificuldade": "fácil", "assunto": "geek"}]))
    assert [r["key"] for r in read_questions(spark, str(qfolder)).collect()] == ["question:7"]


def test_scan_staged_expands_fields(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    out = {r["key"]: r for r in scan_staged(read_staged(spark, base), "question:",
                                             ["question_text", "assunto"]).collect()}
    expected = {r["key"]: dict(r["fields"]) for r in model.table(base, "staged_records")
                if r["key"].startswith("question:") and r["fields"]}
    assert set(out) == set(expected)
    for k, f in expected.items():
        assert out[k]["question_text"] == f.get("question_text")
        assert out[k]["assunto"] == f.get("assunto")


def test_parse_answer_times_matches_model(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    got = {r["key"]: r["parsed"] for r in jobs.parse_answer_times(spark, base).collect()}
    for r in model.table(base, "staged_records"):
        fields = dict(r["fields"] or {})
        if r["key"].startswith("answer:") and fields:
            assert got[r["key"]] == model.parse_staged_time(fields.get("datahora"))
