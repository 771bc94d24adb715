"""Passes that add up, first batches without answers, strict JSON and other borders."""

from __future__ import annotations

import json
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from quizlake.operators import  graph, keyed, replay
from quizlake.plans import jobs
from quizlake.sources.requests import parse_json
from quizlake.sources.tables import read_requests

ANSWER = {"question_id": "1", "alternativa_escolhida": "a", "datahora": "01/02/2026 10:00", "usuario": "x", "nro_tentativa": "1"}
QUESTION = dict.fromkeys(
    ["question_text", "alternativa_a", "alternativa_b", "alternativa_c", "alternativa_d", "alternativa_correta",
     "dificuldade", "assunto"], "t")


def tables(spark, folder: str, staged: list[tuple]) -> str:
    """A folder with made-up staged records and small warehouse tables."""
    spark.createDataFrame(staged, "key string, fields map<string,string>, seq long").write.parquet(f"{folder}/staged_records.parquet")
    spark.createDataFrame([], jobs.QUESTIONS_SCHEMA).drop("version").write.parquet(f"{folder}/quiz_questions.parquet")
    spark.createDataFrame([(70, 1, "a", None, "x", 1, None)], jobs.ANSWERS_SCHEMA.rpartition(",")[0]).write.parquet(f"{folder}/quiz_answers.parquet")
    return folder


def test_drain_passes_add_up_and_a_replay_adds_nothing(spark, tmp_path):
    first = tables(spark, str(tmp_path / "a"), [("answer:x:1:1", ANSWER, 5), ("answer:x:1:2", {}, 6), ("question:3", QUESTION, 7)])
    second = tables(spark, str(tmp_path / "b"), [("answer:y:1:1", ANSWER, 8), ("question:4", QUESTION, 9)])
    out = str(tmp_path / "out")
    for base in (first, second, second):
        jobs.drain_staging(spark, base, out_dir=out)
    answers = spark.read.parquet(f"{out}/answers").collect()
    assert len(answers) == 2 and len({r["id"] for r in answers} | {70}) == 3
    latest, _ = jobs.newest_questions(spark, out, None)
    assert sorted(r["question_id"] for r in latest.collect()) == [3, 4]


def test_appends_upserts_and_state_are_written(spark, tmp_path):
    base = tables(spark, str(tmp_path / "a"), [("answer:x:1:1", ANSWER, 5), ("question:3", QUESTION, 7)])
    assert jobs.append_staged_answers(spark, base, str(tmp_path / "o")).count() == 1
    assert jobs.append_staged_answers(spark, base, str(tmp_path / "o")).count() == 0
    assert spark.read.parquet(str(tmp_path / "o/answers")).count() == 1
    again = tables(spark, str(tmp_path / "again"), [("answer:x:1:1", ANSWER, 9)])  # the attempt is staged anew
    assert [jobs.append_staged_answers(spark, again, str(tmp_path / "o")).count() for _ in range(2)] == [1, 0]
    ids = [jobs.upsert_staged_questions(spark, base, str(tmp_path / "q")).first()["id"] for _ in range(2)]
    assert ids[0] == ids[1]
    schema, state = "seq long, changed_at timestamp_ntz, event string, key string, value string", []
    for number, rows in enumerate([[(1, None, "hset", "pessoa:1", "a"), (5, None, "del", "pessoa:2", None)],
                                   [(3, None, "del", "pessoa:1", None), (2, None, "hset", "pessoa:2", "late"), (9, None, "hset", "pessoa:3", "c")]]):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"c{number}/key_changes.parquet"))
        state.append({r["key"] for r in jobs.person_latest_state(spark, str(tmp_path / f"c{number}"), str(tmp_path / "s")).collect()})
    assert state == [{"pessoa:1"}, {"pessoa:3"}]


def test_new_records_are_numbered_densely(spark, data_dir):
    requests = read_requests(spark, os.path.join(data_dir, "odd")).withColumn("seq", F.col("seq") + 3 * 10**15)
    staged = spark.createDataFrame([("answer:x:1:1", ANSWER, 5)], "key string, fields map<string,string>, seq long")
    added, _ = keyed.insert_answers(requests, staged)
    seqs = sorted(r["seq"] for r in added.collect())
    assert seqs == list(range(6, 6 + len(seqs))) and seqs


def test_records_of_large_requests_are_numbered_densely(spark):
    body = json.dumps([ANSWER | {"nro_tentativa": i} for i in range(5)])
    requests = spark.createDataFrame([(9 * 10**18 + i, None, "POST", "/answers", None, body.replace('"x"', f'"x{i}"')) for i in range(3)],
                                     "seq long, received_at timestamp_ntz, method string, route string, path_key string, body string")
    staged = spark.createDataFrame([("answer:x:1:1", ANSWER, 5)], "key string, fields map<string,string>, seq long")
    store, _ = replay.apply_api_requests(requests, staged)
    assert sorted(r["seq"] for r in store.collect()) == list(range(5, 21))


@pytest.mark.parametrize("text, whole", [
    ('{"a":1} trailing', False), ('{"a":1,"a":2}', True), ("[1],[2]", False), ("1,2", False), ("", False), ("null", True), (' [1] ', True)])
def test_json_texts_are_one_whole_value(spark, text, whole):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    row = spark.createDataFrame([(text,)], "s string").select(parse_json(F.col("s")).isNotNull().alias("ok")).first()
    assert row["ok"] == whole


def test_components_of_a_long_chain(spark, tmp_path):
    chain = spark.range(2000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = graph.connected_components(chain, str(tmp_path))
    assert found.groupBy("component").count().collect() == [(0, 2001)]
