"""Plan checks: no Python in the row path, filters and projections reach the Parquet scan,
and answers are aggregated before they meet the question table."""

from __future__ import annotations

import os

import pytest

from quizlake.plans import jobs

JOBS = ["vote_distribution", "question_accuracy", "question_participation",
        "accuracy_by_subject_difficulty", "daily_activity", "student_subject_accuracy",
        "duplicate_attempts_audit", "grade_answers", "get_questions", "request_traffic_summary",
        "approx_question_participation", "top_students_per_subject", "load_latency_report"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_udf_and_pruned_scans(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython"):
        assert marker not in plan
    assert "FileScan parquet" in plan


def test_answers_scan_reads_only_needed_columns(spark, data_dir):
    df = jobs.question_accuracy(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    answers_scans = [line for line in plan.splitlines()
                     if "FileScan parquet" in line and "quiz_answers" in line]
    assert answers_scans
    for line in answers_scans:
        assert "usuario" not in line and "criado_em" not in line
        assert "IsNotNull(question_id)" in line


def test_question_accuracy_aggregates_before_join(spark, data_dir):
    df = jobs.question_accuracy(spark, os.path.join(data_dir, "sf0.001"))
    lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    answers = next(i for i, line in enumerate(lines) if "Relation" in line and "usuario" in line)
    join_above = max(i for i, line in enumerate(lines[:answers]) if "Join" in line)
    assert any("Aggregate" in line for line in lines[join_above + 1:answers])
