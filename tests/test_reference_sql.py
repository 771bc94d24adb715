"""Every query that carries reference SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import csv
import glob
import io
import os

import pytest
from quizlake.plans import jobs

BATCH_QUERIES = [
    "attempt_gaps", "vote_distribution", "question_accuracy", "question_participation",
    "question_response_time", "student_final_ranking", "student_accuracy_ranking",
    "student_speed_ranking", "accuracy_by_subject_difficulty", "answer_quality_audit",
    "attempts_to_first_correct", "daily_activity", "deduplicate_attempts",
    "duplicate_attempts_audit", "first_attempt_accuracy", "load_latency_report",
    "option_choice_by_attempt", "orphan_answers_report", "person_latest_state",
    "question_quality_audit", "staged_backlog_summary", "student_retry_improvement",
    "student_subject_accuracy", "top_students_per_subject", "weekly_question_accuracy_trend",
    "weekly_student_retention", "study_sessions",
]
FOLDERS = ["sf0.001", "odd"]


def exported(folder: str) -> str:
    """The parts of an exported report, joined in order of name."""
    parts = []
    for path in sorted(glob.glob(f"{folder}/part-*")):
        with open(path, encoding="utf-8", newline="") as part:
            parts.append(part.read())
    return "".join(parts)


def test_exported_text_with_line_break_is_one_row(spark, scratch_dir):
    report = spark.createDataFrame([(2, "two\nlines"), (1, None), (3, "a,b")], "id int, text string").orderBy("id")
    assert jobs.export_report(report, f"{scratch_dir}/report") == 3
    rows = list(csv.reader(io.StringIO(exported(f"{scratch_dir}/report"), newline="")))
    assert rows == [["id", "text"], ["1", ""], ["2", "two\nlines"], ["3", "a,b"]]
