"""Readers for the quiz tables and the request log."""

from quizlake.sources.tables import (
    read_answers_table,
    read_key_changes,
    read_questions_table,
    read_requests,
    read_staged,
    read_table,
)

__all__ = [
    "read_answers_table",
    "read_key_changes",
    "read_questions_table",
    "read_requests",
    "read_staged",
    "read_table",
]
