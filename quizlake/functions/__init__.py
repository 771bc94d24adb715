"""Column expressions shared by the quiz jobs."""

from quizlake.functions.exprs import (
    answer_key,
    exact_round2,
    is_correct,
    key_prefix,
    parse_answer_time,
    parse_int32,
    parse_json_int64,
    question_key,
)

__all__ = [
    "answer_key",
    "exact_round2",
    "is_correct",
    "key_prefix",
    "parse_answer_time",
    "parse_int32",
    "parse_json_int64",
    "question_key",
]
