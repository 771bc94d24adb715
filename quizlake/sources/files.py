"""Submissions from JSON files: each file holds one JSON array of questions or answers.

Files are taken in name order and elements in array order, so the position of every element
in the whole batch is known (``seq`` is the file's rank, ``position`` the element index), which
is what first-wins insertion needs. Each file is read whole by one task, so large loads should
be split into many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quizlake.sources.requests import (
    ANSWER_BULK_ROUTE,
    QUESTION_BULK_ROUTE,
    answer_submissions,
    question_submissions,
)


def _as_requests(spark: SparkSession, path: str, route: str) -> DataFrame:
    files = spark.read.text(path, wholetext=True).select(
        F.col("value").alias("body"), F.input_file_name().alias("file"))
    ranks = files.select("file").distinct().withColumn(
        "seq", F.row_number().over(Window.orderBy("file")).cast("long"))
    return files.join(ranks, "file").select(
        "seq", F.lit(None).cast("timestamp_ntz").alias("received_at"),
        F.lit("POST").alias("method"), F.lit(route).alias("route"),
        F.lit(None).cast("string").alias("path_key"), "body")


def read_questions(spark: SparkSession, path: str) -> DataFrame:
    """Validated question submissions from JSON array files under ``path``."""
    return question_submissions(_as_requests(spark, path, QUESTION_BULK_ROUTE))


def read_answers(spark: SparkSession, path: str) -> DataFrame:
    """Validated answer submissions from JSON array files under ``path``."""
    return answer_submissions(_as_requests(spark, path, ANSWER_BULK_ROUTE))
