"""Parquet readers for the five quiz tables.

Tables live as ``{base_dir}/{name}.parquet`` (a file or a folder of part files). Readers
return lazy DataFrames, so projections and filters of later steps reach the Parquet scan
(column pruning and predicate pushdown happen in Catalyst).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

QUESTIONS = "quiz_questions"
ANSWERS = "quiz_answers"
STAGED = "staged_records"
REQUESTS = "api_requests"
KEY_CHANGES = "key_changes"


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of ``base_dir`` by name."""
    return spark.read.parquet(table_path(base_dir, name))


def read_questions_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warehouse question dimension: one row per question."""
    return read_table(spark, base_dir, QUESTIONS)


def read_answers_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warehouse answer facts: one row per loaded attempt."""
    return read_table(spark, base_dir, ANSWERS)


def read_staged(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot of the staging store: ``key, fields map<string,string>, seq``."""
    return read_table(spark, base_dir, STAGED)


def read_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """API request log: ``seq, received_at, method, route, path_key, body``.

    JSON allows an object to repeat a name; the session is set to keep the last value then.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return read_table(spark, base_dir, REQUESTS)


def read_key_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change feed of the staging store: ``seq, changed_at, event, key, value``."""
    return read_table(spark, base_dir, KEY_CHANGES)
