"""Erasing one student's data from the tables, and nothing else.

Each function marks the rows of a table: ``gone`` rows are the student's and leave, ``shortened`` ones
stay without the student's part. Names are compared exactly. Answer keys are read from the right, as
names may hold colons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizlake.functions.exprs import ANSWER_PREFIX, field
from quizlake.sources.requests import ANSWER_ITEM_ROUTE, parse_json

#: The parts of an answer key behind its prefix.
KEY_PARTS = r"(?s)^(.*):[^:]*:[^:]*\z"


def names(part: Column, student: str) -> Column:
    """Whether an answer key without its prefix is the student's."""
    return F.coalesce(part.rlike(KEY_PARTS) & (F.regexp_extract(part, KEY_PARTS, 1) == student), F.lit(False))


def key_names(key: Column, student: str) -> Column:
    return key.startswith(ANSWER_PREFIX) & names(F.substr(key, F.lit(len(ANSWER_PREFIX) + 1)), student)


def mark_answers(answers: DataFrame, student: str) -> DataFrame:
    return answers.withColumns({"gone": F.col("usuario").eqNullSafe(student), "shortened": F.lit(False)})


def mark_staged(staged: DataFrame, student: str) -> DataFrame:
    own = F.col("key").startswith(ANSWER_PREFIX) & field(F.col("fields"), "usuario").eqNullSafe(student)
    return staged.withColumns({"gone": own | key_names(F.col("key"), student), "shortened": F.lit(False)})


def mark_changes(changes: DataFrame, student: str) -> DataFrame:
    return changes.withColumns({"gone": key_names(F.col("key"), student), "shortened": F.lit(False)})


def mark_requests(requests: DataFrame, student: str) -> DataFrame:
    """Requests with the student's elements cut out of bodies that are arrays.

    A request is gone if its path or its whole body is the student's, or if its body is no JSON and
    contains the name.
    """
    def own(item: Column) -> Column:
        name = F.try_variant_get(item, "$.usuario", "variant")
        return F.coalesce((F.schema_of_variant(name) == "STRING") & (F.try_variant_get(name, "$", "string") == student), F.lit(False))

    parsed = requests.withColumn("json__", parse_json(F.col("body"))).withColumn(
        "items__", F.when(F.schema_of_variant("json__").startswith("ARRAY"), F.try_variant_get("json__", "$", "array<variant>")))
    kept = parsed.withColumn("kept__", F.filter("items__", lambda item: ~own(item)))
    path = (F.col("route") == ANSWER_ITEM_ROUTE) & names(F.col("path_key"), student)
    fewer = F.coalesce(F.size("kept__") < F.size("items__"), F.lit(False)) & F.col("items__").isNotNull()
    broken = F.col("json__").isNull() & F.coalesce(F.contains("body", F.lit(student)), F.lit(False))
    gone = path | own(F.col("json__")) | broken | (fewer & (F.size("kept__") == 0))
    body = F.concat(F.lit("["), F.array_join(F.transform("kept__", lambda item: F.to_json(item)), ","), F.lit("]"))
    marked = kept.withColumns({"gone": gone, "shortened": fewer & ~gone})
    return marked.withColumn("body", F.when(F.col("shortened"), body).otherwise(F.col("body"))).drop("json__", "items__", "kept__")
