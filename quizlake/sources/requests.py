"""Parsing and validation of API request bodies from the request log.

Bodies are parsed once into Spark's VARIANT type (``try_parse_json``), which keeps the JSON
type of every value: that is what tells a JSON integer from a fraction, a string from a
number, and a scalar from an object. Truncated or otherwise malformed JSON gives a null
variant, so a bad body becomes one ``invalid`` row instead of failing the job.

Each submission is validated on its own (one bad element of a bulk array rejects only that
element). The result is one row per submission with typed, validated columns and an
``error`` column that is null for valid rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizlake.functions.exprs import (
    QUESTION_TEXT_FIELDS,
    answer_key,
    json_scalar_text,
    parse_json_int64,
    question_key,
)

# Model of an answer submission: two integer ids and three scalar texts.
ANSWER_INT_FIELDS = ["question_id", "nro_tentativa"]
ANSWER_TEXT_FIELDS = ["alternativa_escolhida", "datahora", "usuario"]
# Model of a question submission: an integer id and eight scalar texts.
QUESTION_INT_FIELDS = ["question_id"]

ANSWER_SINGLE_ROUTE = "/answer"
ANSWER_BULK_ROUTE = "/answers"
QUESTION_SINGLE_ROUTE = "/question"
QUESTION_BULK_ROUTE = "/questions"
ANSWER_ITEM_ROUTE = "/answer/{question_key}"
QUESTION_ITEM_ROUTE = "/question/{question_key}"


def requests_for(requests: DataFrame, method: str, routes: list[str]) -> DataFrame:
    """Requests of one method on the given route templates (exact match)."""
    return requests.where((F.col("method") == method) & F.col("route").isin(*routes))


def _member(obj: Column, name: str) -> Column:
    return F.try_variant_get(obj, f"$.{name}", "variant")


def _present(value: Column) -> Column:
    return value.isNotNull() & ~F.is_variant_null(value)


def parse_json(text: Column) -> Column:
    """VARIANT of a text that is exactly one JSON value, else null.

    The parser stops after a complete value, so the text is parsed as the first of two array
    elements: anything behind its value either breaks the array or adds elements.
    """
    mark = F.sha2(text, 256)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    whole = (F.size(F.try_variant_get(pair, "$", "array<variant>")) == 2) & (
        F.try_variant_get(pair, "$[1]", "string") == mark)
    return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))


def explode_bodies(requests: DataFrame, single_route: str) -> DataFrame:
    """One row per submitted JSON object: ``seq, position, item`` (a VARIANT), plus one row
    with null ``position`` and null ``item`` for each body that is not of the route's shape.

    A single route takes one JSON object (position 0); a bulk route takes an array whose
    elements are all objects (0-based positions; an empty array gives no row).
    """
    parsed = requests.select("seq", "route", parse_json(F.col("body")).alias("v"))
    is_single = F.col("route") == single_route
    as_array = F.try_variant_get("v", "$", "array<variant>")
    all_objects = F.forall(as_array, lambda e: F.schema_of_variant(e).startswith("OBJECT"))
    items = F.when(
        is_single & F.schema_of_variant("v").startswith("OBJECT"), F.array(F.col("v"))
    ).when(~is_single & all_objects, as_array)
    shaped = parsed.withColumn("items", items)
    good = shaped.where(F.col("items").isNotNull()).select(
        "seq", F.posexplode("items").alias("position", "item")
    )
    bad = shaped.where(F.col("items").isNull()).select(
        "seq",
        F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("variant").alias("item"),
    )
    return good.unionByName(bad)


def _validated(
    items: DataFrame, int_fields: list[str], text_fields: list[str], keep: list[str]
) -> DataFrame:
    cols = [F.col(c) for c in keep]
    checks = [F.col("item").isNotNull()]
    for name in int_fields:
        value = parse_json_int64(_member(F.col("item"), name))
        cols.append(value.alias(name))
        checks.append(value.isNotNull())
    for name in text_fields:
        raw = _member(F.col("item"), name)
        value = F.when(_present(raw), json_scalar_text(raw))
        cols.append(value.alias(name))
        checks.append(value.isNotNull())
    valid = F.lit(True)
    for c in checks:
        valid = valid & c
    cols.append(F.when(~valid, F.lit("invalid")).alias("error"))
    return items.select(*cols)


def answer_submissions(requests: DataFrame) -> DataFrame:
    """Validated answer submissions of ``POST /answer`` and ``POST /answers``.

    Columns: ``seq, position, question_id, nro_tentativa, alternativa_escolhida, datahora,
    usuario, key, error``. ``key`` is ``answer:{usuario}:{question_id}:{nro_tentativa}`` for
    valid rows and null otherwise. The answer time is carried as text, unchecked.
    """
    posts = requests_for(requests, "POST", [ANSWER_SINGLE_ROUTE, ANSWER_BULK_ROUTE])
    items = explode_bodies(posts, ANSWER_SINGLE_ROUTE)
    rows = _validated(items, ANSWER_INT_FIELDS, ANSWER_TEXT_FIELDS, ["seq", "position"])
    key = answer_key(F.col("usuario"), F.col("question_id"), F.col("nro_tentativa"))
    return rows.withColumn("key", F.when(F.col("error").isNull(), key))


def question_submissions(requests: DataFrame) -> DataFrame:
    """Validated question submissions of ``POST /question`` and ``POST /questions``.

    Columns: ``seq, position, question_id`` and the eight texts, then ``key, error``.
    """
    posts = requests_for(requests, "POST", [QUESTION_SINGLE_ROUTE, QUESTION_BULK_ROUTE])
    items = explode_bodies(posts, QUESTION_SINGLE_ROUTE)
    rows = _validated(items, QUESTION_INT_FIELDS, QUESTION_TEXT_FIELDS, ["seq", "position"])
    return rows.withColumn(
        "key", F.when(F.col("error").isNull(), question_key(F.col("question_id")))
    )


def validated_body(requests: DataFrame, int_fields: list[str], text_fields: list[str]) -> DataFrame:
    """For requests whose body must be one object (updates): the request columns plus the
    validated model fields and ``error`` ('invalid' unless the body is one valid object)."""
    parsed = requests.withColumn("__v", parse_json(F.col("body")))
    shaped = parsed.withColumn(
        "item", F.when(F.schema_of_variant("__v").startswith("OBJECT"), F.col("__v"))
    )
    keep = [c for c in requests.columns if c not in int_fields + text_fields]
    return _validated(shaped, int_fields, text_fields, keep)
