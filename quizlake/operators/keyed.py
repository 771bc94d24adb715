"""Keyed operations on the staging store, applied set-at-a-time.

The staging store is a table ``key STRING, fields MAP<STRING,STRING>, seq BIGINT``; a key
"exists" when its map is non-empty (an empty hash is no hash). The quiz API's single-record
routes become operators over a DataFrame of requests: lookups return one outcome row per
request, and mutations return ``(new_store, outcomes)``. Requests take effect in ``seq`` order;
because only one kind of request is applied per operator, every outcome follows from the
initial state of its key and the request's rank among the requests on that key, so no
request-by-request loop is needed: a join with the store and a per-key aggregate suffice.
Per-key aggregates are partial (map-side) aggregations, so a key hit by many requests does
not concentrate in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlake.functions.exprs import (
    ANSWER_PREFIX,
    QUESTION_PREFIX,
    QUESTION_TEXT_FIELDS,
    answer_key,
    field,
    is_correct,
    question_key,
)
from quizlake.operators.sequence import global_row_number
from quizlake.plans.storage import new_run_dir, saved
from quizlake.sources.requests import (
    ANSWER_INT_FIELDS,
    ANSWER_ITEM_ROUTE,
    ANSWER_TEXT_FIELDS,
    QUESTION_INT_FIELDS,
    QUESTION_ITEM_ROUTE,
    answer_submissions,
    question_submissions,
    requests_for,
    validated_body,
)


def record_keys(df: DataFrame, kind: str) -> DataFrame:
    """Add the staging ``key`` of each answer (``answer:{usuario}:{question_id}:{attempt}``) or
    question (``question:{question_id}``) row; null when a part is missing."""
    if kind == "answer":
        key = answer_key(F.col("usuario"), F.col("question_id"), F.col("nro_tentativa"))
    else:
        key = question_key(F.col("question_id"))
    return df.withColumn("key", key)


def live(staged: DataFrame) -> DataFrame:
    """Records that exist: non-empty hashes."""
    return staged.where(F.size("fields") > 0)


def _item_requests(requests: DataFrame, method: str, route: str, prefix: str) -> DataFrame:
    return requests_for(requests, method, [route]).withColumn(
        "key", F.concat(F.lit(prefix), F.col("path_key"))
    )


def _lookup(requests: DataFrame, staged: DataFrame, route: str, prefix: str) -> DataFrame:
    asks = _item_requests(requests, "GET", route, prefix).select("seq", "key")
    found = live(staged).select("key", F.col("fields"))
    out = asks.join(found, "key", "left")
    return out.select(
        "seq",
        "key",
        F.when(F.col("fields").isNotNull(), F.lit("found")).otherwise(F.lit("not_found"))
        .alias("status"),
        "fields",
    )


def get_questions(requests: DataFrame, staged: DataFrame) -> DataFrame:
    """Answer each ``GET /question/{question_key}``: ``seq, key, status, fields``."""
    return _lookup(requests, staged, QUESTION_ITEM_ROUTE, QUESTION_PREFIX)


def get_answers(requests: DataFrame, staged: DataFrame) -> DataFrame:
    """Answer each ``GET /answer/{question_key}`` (ungraded): ``seq, key, status, fields``."""
    return _lookup(requests, staged, ANSWER_ITEM_ROUTE, ANSWER_PREFIX)


def scan_staged(staged: DataFrame, prefix: str, fields: list[str]) -> DataFrame:
    """Records under ``prefix`` with a non-empty hash, one column per requested field (null
    when the hash lacks it), plus ``key`` and ``seq``."""
    rows = live(staged).where(F.col("key").startswith(prefix))
    return rows.select("key", "seq", *[field(F.col("fields"), f).alias(f) for f in fields])


def list_questions(staged: DataFrame) -> DataFrame:
    """Every staged question (malformed keys included) with its key and stored map."""
    return live(staged).where(F.col("key").startswith(QUESTION_PREFIX)).select("key", "fields")


def grade_answers(staged: DataFrame) -> DataFrame:
    """Every staged answer with ``is_correct``: its chosen option equals the non-empty correct
    option of the staged question named by its ``question_id`` field text; never null."""
    answers = live(staged).where(F.col("key").startswith(ANSWER_PREFIX)).select(
        "key",
        "fields",
        F.concat(F.lit(QUESTION_PREFIX), field(F.col("fields"), "question_id")).alias("qkey"),
    )
    questions = live(staged).select(
        F.col("key").alias("qkey"),
        field(F.col("fields"), "alternativa_correta").alias("correct"),
    ).where(F.col("correct").isNotNull() & (F.col("correct") != ""))
    joined = answers.join(questions, "qkey", "left")
    return joined.select(
        "key",
        "fields",
        is_correct(field(F.col("fields"), "alternativa_escolhida"), F.col("correct"))
        .alias("is_correct"),
    )


def _first_per_key(rows: DataFrame, order_cols: list[str]) -> DataFrame:
    """Rows of ``rows`` that come first for their ``key`` under ``order_cols``."""
    first = rows.groupBy("key").agg(F.min(F.struct(*order_cols)).alias("__first"))
    return rows.join(first, "key").where(
        F.struct(*[F.col(c) for c in order_cols]) == F.col("__first")
    ).drop("__first")


def merge_hashes(staged: DataFrame, new_records: DataFrame) -> DataFrame:
    """Write ``new_records`` into the store like ``HSET``: a new key is added, and on an
    existing key the new fields are set while its other fields stay."""
    new = new_records.select("key", F.col("fields").alias("__nf"), F.col("seq").alias("__ns"))
    joined = staged.join(new, "key", "full_outer")
    kept_old = F.map_filter("fields", lambda k, v: ~F.array_contains(F.map_keys("__nf"), k))
    return joined.select(
        "key",
        F.when(F.col("__nf").isNull(), F.col("fields"))
        .when(F.col("fields").isNull(), F.col("__nf"))
        .otherwise(F.map_concat(kept_old, F.col("__nf")))
        .alias("fields"),
        F.coalesce(F.col("seq"), F.col("__ns")).alias("seq"),
    )


def insert_if_absent(
    subs: DataFrame, staged: DataFrame, marker_field: str, hash_fields: dict
) -> tuple[DataFrame, DataFrame]:
    """First-wins insert of validated submissions: ``(new_records, outcomes)``.

    A submission is ``already_exists`` when the store holds its key with ``marker_field`` or an
    earlier submission (by ``seq``, then position) created it; else ``created``. New records
    get arrival numbers after the store's largest ``seq``, in request order.
    """
    # Several results come from the parsed bodies; they are worked out once.
    subs = saved(subs, f"{new_run_dir(subs.sparkSession, 'submissions')}/validated")
    existing = staged.where(F.array_contains(F.map_keys("fields"), marker_field)).select("key")
    valid = subs.where(F.col("error").isNull())
    winners = _first_per_key(valid, ["seq", "position"]).join(existing, "key", "left_anti")
    created = winners.select("seq", "position", F.lit(True).alias("__created"))
    outcomes = subs.join(created, ["seq", "position"], "left").select(
        "seq",
        "position",
        "key",
        F.when(F.col("error").isNotNull(), F.lit("invalid"))
        .when(F.col("__created"), F.lit("created"))
        .otherwise(F.lit("already_exists"))
        .alias("status"),
    )
    base = staged.agg(F.max("seq")).scalar()
    numbered = global_row_number(winners, [("seq", False, False), ("position", False, False)], "number")
    new_records = numbered.select(
        "key",
        F.create_map(*[x for name, col in hash_fields.items() for x in (F.lit(name), col)])
        .alias("fields"),
        (F.coalesce(base, F.lit(0)) + F.col("number")).alias("seq"),
    )
    return new_records, outcomes


def answer_hash() -> dict:
    """Fields of a staged answer hash, all as text (ids in plain decimal)."""
    return {
        "question_id": F.col("question_id").cast("string"),
        "alternativa_escolhida": F.col("alternativa_escolhida"),
        "datahora": F.col("datahora"),
        "usuario": F.col("usuario"),
        "nro_tentativa": F.col("nro_tentativa").cast("string"),
    }


def question_hash() -> dict:
    """Fields of a staged question hash: the eight texts (the id is only in the key)."""
    return {name: F.col(name) for name in QUESTION_TEXT_FIELDS}


def insert_answers(requests: DataFrame, staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Created answer hashes and outcomes for the logged answer submissions."""
    return insert_if_absent(answer_submissions(requests), staged, "alternativa_escolhida",
                            answer_hash())


def create_answers(requests: DataFrame, staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Submit answers (``POST /answer`` and ``POST /answers``) first-wins into staging.

    Returns the new store (the old one plus one five-field text hash per created key) and
    one outcome per submission: ``seq, position, key, status``.
    """
    new_records, outcomes = insert_answers(requests, staged)
    return merge_hashes(staged, new_records), outcomes


def create_questions(requests: DataFrame, staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Submit questions (``POST /question`` and ``POST /questions``) first-wins into staging.

    The id lives only in the key; the hash holds the eight texts.
    """
    new_records, outcomes = insert_if_absent(
        question_submissions(requests), staged, "question_text", question_hash()
    )
    return merge_hashes(staged, new_records), outcomes


def _update(
    requests: DataFrame,
    staged: DataFrame,
    route: str,
    prefix: str,
    int_fields: list[str],
    text_fields: list[str],
    target: str,
) -> tuple[DataFrame, DataFrame]:
    puts = _item_requests(requests, "PUT", route, prefix)
    checked = validated_body(puts, int_fields, text_fields)
    present = live(staged).select("key", F.lit(True).alias("__present"))
    judged = checked.join(present, "key", "left")
    status = (
        F.when(F.col("error").isNotNull(), F.lit("invalid"))
        .when(F.col("__present"), F.lit("updated"))
        .otherwise(F.lit("not_found"))
    )
    outcomes = judged.select(
        "seq",
        "key",
        status.alias("status"),
        F.when(status == "updated", F.col(target)).alias(target),
    )
    last = (
        outcomes.where(F.col("status") == "updated")
        .groupBy("key")
        .agg(F.max_by(target, "seq").alias("__new"))
    )
    store = staged.join(last, "key", "left").select(
        "key",
        F.when(
            F.col("__new").isNotNull(),
            F.map_concat(
                F.map_filter("fields", lambda k, v: k != target),
                F.create_map(F.lit(target), F.col("__new")),
            ),
        ).otherwise(F.col("fields")).alias("fields"),
        "seq",
    )
    return store, outcomes


def update_questions(requests: DataFrame, staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply ``PUT /question/{question_key}``: only ``question_text`` changes, last write wins.

    Outcomes: ``seq, key, status, question_text`` ('invalid', 'not_found' or 'updated').
    """
    return _update(requests, staged, QUESTION_ITEM_ROUTE, QUESTION_PREFIX, QUESTION_INT_FIELDS,
                   QUESTION_TEXT_FIELDS, "question_text")


def update_answers(requests: DataFrame, staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply ``PUT /answer/{question_key}``: only ``alternativa_escolhida`` changes."""
    return _update(requests, staged, ANSWER_ITEM_ROUTE, ANSWER_PREFIX, ANSWER_INT_FIELDS,
                   ANSWER_TEXT_FIELDS, "alternativa_escolhida")


def _delete(
    requests: DataFrame, staged: DataFrame, route: str, prefix: str
) -> tuple[DataFrame, DataFrame]:
    deletes = _item_requests(requests, "DELETE", route, prefix).select("seq", "key")
    present = live(staged).select("key", F.lit(True).alias("__present"))
    first = deletes.groupBy("key").agg(F.min("seq").alias("__first"))
    judged = deletes.join(present, "key", "left").join(first, "key", "left")
    outcomes = judged.select(
        "seq",
        "key",
        F.when(F.col("__present") & (F.col("seq") == F.col("__first")), F.lit("deleted"))
        .otherwise(F.lit("not_found"))
        .alias("status"),
    )
    removed = outcomes.where(F.col("status") == "deleted").select("key")
    return staged.join(removed, "key", "left_anti"), outcomes


def delete_questions(requests: DataFrame, staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply ``DELETE /question/{question_key}``; answers are not touched.

    The first delete of a present key is 'deleted', every other one 'not_found'.
    """
    return _delete(requests, staged, QUESTION_ITEM_ROUTE, QUESTION_PREFIX)


def delete_answers(requests: DataFrame, staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply ``DELETE /answer/{question_key}``."""
    return _delete(requests, staged, ANSWER_ITEM_ROUTE, ANSWER_PREFIX)


def _clear(
    requests: DataFrame, staged: DataFrame, route: str, prefix: str
) -> tuple[DataFrame, DataFrame]:
    clears = requests_for(requests, "DELETE", [route]).select("seq")
    doomed = live(staged).where(F.col("key").startswith(prefix))
    count = doomed.agg(F.count(F.lit(1))).scalar()
    first = clears.agg(F.min("seq")).scalar()
    outcomes = clears.select(
        "seq",
        F.when(F.col("seq") == first, count).otherwise(F.lit(0)).cast("long").alias("deleted"),
    )
    has_clear = clears.agg(F.count(F.lit(1)) > 0).scalar()
    keep = ~(F.col("key").startswith(prefix) & (F.size("fields") > 0)) | ~has_clear
    return staged.where(keep), outcomes


def clear_questions(requests: DataFrame, staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply ``DELETE /questions``: the first clear removes every staged question and reports
    how many; later clears remove 0. Outcomes: ``seq, deleted``."""
    return _clear(requests, staged, "/questions", QUESTION_PREFIX)


def clear_answers(requests: DataFrame, staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply ``DELETE /answers`` like :func:`clear_questions`, for answer keys."""
    return _clear(requests, staged, "/answers", ANSWER_PREFIX)
