"""Finding submitted answers that got lost, and loading rejected ones that can be repaired."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlake.functions.exprs import ANSWER_PREFIX, field, parse_answer_time, parse_int32
from quizlake.operators.keyed import live, record_keys
from quizlake.sources.requests import ANSWER_ITEM_ROUTE, answer_submissions, requests_for

#: User name, question id and attempt number behind the prefix of an answer key.
KEY_PARTS = r"(?s)^answer:(.*):([^:]*):([^:]*)\z"
#: Dates as year-month-day or with a two-digit year, and seconds behind the time.
YEAR_FIRST, SHORT_YEAR, SECONDS = r"^(\d{4})-(\d{1,2})-(\d{1,2})(?=\s)", r"^(\d{1,2}| \d)/(\d{1,2})/(\d{2})(?=\s)", r"(:\d{1,2}):(\d{2})\z"


def trace_submitted_answers(requests: DataFrame, staged: DataFrame, answers: DataFrame) -> DataFrame:
    """One row for each submitted answer key: how often it was sent, and where it is now.

    ``state`` is ``loaded`` if the warehouse has the attempt, else ``staged``, else ``deleted`` if a later
    request removed it, else ``lost``.
    """
    sent = answer_submissions(requests).where("error IS NULL").groupBy("key").agg(
        F.first("usuario").alias("usuario"), F.first("question_id").alias("question_id"), F.first("nro_tentativa").alias("nro_tentativa"),
        F.count(F.lit(1)).alias("submissions"), F.max("seq").alias("last_seq"))
    loaded = record_keys(answers, "answer").where("key IS NOT NULL").groupBy("key").agg(F.count(F.lit(1)).alias("warehouse_rows"))
    there = live(staged).select("key", F.lit(True).alias("there"))
    deleted = requests_for(requests, "DELETE", [ANSWER_ITEM_ROUTE]).groupBy(F.concat(F.lit(ANSWER_PREFIX), "path_key").alias("key")).agg(
        F.max("seq").alias("deleted"))
    cleared = requests_for(requests, "DELETE", ["/answers"]).agg(F.max("seq")).scalar()
    rows = sent.join(loaded, "key", "left").join(there, "key", "left").join(deleted, "key", "left")
    state = (F.when(F.col("warehouse_rows") > 0, "loaded").when(F.col("there"), "staged")
             .when(F.greatest("deleted", cleared) > F.col("last_seq"), "deleted").otherwise("lost"))
    return rows.select("key", "usuario", "question_id", "nro_tentativa", "submissions", "last_seq",
                       F.coalesce("warehouse_rows", F.lit(0)).alias("warehouse_rows"), state.alias("state"))


def repair_rejected_answers(classified: DataFrame) -> DataFrame:
    """Rejected answers with the five values that their fields and key give, all null unless all are there.

    Ids and the name come from the key where the field is missing or no number. Times may also have
    the year first, two digits for the year, or seconds. Nothing else is guessed.
    """
    rejected = classified.where("kind = 'answer' AND status = 'rejected'")
    part = lambda i: F.when(F.col("key").rlike(KEY_PARTS), F.regexp_extract("key", KEY_PARTS, i))
    text = field(F.col("fields"), "datahora")
    spelled = F.regexp_replace(F.regexp_replace(text, YEAR_FIRST, "$3/$2/$1"), SHORT_YEAR, "$1/$2/20$3")
    seconds = F.when(spelled.rlike(SECONDS), F.regexp_extract(spelled, SECONDS, 2).cast("int")).otherwise(0)
    time = parse_answer_time(F.when(spelled.rlike(r"\d:\d{1,2}:\d{2}\z"), F.regexp_replace(spelled, SECONDS, "$1")).otherwise(spelled))
    values = {
        "question_id": F.coalesce("p_question_id", parse_int32(part(2))),
        "alternativa_escolhida": field(F.col("fields"), "alternativa_escolhida"),
        "datahora": F.when(seconds < 60, time + F.make_dt_interval(secs=seconds)),
        "usuario": F.coalesce(field(F.col("fields"), "usuario"), part(1)),
        "nro_tentativa": F.coalesce("p_nro_tentativa", parse_int32(part(3))),
    }
    found = rejected.select("key", "seq", "reason", *[value.alias(name) for name, value in values.items()])
    whole = F.lit(True)
    for name in values:
        whole = whole & F.col(name).isNotNull()
    judged = found.withColumn("repaired", whole)
    return judged.select("key", "seq", "reason", "repaired", *[F.when(F.col("repaired"), F.col(name)).alias(name) for name in values])
