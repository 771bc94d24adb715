"""Loading staged records into the warehouse tables.

One drain pass classifies every staged answer and question record, appends the loadable
answers to the answer facts (no duplicate check, as the warehouse has no natural key for
attempts), merges the loadable questions into the question dimension by ``question_id``
(staged texts win, existing ``id`` and ``criado_em`` stay), and leaves rejected and empty
records in staging. All of it is expressed as column expressions, one aggregate and joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizlake.functions.exprs import (
    ANSWER_FIELDS,
    ANSWER_PREFIX,
    QUESTION_PREFIX,
    QUESTION_TEXT_FIELDS,
    field,
    parse_answer_time,
    parse_int32,
)

QUESTION_COLUMNS = ["id", "question_id", *QUESTION_TEXT_FIELDS, "criado_em"]
ANSWER_COLUMNS = [
    "id",
    "question_id",
    "alternativa_escolhida",
    "datahora",
    "usuario",
    "nro_tentativa",
    "criado_em",
]


def _all_present(names: list[str]) -> Column:
    ok = F.lit(True)
    for name in names:
        ok = ok & field(F.col("fields"), name).isNotNull()
    return ok


def classify_staged(staged: DataFrame) -> DataFrame:
    """Classify answer and question records the way the loader treats them.

    Adds ``kind`` ('answer' / 'question'), ``status`` ('loaded', 'rejected', 'skipped') and
    ``reason`` (first of 'missing_field', 'bad_integer', 'bad_datetime'; null unless rejected),
    plus the parsed ``p_question_id``, ``p_nro_tentativa`` and ``p_datahora``. Other keys are
    dropped. Answers take ``question_id`` from the hash, questions from the key's second
    ``:``-separated segment.
    """
    is_answer = F.col("key").startswith(ANSWER_PREFIX)
    is_question = F.col("key").startswith(QUESTION_PREFIX)
    rows = staged.where(is_answer | is_question).withColumn(
        "kind", F.when(is_answer, F.lit("answer")).otherwise(F.lit("question"))
    )
    answer = F.col("kind") == "answer"
    qid_text = F.when(answer, field(F.col("fields"), "question_id")).otherwise(
        F.split_part(F.col("key"), F.lit(":"), F.lit(2))
    )
    rows = rows.select(
        "*",
        parse_int32(qid_text).alias("p_question_id"),
        F.when(answer, parse_int32(field(F.col("fields"), "nro_tentativa"))).alias(
            "p_nro_tentativa"
        ),
        F.when(answer, parse_answer_time(field(F.col("fields"), "datahora"))).alias("p_datahora"),
    )
    missing = F.when(answer, ~_all_present(ANSWER_FIELDS)).otherwise(
        ~_all_present(QUESTION_TEXT_FIELDS)
    )
    bad_int = F.col("p_question_id").isNull() | (answer & F.col("p_nro_tentativa").isNull())
    bad_time = answer & F.col("p_datahora").isNull()
    reason = (
        F.when(F.size("fields") == 0, F.lit(None))
        .when(missing, F.lit("missing_field"))
        .when(bad_int, F.lit("bad_integer"))
        .when(bad_time, F.lit("bad_datetime"))
    )
    status = (
        F.when(F.size("fields") == 0, F.lit("skipped"))
        .when(reason.isNotNull(), F.lit("rejected"))
        .otherwise(F.lit("loaded"))
    )
    return rows.withColumn("reason", reason.cast("string")).withColumn("status", status)


def drain_outcomes(classified: DataFrame) -> DataFrame:
    """``key, kind, status, reason`` of a classified staging store."""
    return classified.select("key", "kind", "status", "reason")


def conform_answers(classified: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Loaded staged answers as typed warehouse columns, with their ``key``, ``seq`` and the columns ``keep``.

    ``question_id`` comes from the hash (not the key), the integers and the time are the parsed
    values, and the chosen option and the student name are the field texts unchanged.
    """
    loaded = classified.where((F.col("kind") == "answer") & (F.col("status") == "loaded"))
    return loaded.select(
        "key",
        "seq",
        F.col("p_question_id").alias("question_id"),
        field(F.col("fields"), "alternativa_escolhida").alias("alternativa_escolhida"),
        F.col("p_datahora").alias("datahora"),
        field(F.col("fields"), "usuario").alias("usuario"),
        F.col("p_nro_tentativa").alias("nro_tentativa"),
        *keep,
    )


def stamp_rows(
    rows: DataFrame, last_id: Column, load_time: Column | None = None
) -> DataFrame:
    """Give new rows an ``id`` after ``last_id`` and one ``criado_em`` for the whole load.

    Ids are ``last_id + 1 + (seq - smallest seq)``: unique because arrival numbers are, and
    the same on a replay of the same rows.
    """
    first_seq = rows.agg(F.min("seq")).scalar()
    stamp = load_time if load_time is not None else F.localtimestamp()
    return rows.withColumn(
        "id", F.coalesce(last_id, F.lit(0)) + 1 + F.col("seq") - first_seq
    ).withColumn("criado_em", stamp.cast("timestamp_ntz"))


def append_staged_answers(
    classified: DataFrame,
    answers: DataFrame | None,
    load_time: Column | None = None,
    last_id: Column | int | None = None,
) -> DataFrame:
    """Warehouse rows appended for the loaded answers, keyed by their staging ``key``.

    ``id`` continues after the largest id already in ``answers`` (or after ``last_id`` when
    the caller tracks it); ``criado_em`` is one load time for the whole pass.
    """
    if last_id is None:
        base = answers.agg(F.max("id")).scalar()
    else:
        base = last_id if isinstance(last_id, Column) else F.lit(last_id).cast("long")
    stamped = stamp_rows(conform_answers(classified), base, load_time)
    return stamped.select("key", "id", *[c for c in ANSWER_COLUMNS if c != "id"])


def latest_staged_questions(classified: DataFrame) -> DataFrame:
    """Loaded staged questions reduced to the highest ``seq`` per ``question_id``."""
    loaded = classified.where((F.col("kind") == "question") & (F.col("status") == "loaded"))
    texts = F.struct(*[field(F.col("fields"), n).alias(n) for n in QUESTION_TEXT_FIELDS])
    latest = loaded.groupBy(F.col("p_question_id").cast("long").alias("question_id")).agg(
        F.max_by(texts, F.col("seq")).alias("t"), F.max("seq").alias("seq")
    )
    return latest.select("question_id", "seq", *[F.col(f"t.{n}").alias(n)
                                                 for n in QUESTION_TEXT_FIELDS])


def upsert_questions(
    latest: DataFrame, questions: DataFrame, load_time: Column | None = None
) -> DataFrame:
    """Merge ``latest`` staged questions into the question table by ``question_id``.

    Staged texts win; an existing question keeps ``id`` and ``criado_em``; a new one gets an id
    after the table's largest and the load time. A second merge with the same input is a no-op.
    """
    base = questions.agg(F.max("id")).scalar()
    first_seq = latest.agg(F.min("seq")).scalar()
    stamp = load_time if load_time is not None else F.localtimestamp()
    old = questions.select(*[F.col(c).alias(f"o_{c}") for c in QUESTION_COLUMNS])
    merged = old.join(latest, F.col("o_question_id") == F.col("question_id"), "full_outer")
    staged_row = F.col("question_id").isNotNull()
    cols = [
        F.coalesce(
            F.col("o_id"), F.coalesce(base, F.lit(0)) + 1 + F.col("seq") - first_seq
        ).alias("id"),
        F.coalesce(F.col("o_question_id"), F.col("question_id")).alias("question_id"),
    ]
    for n in QUESTION_TEXT_FIELDS:
        cols.append(F.when(staged_row, F.col(n)).otherwise(F.col(f"o_{n}")).alias(n))
    cols.append(
        F.coalesce(F.col("o_criado_em"), stamp.cast("timestamp_ntz")).alias("criado_em")
    )
    return merged.select(*cols)


def question_change_diff(latest: DataFrame, questions: DataFrame) -> DataFrame:
    """For staged questions already in the table, the text columns a merge would change."""
    old = questions.select("question_id", *[F.col(n).alias(f"o_{n}")
                                            for n in QUESTION_TEXT_FIELDS])
    joined = latest.join(old, "question_id")
    flags = [F.when(~F.col(n).eqNullSafe(F.col(f"o_{n}")), F.lit(n)) for n in QUESTION_TEXT_FIELDS]
    changed = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return joined.select("question_id", changed.alias("changed")).where(F.size("changed") > 0)


def rejected_records(classified: DataFrame) -> DataFrame:
    """Rejected records with their reason, for the reject table."""
    return classified.where(F.col("status") == "rejected").select(
        "key", "kind", "reason", "fields", "seq"
    )


def remaining_staging(staged: DataFrame, classified: DataFrame) -> DataFrame:
    """The store after a pass: everything except the records that loaded."""
    loaded = classified.where(F.col("status") == "loaded").select("key")
    return staged.join(loaded, "key", "left_anti")


def quarantine_reason_summary(classified: DataFrame) -> DataFrame:
    """Rejected records counted by (kind, reason)."""
    return (
        classified.where(F.col("status") == "rejected")
        .groupBy("kind", "reason")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def reconcile_drain(classified: DataFrame) -> DataFrame:
    """Per kind: staged = loaded + rejected + skipped, and what remains staged. Both kinds
    always appear."""
    counts = classified.groupBy("kind").agg(
        F.count(F.lit(1)).alias("staged"),
        F.count_if(F.col("status") == "loaded").alias("loaded"),
        F.count_if(F.col("status") == "rejected").alias("rejected"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
    )
    kinds = classified.sparkSession.createDataFrame([("answer",), ("question",)], "kind string")
    out = kinds.join(counts, "kind", "left")
    n = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in
         ["staged", "loaded", "rejected", "skipped"]}
    return out.select(
        "kind",
        n["staged"].alias("staged"),
        n["loaded"].alias("loaded"),
        n["rejected"].alias("rejected"),
        n["skipped"].alias("skipped"),
        (n["rejected"] + n["skipped"]).alias("remaining"),
    )
