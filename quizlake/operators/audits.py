"""Data-quality audits and maintenance jobs over the warehouse, staging and request log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlake.functions.exprs import key_prefix
from quizlake.sources.requests import parse_json

_ATTEMPT = ["usuario", "question_id", "nro_tentativa"]
_OPTIONS = ["a", "b", "c", "d"]


def _attempt_known():
    return F.col("usuario").isNotNull() & F.col("question_id").isNotNull() & F.col(
        "nro_tentativa"
    ).isNotNull()


def duplicate_attempts_audit(a: DataFrame) -> DataFrame:
    """Attempts stored more than once and how their copies differ."""
    return (
        a.where(_attempt_known())
        .groupBy(*_ATTEMPT)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("alternativa_escolhida").alias("distinct_choices"),
            F.count_distinct("datahora").alias("distinct_times"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        .where(F.col("copies") >= 2)
    )


def deduplicate_attempts(a: DataFrame) -> DataFrame:
    """One row per fully known attempt (the smallest id); rows missing an attempt part stay."""
    known = a.where(_attempt_known())
    first = known.groupBy(*_ATTEMPT).agg(F.min("id").alias("id"))
    kept = known.join(first.select("id"), "id", "left_semi")
    return kept.unionByName(a.where(~_attempt_known()))


def orphan_answers_report(q: DataFrame, a: DataFrame) -> DataFrame:
    """Question ids that answers refer to but the question table lacks."""
    orphans = a.where(F.col("question_id").isNotNull()).join(
        q.select("question_id"), "question_id", "left_anti"
    )
    return orphans.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("answers"),
        F.count_distinct("usuario").alias("students"),
        F.min("datahora").alias("first_answer"),
        F.max("datahora").alias("last_answer"),
    )


def staged_backlog_summary(staged: DataFrame) -> DataFrame:
    """Staging store size per key prefix (text before the first ':')."""
    return staged.groupBy(key_prefix(F.col("key")).alias("prefix")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.size("fields") == 0).alias("empty_maps"),
        F.sum(F.size("fields")).cast("long").alias("fields"),
    )


def request_traffic_summary(requests: DataFrame) -> DataFrame:
    """Requests per (day, method, route), with bodies that are not one well-formed JSON value."""
    body = F.col("body")
    bad = body.isNotNull() & parse_json(body).isNull()
    return requests.groupBy(
        F.to_date("received_at").alias("day"), "method", "route"
    ).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(body).alias("with_body"),
        F.count_if(bad).alias("bad_json"),
    )


def load_latency_report(a: DataFrame) -> DataFrame:
    """Per load day: rows loaded, rows loaded over a day after they were answered, and the
    worst delay in seconds (microsecond precision)."""
    delay = (
        F.timestamp_diff("MICROSECOND", F.col("datahora"), F.col("criado_em")).cast("double")
        / F.lit(1_000_000.0)
    )
    return (
        a.withColumn("delay", delay)
        .groupBy(F.to_date("criado_em").alias("load_day"))
        .agg(
            F.count(F.lit(1)).alias("loaded"),
            F.count_if(F.col("delay") > 86400).alias("late_rows"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


def question_quality_audit(q: DataFrame) -> DataFrame:
    """Questions that cannot be graded or displayed properly, with the checks they fail."""
    texts = ["question_text", "alternativa_a", "alternativa_b", "alternativa_c", "alternativa_d"]
    missing_text = F.lit(False)
    for t in texts:
        missing_text = missing_text | F.col(t).isNull() | (F.col(t) == "")
    checks = [
        ("correct_not_abcd", ~F.coalesce(F.col("alternativa_correta").isin(*_OPTIONS), F.lit(False))),
        ("missing_text", missing_text),
        ("missing_label", F.col("dificuldade").isNull() | F.col("assunto").isNull()),
    ]
    failed = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()
    )
    return q.select("question_id", failed.alias("failed")).where(F.size("failed") > 0)


def answer_quality_audit(q: DataFrame, a: DataFrame) -> DataFrame:
    """Answers counted per data-quality issue; a row can count under several issues."""
    qids = q.select("question_id", F.lit(True).alias("__known")).distinct()
    copies = a.where(_attempt_known()).groupBy(*_ATTEMPT).agg(F.count(F.lit(1)).alias("rows"))
    repeated = copies.where("rows > 1").agg(F.sum("rows").alias("rows")).select(
        F.lit("repeated_attempt").alias("issue"), "rows")
    rows = a.join(qids, "question_id", "left")
    null_field = F.lit(False)
    for c in ["question_id", "alternativa_escolhida", "datahora", "usuario", "nro_tentativa"]:
        null_field = null_field | F.col(c).isNull()
    issues = [
        ("null_field", null_field),
        ("orphan", F.col("question_id").isNotNull() & F.col("__known").isNull()),
        ("choice_not_abcd", F.col("alternativa_escolhida").isNotNull()
         & ~F.col("alternativa_escolhida").isin(*_OPTIONS)),
        ("bad_attempt", F.coalesce(F.col("nro_tentativa") < 1, F.lit(False))),
    ]
    counts = rows.agg(*[F.count_if(cond).alias(name) for name, cond in issues])
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("issue"), F.col(name).alias("rows"))
                      for name, _ in issues])
        ).alias("s")
    ).select("s.issue", F.col("s.rows").cast("long").alias("rows"))
    return stacked.unionByName(repeated).where(F.col("rows") > 0)


def partition_by_load_day(a: DataFrame) -> DataFrame:
    """Answers with their ``load_day`` (calendar date of ``criado_em``), range-partitioned on
    (load_day, id): each writer task holds a contiguous run of days and writes one file per
    day in it, and a day holding a large share of the rows is spread over several tasks."""
    with_day = a.withColumn("load_day", F.to_date("criado_em"))
    parts = int(a.sparkSession.conf.get("spark.sql.shuffle.partitions") or "200")
    return with_day.repartitionByRange(parts, "load_day", "id").sortWithinPartitions(
        "load_day", "id")
