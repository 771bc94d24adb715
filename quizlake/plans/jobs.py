"""Runnable jobs: one function per query, each taking ``(spark, base_dir)``.

``base_dir`` holds the quiz tables (``quiz_questions``, ``quiz_answers``, ``staged_records``,
``api_requests``, ``key_changes``) as Parquet. Jobs that change tables write new versions into
a fresh run folder (see :mod:`quizlake.plans.storage`) and return what they read back; the
others return a lazy DataFrame.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlake.operators import (
    analytics,
    approx,
    audits,
    changes,
    erasure,
    graph,
    irt,
    keyed,
    load,
    models,
    nightly,
    recommend,
    recovery,
    replay,
    reports,
)
from quizlake.functions.exprs import ANSWER_FIELDS, parse_answer_time
from quizlake.plans.storage import new_run_dir, open_table, saved, write_table
from quizlake.sources.requests import answer_submissions, question_submissions
from quizlake.sources.tables import (
    ANSWERS,
    KEY_CHANGES,
    REQUESTS,
    STAGED,
    read_answers_table,
    read_key_changes,
    read_questions_table,
    read_requests,
    read_staged,
    table_path,
)

ANSWERS_SCHEMA = (
    "id bigint, question_id int, alternativa_escolhida string, datahora timestamp_ntz, "
    "usuario string, nro_tentativa int, criado_em timestamp_ntz, load_batch bigint"
)
QUESTIONS_SCHEMA = (
    "id bigint, question_id bigint, question_text string, alternativa_a string, "
    "alternativa_b string, alternativa_c string, alternativa_d string, "
    "alternativa_correta string, dificuldade string, assunto string, "
    "criado_em timestamp_ntz, version bigint"
)
STATE_SCHEMA = "key string, event string, value string, changed_at timestamp_ntz, seq bigint, version bigint"
LOADED_SCHEMA = "key string, seq bigint, load_batch bigint"
REJECTS_SCHEMA = (
    "key string, kind string, reason string, fields map<string,string>, seq bigint, "
    "load_batch bigint"
)


#: Tables of a warehouse folder, and the column by which each pass adds to them.
WAREHOUSE = [
    ("answers", ANSWERS_SCHEMA, "load_batch"),
    ("questions", QUESTIONS_SCHEMA, "version"),
    ("rejects", REJECTS_SCHEMA, "load_batch"),
    ("loaded", LOADED_SCHEMA, "load_batch"),
]


def _qa(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_questions_table(spark, base_dir), read_answers_table(spark, base_dir)


# --- reports ---------------------------------------------------------------------------


def attempt_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap in seconds between each answer and the previous attempt (see reports)."""
    return reports.attempt_gaps(read_answers_table(spark, base_dir))


def vote_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Votes and exact vote share per question and chosen option."""
    return reports.vote_distribution(*_qa(spark, base_dir))


def question_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent correct per answered question."""
    return reports.question_accuracy(*_qa(spark, base_dir))


def question_participation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answers, students and share of all students per question."""
    return reports.question_participation(*_qa(spark, base_dir))


def question_response_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean retry gap per question."""
    return reports.question_response_time(*_qa(spark, base_dir))


def student_final_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students ranked by accuracy on retries, then speed."""
    return reports.student_final_ranking(*_qa(spark, base_dir))


def student_accuracy_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students ranked by accuracy over all attempts at existing questions."""
    return reports.student_accuracy_ranking(*_qa(spark, base_dir))


def student_speed_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students ranked by mean retry gap."""
    return reports.student_speed_ranking(read_answers_table(spark, base_dir))


# --- staging lookups and mutations -------------------------------------------------------


def _store(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_requests(spark, base_dir), read_staged(spark, base_dir)


def _mutate(spark: SparkSession, job: str, store: DataFrame, outcomes: DataFrame,
            out_dir: str | None) -> DataFrame:
    out = out_dir or new_run_dir(spark, job)
    write_table(store, f"{out}/staging")
    write_table(outcomes, f"{out}/outcomes")
    return spark.read.parquet(f"{out}/outcomes")


def get_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome of every question lookup request."""
    return keyed.get_questions(*_store(spark, base_dir))


def get_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome of every answer lookup request."""
    return keyed.get_answers(*_store(spark, base_dir))


def list_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every staged question with its key."""
    return keyed.list_questions(read_staged(spark, base_dir))


def grade_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every staged answer graded against its staged question."""
    return keyed.grade_answers(read_staged(spark, base_dir))


def submit_answers(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage the logged answer submissions first-wins; outcomes per submission."""
    store, outcomes = keyed.create_answers(*_store(spark, base_dir))
    return _mutate(spark, "submit_answers", store, outcomes, out_dir)


def submit_questions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage the logged question submissions first-wins; outcomes per submission."""
    store, outcomes = keyed.create_questions(*_store(spark, base_dir))
    return _mutate(spark, "submit_questions", store, outcomes, out_dir)


def update_questions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply logged question text updates in arrival order."""
    store, outcomes = keyed.update_questions(*_store(spark, base_dir))
    return _mutate(spark, "update_questions", store, outcomes, out_dir)


def update_answers(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply logged answer choice updates in arrival order."""
    store, outcomes = keyed.update_answers(*_store(spark, base_dir))
    return _mutate(spark, "update_answers", store, outcomes, out_dir)


def delete_questions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply logged question deletes in arrival order."""
    store, outcomes = keyed.delete_questions(*_store(spark, base_dir))
    return _mutate(spark, "delete_questions", store, outcomes, out_dir)


def delete_answers(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply logged answer deletes in arrival order."""
    store, outcomes = keyed.delete_answers(*_store(spark, base_dir))
    return _mutate(spark, "delete_answers", store, outcomes, out_dir)


def clear_questions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply logged whole-store question clears."""
    store, outcomes = keyed.clear_questions(*_store(spark, base_dir))
    return _mutate(spark, "clear_questions", store, outcomes, out_dir)


def clear_answers(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply logged whole-store answer clears."""
    store, outcomes = keyed.clear_answers(*_store(spark, base_dir))
    return _mutate(spark, "clear_answers", store, outcomes, out_dir)


# --- loading ------------------------------------------------------------------------------


def run_drain(
    spark: SparkSession,
    staged: DataFrame,
    questions: DataFrame,
    answers: DataFrame,
    out_dir: str,
    batch: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """One drain pass over ``staged`` into the warehouse under ``out_dir``.

    Creates the warehouse tables if absent, appends loaded answers as partition
    ``load_batch=batch``, writes question version ``batch``, the rejected records, the keys that
    loaded and the staging store left behind. Re-running the same batch overwrites the same
    partitions, so it adds no rows. Returns the classification of every considered record and
    the appended answers with their staging key.
    """
    for name, schema, part in WAREHOUSE:
        open_table(spark, f"{out_dir}/{name}", schema, part)
    # Five tables come from the classified records; they are worked out once.
    classified = saved(load.classify_staged(staged), f"{new_run_dir(spark, 'classified')}/records")
    stamp = F.lit(datetime.now()).cast("timestamp_ntz")
    appended = load.append_staged_answers(classified, answers, stamp)
    write_table(
        appended.drop("key").withColumn("load_batch", F.lit(batch).cast("long")),
        f"{out_dir}/answers",
        ["load_batch"],
    )
    merged = load.upsert_questions(load.latest_staged_questions(classified), questions, stamp)
    write_table(
        merged.withColumn("version", F.lit(batch).cast("long")),
        f"{out_dir}/questions",
        ["version"],
    )
    write_table(
        load.rejected_records(classified).withColumn("load_batch", F.lit(batch).cast("long")),
        f"{out_dir}/rejects",
        ["load_batch"],
    )
    write_table(
        load.remaining_staging(staged, classified).withColumn(
            "version", F.lit(batch).cast("long")
        ),
        f"{out_dir}/staging",
        ["version"],
    )
    # Last, as these keys mark the pass as complete.
    write_table(
        classified.where("status = 'loaded'").select("key", "seq", F.lit(batch).cast("long").alias("load_batch")),
        f"{out_dir}/loaded",
        ["load_batch"],
    )
    return load.drain_outcomes(classified), appended


def newest_questions(
    spark: SparkSession, out_dir: str, initial: DataFrame, until: int | None = None
) -> tuple[DataFrame, int]:
    """The latest question version (up to ``until``) in a warehouse folder and its number, or
    ``initial`` and 0."""
    versions = open_table(spark, f"{out_dir}/questions", QUESTIONS_SCHEMA, "version")
    if until is not None:
        versions = versions.where(F.col("version") <= until)
    newest = versions.agg(F.max("version")).first()[0]
    if newest is None:
        return initial, 0
    return versions.where(F.col("version") == newest).drop("version"), newest


def drain_staging(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One loader pass: classify, load, reject and keep what did not load.

    Passes into one ``out_dir`` add up: each has its own number, leaves out records that an
    earlier pass loaded, continues its ids and merges into its questions. A pass that did not
    finish is done again under its number.
    """
    out = out_dir or new_run_dir(spark, "drain_staging")
    initial, answers = _qa(spark, base_dir)
    loaded = open_table(spark, f"{out}/loaded", LOADED_SCHEMA, "load_batch")
    done = loaded.agg(F.max("load_batch")).first()[0] or 0
    staged = read_staged(spark, base_dir).join(loaded.select("key", "seq"), ["key", "seq"], "left_anti")
    earlier = open_table(spark, f"{out}/answers", ANSWERS_SCHEMA, "load_batch").where(F.col("load_batch") <= done)
    questions, _ = newest_questions(spark, out, initial, done)
    outcomes, _ = run_drain(
        spark, staged, questions, answers.select("id").union(earlier.select("id")), out, done + 1)
    return outcomes


def append_staged_answers(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the loadable staged answers to the warehouse answer table and read them back.

    A record (its key and arrival number) that an earlier call appended to the same ``out_dir`` is not
    appended again; an attempt that was staged anew is.
    """
    path = f"{out_dir or new_run_dir(spark, 'append_staged_answers')}/answers"
    schema = f"key string, seq bigint, {ANSWERS_SCHEMA}"
    table = open_table(spark, path, schema, "load_batch")
    batch = (table.agg(F.max("load_batch")).first()[0] or 0) + 1
    classified = load.classify_staged(read_staged(spark, base_dir)).join(
        table.select("key", "seq"), ["key", "seq"], "left_anti")
    ids = read_answers_table(spark, base_dir).select("id").union(table.select("id"))
    stamp = F.lit(datetime.now()).cast("timestamp_ntz")
    appended = load.append_staged_answers(classified, ids, stamp).join(classified.select("key", "seq"), "key")
    write_table(appended.withColumn("load_batch", F.lit(batch).cast("long")), path, ["load_batch"])
    written = spark.read.schema(schema).parquet(path)
    return written.where(F.col("load_batch") == batch).drop("load_batch", "seq")


def upsert_staged_questions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the loadable staged questions into the question table, as a new version."""
    out = out_dir or new_run_dir(spark, "upsert_staged_questions")
    current, version = newest_questions(spark, out, read_questions_table(spark, base_dir))
    latest = load.latest_staged_questions(load.classify_staged(read_staged(spark, base_dir)))
    merged = load.upsert_questions(latest, current)
    write_table(merged.withColumn("version", F.lit(version + 1).cast("long")), f"{out}/questions", ["version"])
    return newest_questions(spark, out, current)[0]


def question_change_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Question columns a drain pass would change."""
    classified = load.classify_staged(read_staged(spark, base_dir))
    return load.question_change_diff(
        load.latest_staged_questions(classified), read_questions_table(spark, base_dir)
    )


def quarantine_reason_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected staged records by kind and reason."""
    return load.quarantine_reason_summary(load.classify_staged(read_staged(spark, base_dir)))


def reconcile_drain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-kind accounting of one drain pass."""
    return load.reconcile_drain(load.classify_staged(read_staged(spark, base_dir)))


def ingest_requests_to_warehouse(
    spark: SparkSession, base_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Submit the logged questions, then answers, into staging, then drain it once.

    Returns the answer rows the drain appended, keyed by staging key.
    """
    out = out_dir or new_run_dir(spark, "ingest_requests_to_warehouse")
    requests, staged = _store(spark, base_dir)
    with_questions, q_outcomes = keyed.create_questions(requests, staged)
    write_table(with_questions, f"{out}/staging_after_questions")
    write_table(q_outcomes, f"{out}/question_outcomes")
    store, a_outcomes = keyed.create_answers(
        requests, spark.read.parquet(f"{out}/staging_after_questions")
    )
    write_table(store, f"{out}/staging_submitted")
    write_table(a_outcomes, f"{out}/answer_outcomes")
    submitted = spark.read.parquet(f"{out}/staging_submitted")
    q, a = _qa(spark, base_dir)
    _, appended = run_drain(spark, submitted, q, a, f"{out}/warehouse")
    return appended


def replay_nightly_loads(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the request log with a loader pass after each night, into one growing warehouse.

    Writes the answers that each pass appends, the question table and the staging store after the last
    pass, and the rejected records. Returns the appended answers with ``after_seq``, the last request
    before their pass. A pass loads at the time of that request, so a replay into the same ``out_dir``
    writes the same rows again.
    """
    out = out_dir or new_run_dir(spark, "replay_nightly_loads")
    questions, answers = _qa(spark, base_dir)
    passes = nightly.replay_nightly_loads(*_store(spark, base_dir), new_run_dir(spark, "nightly_steps"))
    rows = load.conform_answers(passes.loaded.withColumn("seq", F.col("number")), ["after_seq", "loaded_at"])
    last = answers.agg(F.max("id")).scalar()
    appended = rows.withColumns({"id": F.coalesce(last, F.lit(0)) + F.col("seq"), "criado_em": F.col("loaded_at")}).select(
        "key", *load.ANSWER_COLUMNS, "after_seq")
    # As many files for a night as its rows need.
    write_table(appended.hint("rebalance", "after_seq"), f"{out}/answers", ["after_seq"])
    write_table(load.upsert_questions(nightly.newest_questions(passes.loaded), questions, F.col("loaded_at")), f"{out}/questions")
    write_table(passes.rejected.select("after_seq", "key", "kind", "reason", "fields"), f"{out}/rejects")
    write_table(passes.staging, f"{out}/staging")
    written = spark.read.schema(appended.schema).parquet(f"{out}/answers")
    return written.select("after_seq", "key", *load.ANSWER_COLUMNS)


def trace_submitted_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every submitted answer, followed from the request log through staging to the warehouse."""
    return recovery.trace_submitted_answers(*_store(spark, base_dir), read_answers_table(spark, base_dir))


def repair_rejected_answers(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repair the answers that the loader rejects for ever, as far as their key and fields allow.

    Appends the repaired ones to ``answers`` with new ids and writes the staging store without them. A
    record that an earlier run into the same ``out_dir`` repaired is not appended again.
    """
    out = out_dir or new_run_dir(spark, "repair_rejected_answers")
    path, schema = f"{out}/answers", f"key string, seq bigint, {ANSWERS_SCHEMA}"
    done = open_table(spark, path, schema, "load_batch")
    batch = (done.agg(F.max("load_batch")).first()[0] or 0) + 1
    staged = read_staged(spark, base_dir)
    judged = saved(recovery.repair_rejected_answers(load.classify_staged(staged)), f"{new_run_dir(spark, 'repairs')}/judged")
    fresh = judged.where("repaired").join(done.select("key", "seq"), ["key", "seq"], "left_anti").drop("reason", "repaired")
    last = read_answers_table(spark, base_dir).select("id").union(done.select("id")).agg(F.max("id")).scalar()
    stamped = load.stamp_rows(fresh, last, F.lit(datetime.now()))
    write_table(stamped.select("key", "seq", *load.ANSWER_COLUMNS, F.lit(batch).cast("long").alias("load_batch")), path, ["load_batch"])
    write_table(staged.join(judged.where("repaired").select("key"), "key", "left_anti"), f"{out}/staging")
    return judged.drop("seq")


def erase_student(spark: SparkSession, base_dir: str, out_dir: str | None = None, student: str = "probe.runner") -> DataFrame:
    """Write the four tables without one student's data, and count what was removed or shortened.

    The new tables have the names of the old ones, so ``out_dir`` can be read like ``base_dir``.
    """
    out = out_dir or new_run_dir(spark, "erase_student")
    marked = {
        ANSWERS: erasure.mark_answers(read_answers_table(spark, base_dir), student),
        STAGED: erasure.mark_staged(read_staged(spark, base_dir), student),
        REQUESTS: erasure.mark_requests(read_requests(spark, base_dir), student),
        KEY_CHANGES: erasure.mark_changes(read_key_changes(spark, base_dir), student),
    }
    counts = []
    for name, rows in marked.items():
        write_table(rows.where(~F.col("gone")).drop("gone", "shortened"), table_path(out, name))
        counts.append((name, *rows.agg(F.count_if("gone"), F.count_if("shortened")).first()))
    return spark.createDataFrame(counts, "table_name string, removed bigint, rewritten bigint")


# --- analytics ----------------------------------------------------------------------------


def accuracy_by_subject_difficulty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy per stored subject and difficulty label."""
    return analytics.accuracy_by_subject_difficulty(*_qa(spark, base_dir))


def first_attempt_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of correct first attempts per question."""
    return analytics.first_attempt_accuracy(*_qa(spark, base_dir))


def student_retry_improvement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per student, first-attempt against retry accuracy."""
    return analytics.student_retry_improvement(*_qa(spark, base_dir))


def attempts_to_first_correct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per question, solvers and mean attempt of the first solve."""
    return analytics.attempts_to_first_correct(*_qa(spark, base_dir))


def daily_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answers, students and questions per day of answering."""
    return analytics.daily_activity(read_answers_table(spark, base_dir))


def student_subject_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each student's accuracy per subject."""
    return analytics.student_subject_accuracy(*_qa(spark, base_dir))


def top_students_per_subject(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten most accurate students of each subject (at least 20 answers)."""
    return analytics.top_students_per_subject(*_qa(spark, base_dir))


def weekly_student_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly cohorts and their activity in later weeks."""
    return analytics.weekly_student_retention(read_answers_table(spark, base_dir))


def option_choice_by_attempt(spark: SparkSession, base_dir: str) -> DataFrame:
    """Option mix on first attempts against retries."""
    return analytics.option_choice_by_attempt(*_qa(spark, base_dir))


def weekly_question_accuracy_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of each question per week."""
    return analytics.weekly_question_accuracy_trend(*_qa(spark, base_dir))


# --- audits and maintenance ---------------------------------------------------------------


def duplicate_attempts_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attempts stored more than once."""
    return audits.duplicate_attempts_audit(read_answers_table(spark, base_dir))


def orphan_answers_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Question ids referenced by answers but missing from the question table."""
    return audits.orphan_answers_report(*_qa(spark, base_dir))


def staged_backlog_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staging store size per key prefix."""
    return audits.staged_backlog_summary(read_staged(spark, base_dir))


def request_traffic_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily API traffic per route with malformed bodies."""
    return audits.request_traffic_summary(read_requests(spark, base_dir))


def load_latency_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per load day, late rows and the worst delay."""
    return audits.load_latency_report(read_answers_table(spark, base_dir))


def question_quality_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Questions failing grading or display checks."""
    return audits.question_quality_audit(read_questions_table(spark, base_dir))


def answer_quality_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer rows per data-quality issue."""
    return audits.answer_quality_audit(*_qa(spark, base_dir))


def deduplicate_attempts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the answer table with one row per attempt (first loaded) and read it back."""
    out = out_dir or new_run_dir(spark, "deduplicate_attempts")
    write_table(audits.deduplicate_attempts(read_answers_table(spark, base_dir)),
                f"{out}/answers_dedup")
    return spark.read.parquet(f"{out}/answers_dedup")


def partition_answers_by_load_day(
    spark: SparkSession, base_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite the answer table partitioned by load day; rows written per partition."""
    out = out_dir or new_run_dir(spark, "partition_answers_by_load_day")
    path = f"{out}/answers_by_load_day"
    parts = audits.partition_by_load_day(read_answers_table(spark, base_dir))
    parts.write.mode("overwrite").partitionBy("load_day").parquet(path)
    return spark.read.parquet(path).groupBy("load_day").agg(F.count(F.lit(1)).alias("rows"))


# --- approximate aggregates ---------------------------------------------------------------


def approx_question_participation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct students per question id."""
    return approx.approx_question_participation(read_answers_table(spark, base_dir))


def approx_daily_students(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct students per day."""
    return approx.approx_daily_students(read_answers_table(spark, base_dir))


def approx_gap_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of retry gaps per question."""
    return approx.approx_gap_percentiles(*_qa(spark, base_dir))


def approx_heavy_students(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students producing at least 1% of answers."""
    return approx.approx_heavy_students(read_answers_table(spark, base_dir))


def sample_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reproducible 1% Bernoulli sample of the answers."""
    return approx.sample_answers(read_answers_table(spark, base_dir))


# --- change feed --------------------------------------------------------------------------


def person_latest_state(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the watched key changes into a current-state table and read it back.

    The table keeps the last notification of each key, deletions too, so a late older change does
    not bring a deleted key back. Each merge writes a new version from the one before it.
    """
    path = f"{out_dir or new_run_dir(spark, 'person_latest_state')}/state"
    versions = open_table(spark, path, STATE_SCHEMA, "version")
    version = versions.agg(F.max("version")).first()[0] or 0
    current = versions.where(F.col("version") == version).drop("version")
    merged = changes.merge_state(current, read_key_changes(spark, base_dir))
    write_table(merged.withColumn("version", F.lit(version + 1).cast("long")), path, ["version"])
    written = spark.read.schema(STATE_SCHEMA).parquet(path).where(F.col("version") == version + 1)
    return changes.live_state(written)


# --- report export ------------------------------------------------------------------------

REPORTS = [
    "vote_distribution",
    "question_accuracy",
    "question_participation",
    "question_response_time",
    "student_final_ranking",
    "student_accuracy_ranking",
    "student_speed_ranking",
]


def export_report(df: DataFrame, path: str) -> int:
    """Write one report as CSV, rows in the report's sort order, and return their number.

    The first part file holds the header line and the others the sorted rows, so the parts joined
    in order of name are one CSV file, however many tasks write it. To read the parts with Spark,
    leave its ``header`` option off, as it would skip a line of every part.
    """
    spark = df.sparkSession
    rows = df.select([F.col(name).cast("string") for name in df.columns])
    header = spark.createDataFrame([tuple(df.columns)], rows.schema).coalesce(1)
    header.union(rows).write.mode("overwrite").csv(path)
    return spark.read.schema(rows.schema).option("multiLine", True).csv(path).count() - 1


def publish_insight_reports(
    spark: SparkSession, base_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the seven reports, export each as CSV (see :func:`export_report`), and count the data rows written."""
    out = out_dir or new_run_dir(spark, "publish_insight_reports")
    q, a = _qa(spark, base_dir)
    # The gap relation feeds three reports; compute it once.
    gaps = saved(reports.report_gaps(a), f"{out}/_gaps")
    runs = {
        "vote_distribution": reports.vote_distribution(q, a),
        "question_accuracy": reports.question_accuracy(q, a),
        "question_participation": reports.question_participation(q, a),
        "question_response_time": reports.question_response_time(q, a, gaps),
        "student_final_ranking": reports.student_final_ranking(q, a, gaps),
        "student_accuracy_ranking": reports.student_accuracy_ranking(q, a),
        "student_speed_ranking": reports.student_speed_ranking(a, gaps),
    }
    counts = [(name, export_report(runs[name], f"{out}/{name}")) for name in REPORTS]
    return spark.createDataFrame(counts, "report string, rows bigint")


# --- graph and models ---------------------------------------------------------------------


def answer_graph_components(spark: SparkSession, base_dir: str, out_dir: str | None = None
                            ) -> DataFrame:
    """Connected cohorts of students through shared questions."""
    out = out_dir or new_run_dir(spark, "answer_graph_components")
    return graph.answer_graph_components(read_answers_table(spark, base_dir), out)


def item_response_calibration(spark: SparkSession, base_dir: str, out_dir: str | None = None
                              ) -> DataFrame:
    """Rasch difficulties of the questions from first attempts."""
    out = out_dir or new_run_dir(spark, "item_response_calibration")
    return irt.item_response_calibration(*_qa(spark, base_dir), out)


def adaptive_next_questions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ten unsolved questions that fit each student's ability best."""
    q, a = _qa(spark, base_dir)
    out = out_dir or new_run_dir(spark, "adaptive_next_questions")
    scales = irt.fit_scales(irt.first_responses(q, a), out)
    if scales is None:
        return spark.createDataFrame([], "usuario string, rank int, question_id bigint, success_probability double")
    scales = irt.Scales(saved(scales.questions, f"{out}/questions"), saved(scales.students, f"{out}/students"))
    return recommend.next_questions(scales, recommend.solved_questions(q, a))


def correctness_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chance that each student's next attempt at each question they have tried will be correct."""
    return models.correctness_prediction(*_qa(spark, base_dir), new_run_dir(spark, "correctness_prediction"))


def student_skill_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters of students by per-subject accuracy."""
    return models.student_skill_clusters(*_qa(spark, base_dir))


def difficulty_label_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """Questions whose difficulty label disagrees with observed accuracy."""
    return models.difficulty_label_review(*_qa(spark, base_dir))


def apply_api_requests(spark: SparkSession, base_dir: str, out_dir: str | None = None
                       ) -> DataFrame:
    """Replay the whole request log against staging; write the final store and outcomes."""
    store, outcomes = replay.apply_api_requests(*_store(spark, base_dir))
    return _mutate(spark, "apply_api_requests", store, outcomes, out_dir)


# --- staging scans --------------------------------------------------------------------------


def scan_staged(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged answers with their five fields as columns (empty hashes skipped)."""
    return keyed.scan_staged(read_staged(spark, base_dir), "answer:", list(ANSWER_FIELDS))


def validate_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every answer and question submission of the request log, validated on its own."""
    requests = read_requests(spark, base_dir)
    answers = answer_submissions(requests).select(
        "seq", "position", F.lit("answer").alias("kind"), "key", "error")
    questions = question_submissions(requests).select(
        "seq", "position", F.lit("question").alias("kind"), "key", "error")
    return answers.unionByName(questions)


def parse_answer_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer times of the staged answers, parsed strictly (null when they do not parse)."""
    answers = keyed.scan_staged(read_staged(spark, base_dir), "answer:", ["datahora"])
    return answers.select("key", "datahora", parse_answer_time(F.col("datahora"))
                          .alias("parsed"))


def item_discrimination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facility and point-biserial discrimination of each question from first attempts."""
    return irt.item_discrimination(*_qa(spark, base_dir))


def study_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Study sessions per student (pauses of at most 30 minutes) over all loaded answers."""
    return analytics.study_sessions(read_answers_table(spark, base_dir))
