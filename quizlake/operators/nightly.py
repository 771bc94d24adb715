"""The request log with a loader pass every night, worked out for all nights at once.

A pass takes the loadable records out of staging, so it decides what later requests find. Still no
night has to wait for the one before it:

* A record can be loaded or not from the moment it is created, as an update changes only a text that
  is there already. A loadable record leaves with the pass of its own night; any other one is stuck
  until a request deletes it.
* So a night's first creation of a key after the last deletion takes effect unless an older record
  of the key is still stuck, which a comparison with the key's earlier nights tells.
* The one exception is a record of the initial store without the text that updates set. The first
  request that sets it makes a new record out of the old one.

Requests are put in order by ``at``, their number and the position in a bulk body.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quizlake.functions.exprs import ANSWER_PREFIX, QUESTION_PREFIX, QUESTION_TEXT_FIELDS, field
from quizlake.operators.load import classify_staged
from quizlake.operators.replay import operations
from quizlake.operators.sequence import global_row_number, running_before
from quizlake.plans.storage import saved

#: Request number of records that were there before the first request.
INITIAL = -(1 << 62)


class Nights(NamedTuple):
    """What the passes of a log do.

    ``loaded``: the records of all passes in loading order (``number``), classified, with ``after_seq``
    and ``loaded_at``. ``rejected``: records with a reason and the first pass that rejected them.
    ``staging``: the store after the last pass.
    """

    loaded: DataFrame
    rejected: DataFrame
    staging: DataFrame


def at(seq: Column | str, position: Column | int = 0) -> Column:
    place = F.lit(position) if isinstance(position, int) else position
    return F.struct((F.col(seq) if isinstance(seq, str) else seq).cast("long").alias("seq"), place.cast("long").alias("position"))


def latest(*moments: str) -> Column:
    return F.greatest(*[F.col(name) for name in moments])


def after(moment: Column, reset: Column) -> Column:
    return reset.isNull() | (moment > reset)


def nights_of(requests: DataFrame) -> DataFrame:
    """``seq`` and ``night`` of each request; a night ends where the next request has another date."""
    days = requests.select("seq", F.struct("seq", F.to_date("received_at").alias("day")).alias("own"))
    before = running_before(days, [("seq", False, False)], {"before": ("own", "max")})
    turns = before.withColumn("turn", F.coalesce(F.col("before.day") != F.col("own.day"), F.lit(False)).cast("long"))
    counted = running_before(turns.select("seq", "turn"), [("seq", False, False)], {"earlier": ("turn", "sum")})
    return counted.select("seq", (F.col("earlier") + F.col("turn")).alias("night"))


def _updated(fields: Column, key: Column, value: Column) -> Column:
    """A hash with the text that updates set replaced by ``value``."""
    target = target_of(key)
    return F.map_concat(F.map_filter(fields, lambda name, _: name != target), F.create_map(target, value))


def target_of(key: Column) -> Column:
    return F.when(key.startswith(ANSWER_PREFIX), F.lit("alternativa_escolhida")).otherwise(F.lit("question_text"))


def replay_nightly_loads(requests: DataFrame, staged: DataFrame, folder: str) -> Nights:
    """Applies the requests to ``staged`` with a loader pass after each night; ``folder`` takes intermediate tables."""
    nights = saved(nights_of(requests), f"{folder}/nights")
    ops = saved(operations(requests).where("valid AND kind IN ('create', 'update', 'delete', 'clear')").join(nights, "seq").select(
        "night", "kind", "prefix", "key", "hash", "value", at("seq", F.col("position")).alias("at")), f"{folder}/operations")
    prefix = F.when(F.col("key").startswith(ANSWER_PREFIX), F.lit(ANSWER_PREFIX)).when(
        F.col("key").startswith(QUESTION_PREFIX), F.lit(QUESTION_PREFIX))
    initial = staged.where(prefix.isNotNull() & (F.size("fields") > 0)).select(
        "key", prefix.alias("prefix"), "fields", at(F.lit(INITIAL), F.col("seq")).alias("at"))
    keyed, clears = ops.where("key IS NOT NULL"), ops.where("kind = 'clear'")
    updates = keyed.where("kind = 'update'")

    # One row for each night and prefix: passes with their last clear so far. Spark knows the size of a saved table and
    # takes these few rows to the records. It would deal the records out by night otherwise, the whole initial store to one task.
    passes = saved(nights.join(requests.select("seq", "received_at"), "seq").groupBy("night").agg(
        F.max("seq").alias("after_seq"), F.max_by("received_at", "seq").cast("timestamp_ntz").alias("loaded_at")), f"{folder}/passes")
    both = passes.withColumn("prefix", F.explode(F.array(F.lit(ANSWER_PREFIX), F.lit(QUESTION_PREFIX))))
    cleared = saved(both.join(clears.groupBy("night", "prefix").agg(F.max("at").alias("at")), ["night", "prefix"], "left").select(
        "night", "prefix", F.max("at").over(Window.partitionBy("prefix").orderBy("night")).alias("cleared")), f"{folder}/clears")

    # Initial records without the updated text become new records with the first request that sets it.
    text = F.try_element_at("fields", target_of(F.col("key")))
    bare = initial.where(text.isNull()).withColumn("marked", F.array_contains(F.map_keys("fields"), target_of(F.col("key")))).drop("at", "prefix")
    setting = keyed.join(bare, "key").where("kind = 'update' OR (kind = 'create' AND NOT marked)")
    first = setting.groupBy("key").agg(F.min("at").alias("at"), F.min_by(F.struct("night", "prefix", "fields", "hash", "value"), "at").alias("op"))
    gone = keyed.where("kind = 'delete'").groupBy("key").agg(F.min("at").alias("deleted"))
    emptied = clears.groupBy("prefix").agg(F.min("at").alias("emptied"))
    completed = first.select("key", "at", "op.*").join(gone, "key", "left").join(emptied, "prefix", "left").where(
        (F.col("deleted").isNull() | (F.col("at") < F.col("deleted"))) & (F.col("emptied").isNull() | (F.col("at") < F.col("emptied"))))
    own = F.coalesce(F.col("hash"), F.create_map(target_of(F.col("key")), F.col("value")))
    merged = F.map_concat(F.map_filter("fields", lambda name, _: ~F.array_contains(F.map_keys(own), name)), own)
    completed = saved(completed.select("key", "prefix", "night", "at", merged.alias("fields")), f"{folder}/completed")

    resets = keyed.where("kind = 'delete'").select("key", "night", "at").union(
        completed.select("key", "night", at(F.col("at.seq"), F.col("at.position") - 1))).groupBy("key", "night").agg(F.max("at").alias("reset"))
    columns = ["key", "prefix", "night", "at", "fields"]
    births = initial.withColumn("night", F.lit(0).cast("long")).select(*columns, F.lit(0).alias("turn")).union(
        completed.select(*columns, F.lit(0))).union(keyed.where("kind = 'create'").select(*columns[:-1], "hash", F.lit(1)))
    born = births.join(resets, ["key", "night"], "left").join(cleared, ["night", "prefix"], "left").where(
        after(F.col("at"), latest("reset", "cleared")))
    created = born.groupBy("key", "prefix", "night").agg(
        F.min("at").alias("at"), F.min_by("fields", F.struct("at", "turn")).alias("fields"))
    changed = updates.groupBy("key", "night").agg(F.max("at").alias("changed"), F.max_by("value", "at").alias("value"))
    texts = F.when(F.col("changed") > F.col("at"), _updated(F.col("fields"), F.col("key"), F.col("value"))).otherwise(F.col("fields"))
    current = created.join(changed, ["key", "night"], "left").select("key", "prefix", "night", "at", texts.alias("fields"))

    # Older records of the key that no request has removed since are in the way.
    judged = classify_staged(current).join(resets, ["key", "night"], "full").join(cleared, ["night", "prefix"], "left")
    by_key = Window.partitionBy("key").orderBy("night")
    stuck = F.max(F.when(F.col("status") == "rejected", F.col("at"))).over(by_key.rowsBetween(Window.unboundedPreceding, -1))
    known = judged.withColumns({"stuck": stuck, "removed": F.max("reset").over(by_key)}).where("at IS NOT NULL")
    free = F.col("stuck").isNull() | ~after(F.col("stuck"), latest("removed", "cleared"))
    records = saved(known.where(free).drop("reset", "cleared", "stuck", "removed").join(
        passes, "night").withColumns({"seq": F.col("at.seq"), "position": F.col("at.position")}), f"{folder}/records")

    order = [(name, False, False) for name in ("night", "seq", "position", "key")]
    loaded = global_row_number(records.where("status = 'loaded'"), order, "number")
    rejected = records.where("status = 'rejected'")
    last_reset = resets.groupBy("key").agg(F.max("reset").alias("reset"))
    last_clear = clears.groupBy("prefix").agg(F.max("at").alias("cleared"))
    last_change = updates.groupBy("key").agg(F.max("at").alias("changed"), F.max_by("value", "at").alias("value"))
    kept = rejected.join(last_reset, "key", "left").join(last_clear, "prefix", "left").where(
        after(F.col("at"), latest("reset", "cleared"))).join(last_change, "key", "left")
    numbered = global_row_number(kept.select("key", texts.alias("fields"), "seq", "position"), order[1:], "number")
    there = staged.select("key", F.col("seq").alias("old"))
    newest = staged.agg(F.max("seq")).scalar()
    left = numbered.join(there, "key", "left").select(
        "key", "fields", F.coalesce("old", F.coalesce(newest, F.lit(0)) + F.col("number")).alias("seq"))
    untouched = staged.where(prefix.isNull() | (F.size("fields") == 0)).join(records.select("key").distinct(), "key", "left_anti")
    return Nights(loaded, rejected, left.unionByName(untouched.select("key", "fields", "seq")))


def newest_questions(loaded: DataFrame) -> DataFrame:
    """The last loaded texts of each question, in loading order, and the time of its first load."""
    texts = F.struct(*[field(F.col("fields"), name).alias(name) for name in QUESTION_TEXT_FIELDS])
    last = loaded.where("kind = 'question'").groupBy(F.col("p_question_id").cast("long").alias("question_id")).agg(
        F.max_by(texts, "number").alias("texts"), F.max("number").alias("seq"), F.min_by("loaded_at", "number").alias("loaded_at"))
    return last.select("question_id", "seq", "loaded_at", "texts.*")
