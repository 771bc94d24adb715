"""Replay of the whole request log against the staging store, every route in ``seq`` order.

Each request (each element of a bulk body) becomes one operation. The state that decides an
operation's outcome is whether its key exists just before it, and that only changes at three
kinds of events: a valid create (the key exists afterwards), a delete (it does not), and a
clear of the key's prefix (no key of the prefix exists). So, instead of replaying requests one
by one:

1. the last clear of each prefix before every operation is a running maximum over the global
   request order (``sequence.running_before``, balanced however the requests are spread);
2. the last create or delete of the same key before it is a running ``last`` per key;
3. whichever of the two is later gives the state, and the outcome follows;
4. clears and list routes report how many keys of their prefix exist at that point: the
   initial count (before the first clear) or zero (after one), plus the running sum of
   per-operation changes since the last clear;
5. the final store takes, per key, its last incarnation (the initial hash or the last
   successful create after every removal) with the last successful update applied.

Outcomes: ``seq, position, method, route, key, status, value``; ``value`` is the stored
field after an update, or the key count of a clear or list route.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quizlake.functions.exprs import ANSWER_PREFIX, QUESTION_PREFIX, QUESTION_TEXT_FIELDS
from quizlake.operators.keyed import answer_hash, question_hash
from quizlake.operators.sequence import global_row_number, running_before
from quizlake.sources.requests import (
    ANSWER_INT_FIELDS,
    ANSWER_ITEM_ROUTE,
    ANSWER_TEXT_FIELDS,
    QUESTION_INT_FIELDS,
    QUESTION_ITEM_ROUTE,
    answer_submissions,
    question_submissions,
    validated_body,
)

_TARGET = {ANSWER_PREFIX: "alternativa_escolhida", QUESTION_PREFIX: "question_text"}
_CLEAR = {"/answers": ANSWER_PREFIX, "/questions": QUESTION_PREFIX}
_ITEM = {ANSWER_ITEM_ROUTE: ANSWER_PREFIX, QUESTION_ITEM_ROUTE: QUESTION_PREFIX}
# A key hit by more operations than this is scanned across several tasks.
HOT_KEY_OPS = 1_000_000
_OPS = ("seq", "position", "method", "route", "kind", "prefix", "key", "valid", "hash", "value")


def operations(requests: DataFrame) -> DataFrame:
    """One row per operation with ``kind`` create/update/delete/get/clear/list/health/other."""
    meta = requests.select("seq", "method", "route")

    def creates(subs: DataFrame, prefix: str, hash_fields: dict) -> DataFrame:
        return subs.join(meta, "seq").select(
            "seq", F.coalesce("position", F.lit(0)).alias("position"), "method", "route",
            F.lit("create").alias("kind"), F.lit(prefix).alias("prefix"), "key",
            F.col("error").isNull().alias("valid"),
            F.create_map(*[x for n, c in hash_fields.items() for x in (F.lit(n), c)])
            .alias("hash"),
            F.lit(None).cast("string").alias("value"),
        )

    out = creates(answer_submissions(requests), ANSWER_PREFIX, answer_hash()).unionByName(
        creates(question_submissions(requests), QUESTION_PREFIX, question_hash()))

    for route, prefix in _ITEM.items():
        item = requests.where(F.col("route") == route).withColumn(
            "key", F.concat(F.lit(prefix), F.col("path_key")))
        ints, texts = ((ANSWER_INT_FIELDS, ANSWER_TEXT_FIELDS) if prefix == ANSWER_PREFIX
                       else (QUESTION_INT_FIELDS, QUESTION_TEXT_FIELDS))
        puts = validated_body(item.where(F.col("method") == "PUT"), ints, texts)
        out = out.unionByName(puts.select(
            "seq", F.lit(0).alias("position"), "method", "route", F.lit("update").alias("kind"),
            F.lit(prefix).alias("prefix"), "key", F.col("error").isNull().alias("valid"),
            F.lit(None).cast("map<string,string>").alias("hash"),
            F.col(_TARGET[prefix]).alias("value")))
        for method, kind in (("DELETE", "delete"), ("GET", "get")):
            out = out.unionByName(item.where(F.col("method") == method).select(
                "seq", F.lit(0).alias("position"), "method", "route", F.lit(kind).alias("kind"),
                F.lit(prefix).alias("prefix"), "key", F.lit(True).alias("valid"),
                F.lit(None).cast("map<string,string>").alias("hash"),
                F.lit(None).cast("string").alias("value")))

    posts = ["/answer", "/answers", "/question", "/questions"]
    prefix_of = F.create_map(*[x for r, p in _CLEAR.items() for x in (F.lit(r), F.lit(p))])
    handled = (F.col("route").isin(*_ITEM) & F.col("method").isin("PUT", "DELETE", "GET")) | (
        (F.col("method") == "POST") & F.col("route").isin(*posts))
    rest = requests.where(~F.coalesce(handled, F.lit(False))).select(
        "seq", F.lit(0).alias("position"), "method", "route",
        F.when((F.col("method") == "DELETE") & F.col("route").isin(*_CLEAR), F.lit("clear"))
        .when((F.col("method") == "GET") & F.col("route").isin(*_CLEAR), F.lit("list"))
        .when((F.col("method") == "GET") & (F.col("route") == "/"), F.lit("health"))
        .otherwise(F.lit("other")).alias("kind"),
        prefix_of[F.col("route")].alias("prefix"),
        F.lit(None).cast("string").alias("key"), F.lit(True).alias("valid"),
        F.lit(None).cast("map<string,string>").alias("hash"),
        F.lit(None).cast("string").alias("value"),
    )
    return out.unionByName(rest).select(*_OPS)


def apply_api_requests(requests: DataFrame, staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replay every request in order: ``(final_store, outcomes)``."""
    ops = operations(requests)
    initial = staged.select(
        "key", F.col("fields").alias("initial_fields"), F.col("seq").alias("initial_seq"),
        (F.size("fields") > 0).alias("initial_exists"),
    )
    is_clear = F.col("kind") == "clear"
    ops = ops.withColumn("clear_q", F.when(is_clear & (F.col("prefix") == QUESTION_PREFIX),
                                           F.col("seq"))) \
             .withColumn("clear_a", F.when(is_clear & (F.col("prefix") == ANSWER_PREFIX),
                                           F.col("seq")))
    order = [("seq", False, False), ("position", False, False)]
    ops = running_before(ops, order, {"last_clear_q": ("clear_q", "max"),
                                      "last_clear_a": ("clear_a", "max")})
    ops = ops.withColumn("last_clear", F.when(F.col("prefix") == QUESTION_PREFIX,
                                              F.col("last_clear_q"))
                         .otherwise(F.col("last_clear_a")))

    event = (F.when((F.col("kind") == "create") & F.col("valid"),
                    F.struct(F.col("seq"), F.lit(True).alias("alive")))
             .when(F.col("kind") == "delete", F.struct(F.col("seq"), F.lit(False).alias("alive"))))
    per_key = (Window.partitionBy("key").orderBy("seq", "position")
               .rowsBetween(Window.unboundedPreceding, -1))
    # Only keyed operations take part in the per-key scan; unkeyed ones (clears, lists,
    # invalid submissions) would otherwise all share the null key's partition. The last
    # create/delete before an operation is the running maximum of the events (ordered by seq)
    # within its key: a plain window for ordinary keys, the range-partitioned scan for keys
    # hit by more than HOT_KEY_OPS operations.
    with_event = ops.withColumn("__event", event)
    keyed_ops = with_event.where(F.col("key").isNotNull())
    sizes = keyed_ops.groupBy("key").agg(F.count(F.lit(1)).alias("__n"))
    hot_keys = sizes.where(F.col("__n") > HOT_KEY_OPS).select("key").checkpoint(eager=True)
    cold = keyed_ops.join(F.broadcast(hot_keys), "key", "left_anti").withColumn(
        "last_own", F.max("__event").over(per_key))
    parts = [cold]
    if hot_keys.limit(1).count() > 0:
        hot = keyed_ops.join(F.broadcast(hot_keys), "key", "left_semi")
        parts.append(running_before(hot, order, {"last_own": ("__event", "max")},
                                    group_cols=["key"]))
    unkeyed = with_event.where(F.col("key").isNull()).withColumn(
        "last_own", F.lit(None).cast(cold.schema["last_own"].dataType))
    ops = unkeyed
    for part in parts:
        ops = ops.unionByName(part)
    ops = ops.join(initial, "key", "left")
    marked = F.array_contains(F.map_keys(F.coalesce("initial_fields", F.create_map())),
                              F.element_at(F.create_map(*[x for p, t in _TARGET.items()
                                                          for x in (F.lit(p), F.lit(t))]),
                                           F.col("prefix")))
    own_later = F.col("last_own").isNotNull() & (
        F.col("last_clear").isNull() | (F.col("last_own.seq") > F.col("last_clear")))
    before = (F.when(own_later, F.col("last_own.alive"))
              .when(F.col("last_clear").isNotNull(), F.lit(False)))
    exists = F.coalesce(before, F.coalesce(F.col("initial_exists"), F.lit(False)))
    exists_for_create = F.coalesce(before, marked)
    kind, valid = F.col("kind"), F.col("valid")
    status = (
        F.when(kind.isin("create", "update") & ~valid, F.lit("invalid"))
        .when(kind == "create", F.when(exists_for_create, F.lit("already_exists"))
              .otherwise(F.lit("created")))
        .when(kind == "update", F.when(exists, F.lit("updated")).otherwise(F.lit("not_found")))
        .when(kind == "delete", F.when(exists, F.lit("deleted")).otherwise(F.lit("not_found")))
        .when(kind == "get", F.when(exists, F.lit("found")).otherwise(F.lit("not_found")))
        .when(kind == "clear", F.lit("cleared"))
        .when(kind == "list", F.lit("listed"))
        .when(kind == "health", F.lit("ok"))
        .otherwise(F.lit("unsupported"))
    )
    after = (F.when((kind == "create") & valid, F.lit(True))
             .when(kind == "delete", F.lit(False)).otherwise(exists))
    delta = after.cast("int") - exists.cast("int")
    ops = ops.withColumn("status", status).withColumn(
        "d_q", F.when(F.col("prefix") == QUESTION_PREFIX, delta).otherwise(0)).withColumn(
        "d_a", F.when(F.col("prefix") == ANSWER_PREFIX, delta).otherwise(0))

    ops = running_before(ops, order, {"s_q": ("d_q", "sum"), "s_a": ("d_a", "sum")})
    ops = ops.withColumn("at_clear_q", F.when(F.col("clear_q").isNotNull(),
                                              F.struct("seq", F.col("s_q").alias("s"))))
    ops = ops.withColumn("at_clear_a", F.when(F.col("clear_a").isNotNull(),
                                              F.struct("seq", F.col("s_a").alias("s"))))
    ops = running_before(ops, order, {"prev_clear_q": ("at_clear_q", "max"),
                                      "prev_clear_a": ("at_clear_a", "max")})
    counts = {}
    for p, s, prev in ((QUESTION_PREFIX, "s_q", "prev_clear_q"),
                       (ANSWER_PREFIX, "s_a", "prev_clear_a")):
        base = staged.where(F.col("key").startswith(p) & (F.size("fields") > 0)).agg(
            F.count(F.lit(1))).scalar()
        counts[p] = F.when(F.col(prev).isNull(), base + F.col(s)).otherwise(
            F.col(s) - F.col(f"{prev}.s"))
    count = F.when(F.col("prefix") == QUESTION_PREFIX, counts[QUESTION_PREFIX]).otherwise(
        counts[ANSWER_PREFIX])
    outcomes = ops.select(
        "seq", "position", "method", "route", "key", "status",
        F.when(F.col("status") == "updated", F.col("value"))
        .when(kind.isin("clear", "list"), count.cast("string")).alias("value"),
    )
    return _final_store(ops, initial, staged), outcomes


def _final_store(ops: DataFrame, initial: DataFrame, staged: DataFrame) -> DataFrame:
    at = F.struct("seq", "position")
    per_key = ops.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.max_by(F.struct(at.alias("at"), "hash"), F.when(F.col("status") == "created", at))
        .alias("birth"),
        F.max(F.when(F.col("status") == "deleted", F.col("seq"))).alias("last_delete"),
        F.max_by(F.struct(at.alias("at"), "value"), F.when(F.col("status") == "updated", at))
        .alias("upd"),
        F.first("prefix").alias("prefix"),
    )
    clears = ops.where(F.col("kind") == "clear").groupBy("prefix").agg(
        F.max("seq").alias("last_clear_p"))
    prefix = F.when(F.col("key").startswith(QUESTION_PREFIX), F.lit(QUESTION_PREFIX)).when(
        F.col("key").startswith(ANSWER_PREFIX), F.lit(ANSWER_PREFIX))
    rows = initial.join(per_key, "key", "full_outer").withColumn(
        "prefix", F.coalesce(F.col("prefix"), prefix)).join(F.broadcast(clears), "prefix", "left")
    removal = F.greatest(F.col("last_delete"), F.col("last_clear_p"))
    born = F.col("birth").isNotNull() & (F.col("birth.at.seq") > F.coalesce(removal, F.lit(-1))) \
        & F.col("birth.hash").isNotNull()
    birth_seq = F.col("birth.at.seq")
    survived = F.coalesce(F.col("initial_exists"), F.lit(False)) & removal.isNull()
    merged_birth = F.when(
        F.coalesce(F.col("initial_exists"), F.lit(False)) & removal.isNull(),
        F.map_concat(F.map_filter("initial_fields",
                                  lambda k, v: ~F.array_contains(F.map_keys("birth.hash"), k)),
                     F.col("birth.hash")),
    ).otherwise(F.col("birth.hash"))
    base = F.when(born, merged_birth).when(survived, F.col("initial_fields"))
    target = F.element_at(F.create_map(*[x for p, t in _TARGET.items()
                                         for x in (F.lit(p), F.lit(t))]), F.col("prefix"))
    apply_update = F.col("upd").isNotNull() & (
        ~born | (F.col("upd.at.seq") > birth_seq)
        | ((F.col("upd.at.seq") == birth_seq) & (F.col("upd.at.position") > F.col("birth.at.position"))))
    fields = F.when(apply_update & target.isNotNull(), F.map_concat(
        F.map_filter(base, lambda k, v: k != target), F.create_map(target, F.col("upd.value"))
    )).otherwise(base)
    untouched = F.col("initial_seq").isNotNull() & (
        removal.isNull() | ~F.coalesce(F.col("initial_exists"), F.lit(False)))
    kept = rows.where(born | untouched).select(
        "key", F.coalesce(fields, F.col("initial_fields")).alias("fields"), "initial_seq",
        birth_seq.alias("birth_seq"), F.col("birth.at.position").alias("birth_position"))
    # New records are numbered after the store's last one, in the order of their requests.
    old = kept.where(F.col("initial_seq").isNotNull()).select("key", "fields", F.col("initial_seq").alias("seq"))
    new = global_row_number(
        kept.where(F.col("initial_seq").isNull()), [("birth_seq", False, False), ("birth_position", False, False)], "number")
    last = staged.agg(F.max("seq")).scalar()
    return old.union(new.select("key", "fields", F.coalesce(last, F.lit(0)) + F.col("number")))
