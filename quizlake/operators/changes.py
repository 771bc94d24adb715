"""The staging store's change feed: capture, deduplication and compaction.

Notifications are delivered at least once, so copies share a ``seq``. The capture log keeps
every delivered notification (no deduplication), as the change trigger appends each one;
compaction keeps, per key, the notification with the largest ``seq`` and drops keys whose
latest change is a deletion or an expiry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quizlake.functions.exprs import key_prefix

WATCHED_PREFIX = "pessoa:"
TOMBSTONES = ["del", "expired"]


def capture_key_changes(changes: DataFrame, prefix: str = WATCHED_PREFIX) -> DataFrame:
    """``seq, value`` of every notification whose key starts with ``prefix`` exactly."""
    return changes.where(F.col("key").startswith(prefix)).select("seq", "value")


def dedupe_key_changes(changes: DataFrame) -> DataFrame:
    """One row per distinct ``seq`` (copies are identical)."""
    return changes.dropDuplicates(["seq"])


def merge_state(current: DataFrame, changes: DataFrame, prefix: str = WATCHED_PREFIX) -> DataFrame:
    """The last notification of each watched key, from those kept so far and new ones.

    ``max_by`` is a partial aggregate, so hot keys stay balanced."""
    columns = ["key", "event", "value", "changed_at", "seq"]
    watched = changes.where(F.col("key").startswith(prefix)).select(*columns)
    latest = current.select(*columns).union(watched).groupBy("key").agg(
        F.max_by(F.struct(*columns[1:]), F.col("seq")).alias("s"))
    return latest.select("key", *[F.col(f"s.{name}").alias(name) for name in columns[1:]])


def live_state(state: DataFrame) -> DataFrame:
    """Current value of each key whose last notification is no deletion or expiry."""
    return state.where(~F.col("event").isin(*TOMBSTONES)).select("key", "value", "changed_at", "seq")


def change_counts(changes: DataFrame, minutes: int = 10) -> DataFrame:
    """Distinct notifications per (window of ``minutes`` aligned to the hour, event, prefix)."""
    w = F.window(F.col("changed_at"), f"{minutes} minutes")
    return (
        dedupe_key_changes(changes)
        .groupBy(w.alias("w"), "event", key_prefix(F.col("key")).alias("prefix"))
        .agg(F.count(F.lit(1)).alias("changes"))
        .select(F.col("w.start").alias("window_start"), "event", "prefix", "changes")
    )


HISTORY_LOG = "seq long, key string, event string, value string, changed_at timestamp_ntz, ends boolean, ended_seq long"
LAST_CHANGE = "seq long, open boolean"


def link_changes(key: tuple[str], changes: Iterator[pd.DataFrame], last: GroupState) -> Iterator[pd.DataFrame]:
    """A key's next changes, each with the change before it and whether that one's value ends here.

    The state holds the key's last change, so a copy that is delivered later adds nothing.
    """
    seq, is_open = last.get if last.exists else (0, False)
    rows = pd.concat(list(changes)).drop_duplicates("seq").sort_values("seq")
    rows = rows[rows["seq"] > seq] if last.exists else rows
    if rows.empty:
        return
    opens = ~rows["event"].isin(TOMBSTONES).to_numpy()
    last.update((int(rows["seq"].iloc[-1]), bool(opens[-1])))
    linked = rows.assign(ends=np.append(is_open, opens[:-1]), ended_seq=np.append(seq, rows["seq"].to_numpy()[:-1]))
    yield linked[[column.split()[0] for column in HISTORY_LOG.split(", ")]]


def log_history(changes: DataFrame, prefix: str = WATCHED_PREFIX) -> DataFrame:
    """The linked changes of watched keys, from a stream of changes in order of ``seq``."""
    watched = changes.where(F.col("key").startswith(prefix))
    return watched.groupBy("key").applyInPandasWithState(
        link_changes, HISTORY_LOG, LAST_CHANGE, "append", GroupStateTimeout.NoTimeout)


def history(log: DataFrame) -> DataFrame:
    """Every value that a watched key has had, with the span in which it was current."""
    ends = log.where("ends").select(F.col("ended_seq").alias("seq"), F.col("changed_at").alias("valid_to"), F.col("event").alias("ended_by"))
    values = log.where(~F.col("event").isin(*TOMBSTONES)).select("seq", "key", "value", F.col("changed_at").alias("valid_from"))
    return values.join(ends, "seq", "left")
