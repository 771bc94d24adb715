"""Order-dependent operators that stay balanced on skewed data.

A window ``PARTITION BY g ORDER BY o`` sends every row of one group ``g`` to one task. In the
quiz data one student holds about a tenth of all answers and a few questions are answered far
more often than the rest, so a plain window would put a large share of the table into a single
task. The lag helper counts rows per group first: ordinary groups use a plain window, and only the
rows of hot groups are range-partitioned on the full sort key (group columns, then order
columns), so a hot group is cut into several range partitions of bounded size, each
partition is processed locally, and only one row per partition (its last row) crosses
partition borders.

The same range-partition trick gives a global ``ROW_NUMBER`` without a single-partition sort:
count the rows of each range partition, take running totals of those counts (one row per
partition), and add them to the row number inside each partition.

Range boundaries come from sampling, and a resampled recomputation can draw different
boundaries, so a partition id is only meaningful inside one materialisation. The
range-partitioned rows are therefore saved with ``checkpoint()`` (to the session's
``spark.checkpoint.dir``, a reliable shared folder) before the two readers that must agree on
partition ids use them; lost executors then re-read the saved rows instead of re-sampling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART = "__part"
_RN = "__rn"


def _ranged(df: DataFrame, sort: list[Column], num_partitions: int | None) -> DataFrame:
    """``df`` range-partitioned on ``sort`` with its partition id in ``__part``, saved."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before ranking or lagging")
    ranged = df.repartitionByRange(_partitions(df, num_partitions), *sort).withColumn(
        _PART, F.spark_partition_id()
    )
    return ranged.checkpoint(eager=True)


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions") or "200"
    return max(1, int(conf))


def _sort_exprs(order: Sequence[tuple[str, bool, bool]]) -> list[Column]:
    """(column, descending, nulls_last) triples as Spark sort expressions."""
    exprs = []
    for name, descending, nulls_last in order:
        c = F.col(name)
        if descending:
            exprs.append(c.desc_nulls_last() if nulls_last else c.desc_nulls_first())
        else:
            exprs.append(c.asc_nulls_last() if nulls_last else c.asc_nulls_first())
    return exprs


def _max_key(order: Sequence[tuple[str, bool, bool]]) -> Column:
    """A struct whose maximum is the last row under an ascending ``order``.

    Struct comparison puts nulls first, so a nulls-last column is preceded by its null flag.
    """
    parts = []
    for i, (name, descending, nulls_last) in enumerate(order):
        if descending:
            raise ValueError("only ascending orders are supported here")
        if nulls_last:
            parts.append(F.col(name).isNull().alias(f"n{i}"))
        parts.append(F.col(name).alias(f"v{i}"))
    return F.struct(*parts)


# A group with more rows than this is split across tasks; smaller groups use a plain window.
HOT_GROUP_ROWS = 1_000_000


def previous_in_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[tuple[str, bool, bool]],
    carry_cols: Sequence[str],
    prefix: str = "prev_",
    num_partitions: int | None = None,
    hot_rows: int | None = None,
) -> DataFrame:
    """Add ``prefix + c`` for every ``c`` in ``carry_cols``: the value of ``c`` on the previous
    row of the same group under ``order`` (null on a group's first row).

    Equivalent to ``lag(c) OVER (PARTITION BY group_cols ORDER BY order)``, where null group
    values form groups of their own. Groups are counted first (a partial aggregation); the
    ones with more than ``hot_rows`` rows - at most ``rows / hot_rows`` of them, so their keys
    are a bounded broadcast - go through the range-partitioned path, and all others through a
    plain window. ``order`` holds ascending (column, descending=False, nulls_last) triples and
    must make the row order total (end it with a unique column).
    """
    hot_rows = HOT_GROUP_ROWS if hot_rows is None else hot_rows
    w = Window.partitionBy(*group_cols).orderBy(*_sort_exprs(order))
    sizes = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("__n"))
    hot_keys = sizes.where(F.col("__n") > hot_rows).drop("__n").checkpoint(eager=True)
    if hot_keys.limit(1).count() == 0:
        plain = df
        for c in carry_cols:
            plain = plain.withColumn(prefix + c, F.lag(c).over(w))
        return plain
    hot = F.broadcast(hot_keys)
    match = [df[g].eqNullSafe(hot[g]) for g in group_cols]
    cold = df.join(hot, match, "left_anti")
    for c in carry_cols:
        cold = cold.withColumn(prefix + c, F.lag(c).over(w))
    hot_part = df.join(hot, match, "left_semi")
    return cold.unionByName(
        _previous_split(hot_part, group_cols, order, carry_cols, prefix, num_partitions))


def _previous_split(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[tuple[str, bool, bool]],
    carry_cols: Sequence[str],
    prefix: str,
    num_partitions: int | None,
) -> DataFrame:
    """The range-partitioned form of :func:`previous_in_group` for hot groups."""
    full_order = [(g, False, False) for g in group_cols] + list(order)
    sort = _sort_exprs(full_order)
    ranged = _ranged(df, sort, num_partitions)
    group = F.struct(*[F.col(g).alias(f"g{i}") for i, g in enumerate(group_cols)])
    carry = F.struct(*[F.col(c).alias(c) for c in carry_cols])
    row = F.struct(group.alias("g"), carry.alias("c"))

    # Last row of every range partition, and for each partition the last row of the
    # nearest non-empty partition before it. One row per partition, so the broadcast
    # below is bounded by the partition count, not by the data.
    tails = ranged.groupBy(_PART).agg(
        F.max(F.struct(_max_key(full_order).alias("k"), row.alias("r"))).alias("t")
    )
    before = tails.select(
        _PART, F.lag(F.col("t.r")).over(Window.orderBy(_PART)).alias("__tail_before")
    )

    local = Window.partitionBy(_PART).orderBy(*sort)
    with_prev = ranged.withColumn("__prev", F.lag(row).over(local)).join(
        F.broadcast(before), _PART, "left"
    )
    src = F.coalesce(F.col("__prev"), F.col("__tail_before"))
    same_group = src.getField("g").eqNullSafe(group)
    out = with_prev
    for c in carry_cols:
        out = out.withColumn(prefix + c, F.when(same_group, src.getField("c").getField(c)))
    return out.drop(_PART, "__prev", "__tail_before")


def global_row_number(
    df: DataFrame,
    order: Sequence[tuple[str, bool, bool]],
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: ``ROW_NUMBER() OVER (ORDER BY order)`` as a BIGINT, computed without
    moving all rows into one partition. ``order`` must be total for a deterministic result.

    Each range partition is sorted in place and numbered by ``monotonically_increasing_id``
    (partition id in the upper bits, position in the lower 33), so the local row number needs
    no further shuffle; partition sizes then give the offsets.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before ranking")
    sort = _sort_exprs(order)
    ranged = (
        df.repartitionByRange(_partitions(df, num_partitions), *sort)
        .sortWithinPartitions(*sort)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_RN, F.monotonically_increasing_id()
                    - F.shiftleft(F.col(_PART).cast("long"), 33) + 1)
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy(_PART).agg(F.max(_RN).alias("__n"))
    offsets = counts.select(
        _PART,
        F.coalesce(
            F.sum("__n").over(
                Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), _PART, "left")
        .withColumn(name, (F.col("__offset") + F.col(_RN)).cast("long"))
        .drop(_PART, _RN, "__offset")
    )


def running_before(
    df: DataFrame,
    order: Sequence[tuple[str, bool, bool]],
    columns: dict[str, tuple[str, str]],
    num_partitions: int | None = None,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates over every earlier row (strictly before, in ``order``), over the
    whole table or, with ``group_cols``, within each group.

    ``columns`` maps an output name to ``(source column, "sum" | "max")``; a sum over no rows
    is 0 and a max over no rows is null. Like :func:`global_row_number`, rows are range
    partitioned on (group columns, ``order``); each partition aggregates locally and receives
    the totals of earlier partitions (of the same group) from a table with one row per
    partition and group present in it.
    """
    full_order = [(g, False, False) for g in group_cols] + list(order)
    sort = _sort_exprs(full_order)
    ranged = _ranged(df, sort, num_partitions)
    aggs = {"sum": F.sum, "max": F.max}
    keys = [_PART, *group_cols]
    per_part = ranged.groupBy(*keys).agg(
        *[aggs[how](F.col(src)).alias(name) for name, (src, how) in columns.items()]
    )
    spec = Window.partitionBy(*group_cols) if group_cols else Window
    earlier = spec.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_part.select(
        *keys, *[aggs[how](F.col(name)).over(earlier).alias(f"__carry_{name}")
                 for name, (_, how) in columns.items()]
    )
    local = (Window.partitionBy(*keys).orderBy(*sort)
             .rowsBetween(Window.unboundedPreceding, -1))
    match = [ranged[k].eqNullSafe(carried[k]) for k in keys]
    out = ranged.join(F.broadcast(carried), match, "left")
    for k in keys:
        out = out.drop(carried[k])
    for name, (src, how) in columns.items():
        mine = aggs[how](F.col(src)).over(local)
        carry = F.col(f"__carry_{name}")
        if how == "sum":
            value = F.coalesce(mine, F.lit(0)) + F.coalesce(carry, F.lit(0))
        else:
            value = F.greatest(mine, carry)
        out = out.withColumn(name, value)
    return out.drop(_PART, *[f"__carry_{n}" for n in columns])


def running_sum_in_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[tuple[str, bool, bool]],
    value: str,
    name: str,
    hot_rows: int | None = None,
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group up to and including
    this one, in ``order`` (which must be total). Ordinary groups use a plain window; groups
    above ``hot_rows`` rows (a bounded, broadcast key list) use the range-partitioned scan."""
    hot_rows = HOT_GROUP_ROWS if hot_rows is None else hot_rows
    w = (Window.partitionBy(*group_cols).orderBy(*_sort_exprs(order))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    sizes = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("__n"))
    hot_keys = sizes.where(F.col("__n") > hot_rows).drop("__n").checkpoint(eager=True)
    if hot_keys.limit(1).count() == 0:
        return df.withColumn(name, F.sum(value).over(w))
    hot = F.broadcast(hot_keys)
    match = [df[g].eqNullSafe(hot[g]) for g in group_cols]
    cold = df.join(hot, match, "left_anti").withColumn(name, F.sum(value).over(w))
    split = running_before(df.join(hot, match, "left_semi"), order,
                           {"__before": (value, "sum")}, group_cols=group_cols)
    split = split.withColumn(name, F.col("__before") + F.coalesce(F.col(value), F.lit(0)))
    return cold.unionByName(split.drop("__before"))
