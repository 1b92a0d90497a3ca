"""Seeded key sampling and positional key alignment without single-task steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revcast.session import checkpoint_root

#: Rows from which the place of the first n rows is estimated.
CUT_SAMPLE = 10_000
#: Keys up to which a sample is drawn by keeping the first ones of every task.
DRAWN_AT_ONCE = 100_000


def seeded_order(column: str, seed: int) -> list[Column]:
    """A repeatable pseudo-random order of a column's values, ties by the value."""
    return [F.xxhash64(F.lit(seed), F.col(column)), F.col(column)]


def sample_keys(df: DataFrame, column: str, n: int, seed: int) -> DataFrame:
    """Exactly ``n`` distinct non-NULL values of ``column`` (all if fewer), repeatable by seed.

    Each distinct value is equally likely whatever its number of rows: the first
    ``n`` in ``seeded_order`` are taken.  For a large sample a histogram of the hashes
    tells up to where all values belong to it, so only those of one slot are sorted.
    """
    keys = df.select(column).where(F.col(column).isNotNull()).distinct()
    order = seeded_order(column, seed)
    if n <= DRAWN_AT_ONCE:
        return keys.orderBy(*order).limit(n)
    slot = F.shiftright(order[0], 48)
    below = 0
    for found in sorted(keys.groupBy(slot.alias("slot")).count().collect()):  # at most 65,536 rows
        if below + found["count"] > n:
            last = keys.where(slot == found.slot).orderBy(*order).limit(n - below)
            return keys.where(slot < found.slot).union(last)
        below += found["count"]
    return keys


def global_row_numbers(df: DataFrame, order_by: list[Column | str], name: str = "row_number") -> DataFrame:
    """``df`` with consecutive numbers 1..N in ``order_by`` order.

    The rows are range-partitioned and sorted, tagged with their partition
    and position, and checkpointed to the shared checkpoint folder so the
    tags cannot change if a task is recomputed.  Each partition's offset is
    the number of rows in the partitions before it, a table with one row per
    partition that is broadcast.  No step gathers the rows into one task.
    Rows equal in ``order_by`` are numbered in an arbitrary order.
    """
    checkpoint_root(df.sparkSession)
    tagged = (
        df.orderBy(*order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = tagged.join(F.broadcast(offsets.select("_part", "_first", "_offset")), "_part")
    return numbered.withColumn(name, F.col("_offset") + (F.col("_pos") - F.col("_first")) + 1).drop(
        "_part", "_pos", "_first", "_offset"
    )


def holds_first(rows: DataFrame, column: str, n: int, total: int) -> Column:
    """A condition that is true for the first ``n`` of ``total`` rows by ``column`` and for few others.

    A value to cut at is estimated from ``CUT_SAMPLE`` rows and raised until a
    count shows that ``n`` rows lie up to it.  NULLs come first.
    """
    drawn = rows.select(column).where(F.col(column).isNotNull()).orderBy(F.rand(7)).limit(CUT_SAMPLE)
    cuts = [r[0] for r in drawn.orderBy(column).collect()]
    place = int(1.05 * len(cuts) * n / max(total, 1)) + 5
    while place < len(cuts):
        upto = F.col(column).isNull() | (F.col(column) <= F.lit(cuts[place]))
        if rows.where(upto).count() >= n:
            return upto
        place *= 2
    return F.lit(True)


def assign_by_position(
    rows: DataFrame, total: int, keys: DataFrame, n: int, order_by: list[str], column: str = "user_id"
) -> DataFrame:
    """Replace ``column`` of the i-th of ``total`` rows (in ``order_by`` order) by the i-th of ``n`` keys.

    ``keys`` has ``row_number`` and ``column``; rows past the last key keep
    their value and are neither sorted nor joined.  Other columns and the row
    set are unchanged.
    """
    first = holds_first(rows, order_by[0], n, total)
    numbered = global_row_numbers(rows.where(first), order_by, "_rn")
    k = keys.select(F.col("row_number").alias("_rn"), F.col(column).alias("_new"))
    changed = numbered.join(k, "_rn", "left").select(
        *[F.coalesce("_new", F.col(column)).alias(column) if c == column else F.col(c) for c in rows.columns]
    )
    return changed.union(rows.where(~first))


def align_user_keys(
    impressions: DataFrame, sessions: DataFrame, identities: DataFrame, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """Give the first impression and session rows a sample of identity keys, so the tables join.

    ``k = min(impressions, sessions, distinct identity users)``; k distinct
    users are drawn by seed in a drawn order, and the i-th drawn id replaces
    ``user_id`` of the i-th impression (by ``ad_impression_id, timestamp,
    net_value``) and the i-th session (by ``session_id, start_time``).
    """
    users = identities.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    n_impressions, n_sessions = impressions.count(), sessions.count()
    k = min(n_impressions, n_sessions, users.count())
    drawn = global_row_numbers(users, seeded_order("user_id", seed)).where(F.col("row_number") <= k)
    ad = assign_by_position(impressions, n_impressions, drawn, k, ["ad_impression_id", "timestamp", "net_value"])
    qoe = assign_by_position(sessions, n_sessions, drawn, k, ["session_id", "start_time"])
    return ad, qoe
