"""Row-level joins of impressions to identities, sessions and the calendar.

These joins are left outer equi-joins on ``user_id`` with no time condition,
so an impression is repeated once per identity row and once per session of
its user.  They are kept for callers who need the joined rows themselves;
the feature table is computed without materialising them (see
``revcast.operators.features``).  The smaller side is broadcast when its
measured size fits, which also makes skewed users (a logged-out id can
carry a large share of impressions) harmless; beyond that the join shuffles
on ``user_id``, deals the rows of a very frequent id over several tasks, and
adaptive execution splits other skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcast.operators.sizes import MAX_BROADCAST_BYTES, broadcast_bytes

#: Rows of one user that a shuffled join gives to one task; more are dealt over several.
ROWS_AT_ONCE = 500_000


def _deal_crowded_users(left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables with a column ``__part`` that splits the rows of users with more than ``ROWS_AT_ONCE``.

    A row of ``left`` is in one part, one of ``right`` in all parts of its user.
    """
    parts = F.ceil(F.count("*") / ROWS_AT_ONCE).cast("int").alias("__parts")
    found = left.groupBy(F.col("user_id").alias("__user")).agg(parts).where("__parts > 1")
    # At most one row for every ROWS_AT_ONCE rows of the table.
    crowded = F.broadcast(left.sparkSession.createDataFrame(found.collect(), found.schema))
    n = F.coalesce("__parts", F.lit(1))
    dealt = left.join(crowded, F.col("user_id").eqNullSafe(F.col("__user")), "left").withColumn("__part", F.pmod(F.monotonically_increasing_id(), n).cast("int"))
    copied = right.join(crowded, F.col("user_id") == F.col("__user"), "left").withColumn("__part", F.explode(F.sequence(F.lit(0), n - 1)))
    return dealt, copied


def _left_join_by_user(left: DataFrame, right: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    same = F.col("l.user_id") == F.col("r.user_id")
    if broadcast_bytes(right) <= max_broadcast_bytes:
        l, r = left, F.broadcast(right)
    else:
        l, r = _deal_crowded_users(left, right)
        same &= F.col("l.__part") == F.col("r.__part")
    joined = l.alias("l").join(r.alias("r"), same, "left")
    extra = [F.col(f"r.`{c}`") for c in right.columns if c != "user_id"]
    return joined.select(*[F.col(f"l.`{c}`") for c in left.columns], *extra)


def join_identity(
    impressions: DataFrame, identities: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Every impression with the attributes of each identity row of its user.

    Unknown and NULL users get NULL attributes; repeated identity rows repeat
    the impression.  ``user_id`` appears once.  The identity table is
    broadcast when it fits ``max_broadcast_bytes``.
    """
    return _left_join_by_user(impressions, identities, max_broadcast_bytes)


def join_sessions(rows: DataFrame, sessions: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Every row with each playback session of its user, regardless of time.

    A user with k sessions gives k copies of each row; a user with none gets
    NULL session columns.  The session table is broadcast when it fits
    ``max_broadcast_bytes``.
    """
    return _left_join_by_user(rows, sessions, max_broadcast_bytes)


def join_viewers(
    impressions: DataFrame,
    identities: DataFrame,
    sessions: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Every impression with each pair of an identity row and a session of its user.

    The same rows as ``join_identity`` followed by ``join_sessions``.  Identities
    meet sessions first, so the impressions are moved once, in a join whose
    skewed users adaptive execution can split.
    """
    viewers = identities.where(F.col("user_id").isNotNull()).join(
        sessions.where(F.col("user_id").isNotNull()), "user_id", "full"
    )
    return _left_join_by_user(impressions, viewers, max_broadcast_bytes)


def calendar_by_date(time_features: DataFrame) -> DataFrame:
    """One calendar row per ``dateFormat``; the calendar has one row per timestamp."""
    cols = ["year", "month", "day", "dayofweek", "weekofyear", "season"]
    return (
        time_features.where(F.col("dateFormat").isNotNull())
        .groupBy("dateFormat")
        .agg(*[F.min(c).alias(c) for c in cols])
    )


def join_calendar(daily: DataFrame, time_features: DataFrame) -> DataFrame:
    """Attach calendar columns to rows keyed by a ``date`` string.

    The calendar is first reduced to one row per date, so each row gets its
    attributes exactly once; a NULL or unmatched date gets NULLs.  The
    reduced calendar has at most one row per day in the data, so adaptive
    execution can broadcast it after measuring it.
    """
    calendar = calendar_by_date(time_features)
    joined = daily.join(calendar, daily["date"] == calendar["dateFormat"], "left")
    return joined.drop("dateFormat")
