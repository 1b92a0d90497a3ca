"""Daily revenue and impression counts per device without materialising the fan-out.

The feature table sums ``net_value`` and counts distinct impression ids per
(date, device_type) over impressions left-joined to every identity row and
every session of their user.  Materialising that join multiplies the
impression table by the session count of each user, and a heavy viewer can
own a large share of all rows.  Instead:

* each user's fan-out is summarised as one row per device it reaches, with
  the number of joined copies (``identity rows x sessions on that device``);
  this table is much smaller than the impressions, and when its measured size
  fits it is broadcast so impressions join it in place, with no shuffle
  on ``user_id``; otherwise impressions are first summed per (user, date),
  which shrinks a hot user to one row per date before the shuffled join;
* revenue is the impressions' net value times the copies;
* an impression id seen under exactly one (user, date) counts once for every
  device of that user, so distinct counting only needs the rare ids that
  appear under several users or dates; those go through an exact
  distinct count on their own.

The impression table is read once.  Its rows are combined per
(impression id, user, date) before the first shuffle, so repeated copies
never pile up in one task, and then counted per impression id.  Revenue
alone (``device_day_revenue``) needs no id work at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revcast.functions.dates import as_date, calendar_columns, date_key
from revcast.operators.sizes import MAX_BROADCAST_BYTES, broadcast_bytes

FEATURE_COLUMNS = [
    "date",
    "device_type",
    "revenue",
    "impressions",
    "year",
    "month",
    "day",
    "dayofweek",
    "weekofyear",
    "season",
]


def user_fanout(identities: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row per (user_id, device_type) an impression of the user is copied to.

    ``copies`` is how many joined rows each impression gives on that device:
    the user's identity rows (at least 1) times its sessions on that device
    (at least 1).  A user with identities but no sessions reaches only the
    NULL device.  Users with no identity and no session have no row.
    """
    ident = (
        identities.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("identity_rows"))
    )
    sess = (
        sessions.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "device_type")
        .agg(F.count(F.lit(1)).alias("session_rows"))
    )
    return ident.join(sess, "user_id", "full").select(
        "user_id",
        "device_type",
        (F.coalesce("identity_rows", F.lit(1)) * F.coalesce("session_rows", F.lit(1))).alias("copies"),
    )


def sized_fanout(identities: DataFrame, sessions: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES):
    """The user fan-out, and whether it is small enough to broadcast.

    It is measured first (one job over the identity and session
    tables, far smaller than the impressions); it is broadcast only when it
    takes at most ``max_bytes``.  Beyond that the callers shuffle on
    ``user_id`` after pre-aggregating impressions.
    """
    fanout = user_fanout(identities, sessions)
    return fanout, broadcast_bytes(fanout) <= max_bytes


def impression_pairs(impressions: DataFrame) -> DataFrame:
    """One row per (ad_impression_id, user_id, date) with its summed net value.

    ``pairs`` is the number of distinct (user_id, date) pairs of the id.  The
    grouping is partially aggregated before its shuffle, so repeated copies
    of a row collapse on the map side however many there are; the per-id
    count then runs over one row per distinct pair.
    """
    rows = impressions.select(
        "ad_impression_id", "user_id", date_key("timestamp").alias("date"), "net_value"
    )
    by_pair = rows.groupBy("ad_impression_id", "user_id", "date").agg(F.sum("net_value").alias("net_value"))
    return by_pair.withColumn("pairs", F.count(F.lit(1)).over(Window.partitionBy("ad_impression_id")))


def device_day_totals(
    impressions: DataFrame,
    identities: DataFrame,
    sessions: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """``date, device_type, revenue, impressions`` over the joined rows, exactly.

    An impression id seen under one (user, date) only counts once for each
    device of that user; an id seen under several keeps the id as
    ``shared_id`` and is counted with an exact distinct count per
    (date, device_type).  Both kinds flow through one aggregation, so the
    impression table is read once.  When the user fan-out is small it is
    broadcast and joined to the per-id rows in place; otherwise those rows
    are first combined per (user, date), which shrinks hot users before the
    shuffle on ``user_id``.
    """
    fanout, small = sized_fanout(identities, sessions, max_broadcast_bytes)
    pairs = impression_pairs(impressions)
    single = (F.col("pairs") == 1) & F.col("ad_impression_id").isNotNull()
    shared = (F.col("pairs") > 1) & F.col("ad_impression_id").isNotNull()
    rows = pairs.select(
        "user_id",
        "date",
        F.when(shared, F.col("ad_impression_id")).alias("shared_id"),
        "net_value",
        F.when(single, F.lit(1)).otherwise(F.lit(0)).alias("single_ids"),
    )
    if small:
        joined = rows.join(F.broadcast(fanout), "user_id", "left")
    else:
        per_user_day = rows.groupBy("user_id", "date", "shared_id").agg(
            F.sum("net_value").alias("net_value"), F.sum("single_ids").alias("single_ids")
        )
        joined = per_user_day.join(fanout, "user_id", "left")
    return joined.groupBy("date", "device_type").agg(
        F.sum(F.col("net_value") * F.coalesce("copies", F.lit(1))).alias("revenue"),
        (F.sum("single_ids") + F.count_distinct("shared_id")).cast("bigint").alias("impressions"),
    )


def device_day_revenue(
    impressions: DataFrame,
    identities: DataFrame,
    sessions: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """``date, device_type, revenue`` over the joined rows, without impression ids.

    Revenue needs no distinct counting.  With a small user fan-out the
    impressions are joined to it in place and only (date, device) partial
    sums are shuffled; otherwise net value is first summed per (user, date)
    with map-side combining and then joined on ``user_id``.  Equal to the
    revenue column of ``device_day_totals``.
    """
    fanout, small = sized_fanout(identities, sessions, max_broadcast_bytes)
    dated = impressions.select("user_id", date_key("timestamp").alias("date"), "net_value")
    if small:
        joined = dated.join(F.broadcast(fanout), "user_id", "left")
    else:
        per_user_day = dated.groupBy("user_id", "date").agg(F.sum("net_value").alias("net_value"))
        joined = per_user_day.join(fanout, "user_id", "left")
    return joined.groupBy("date", "device_type").agg(
        F.sum(F.col("net_value") * F.coalesce("copies", F.lit(1))).alias("revenue")
    )


def with_calendar(daily: DataFrame) -> DataFrame:
    """Calendar attributes derived from the ``date`` string of each row."""
    return daily.withColumns(calendar_columns(as_date("date")))


def forecast_features(
    impressions: DataFrame,
    identities: DataFrame,
    sessions: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Daily revenue, distinct impressions and calendar attributes per device type.

    One row per (date, device_type) over impressions left-joined to every
    identity and every session of their user by ``user_id``; NULL is a group
    of its own.  Because the calendar columns depend only on the date, they
    are computed from it instead of joining the per-timestamp calendar.
    """
    totals = device_day_totals(impressions, identities, sessions, max_broadcast_bytes)
    return with_calendar(totals).select(*FEATURE_COLUMNS)


def first_session_per_user(sessions: DataFrame) -> DataFrame:
    """Each user's earliest session; ties by smallest session_id, then the other columns.

    NULL users are dropped.  Computed as a minimum over a struct, which is
    partially aggregated before the shuffle, so a user with very many
    sessions costs no more than one with a few.
    """
    order = ["start_time", "session_id"] + [c for c in sessions.columns if c not in ("start_time", "session_id", "user_id")]
    first = (
        sessions.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min(F.struct(*order)).alias("s"))
    )
    return first.select(*[F.col("user_id") if c == "user_id" else F.col(f"s.{c}").alias(c) for c in sessions.columns])


def time_features(impressions: DataFrame) -> DataFrame:
    """Calendar attributes for every distinct impression timestamp, NULL included."""
    stamps = impressions.select("timestamp").distinct()
    d = F.to_date(date_key("timestamp"))
    return stamps.select(
        "timestamp",
        date_key("timestamp").alias("dateFormat"),
        *[c.alias(n) for n, c in calendar_columns(d).items()],
    )
