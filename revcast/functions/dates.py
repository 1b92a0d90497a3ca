"""Dates, calendar attributes and durations as native column expressions.

Dates are taken in UTC from the instant itself (microseconds since the
epoch), so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000

# Meteorological seasons by month number.
SEASON_MONTHS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Fall": (9, 10, 11),
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar date in UTC of a timestamp; NULL for NULL."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def date_key(ts: Column | str) -> Column:
    """UTC date of a timestamp as a ``yyyy-MM-dd`` string; NULL for NULL."""
    return utc_date(ts).cast("string")


def as_date(value: Column | str) -> Column:
    """A ``yyyy-MM-dd`` string or a date as a date column."""
    return F.to_date(_col(value), "yyyy-MM-dd")


def season(d: Column | str) -> Column:
    """Meteorological season of a date: Winter, Spring, Summer or Fall; NULL for NULL."""
    month = F.month(_col(d))
    expr = None
    for name, months in SEASON_MONTHS.items():
        expr = (F.when if expr is None else expr.when)(month.isin(*months), F.lit(name))
    return expr


def calendar_columns(d: Column | str) -> dict[str, Column]:
    """Calendar attributes of a date column.

    ``dayofweek`` runs from Sunday = 1 to Saturday = 7; ``weekofyear`` is the
    ISO 8601 week, so 2022-01-01 is week 52 while ``year`` stays 2022.
    """
    d = _col(d)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "dayofweek": F.dayofweek(d),
        "weekofyear": F.weekofyear(d),
        "season": season(d),
    }


def watch_seconds(start: Column | str, end: Column | str) -> Column:
    """Elapsed seconds from start to end with microsecond precision.

    Negative when the end precedes the start; NULL when either is NULL.
    """
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)


def session_end(start: Column | str, minutes: Column | str) -> Column:
    """A session's end time from its start and its length in minutes."""
    return F.timestamp_add("MINUTE", _col(minutes), _col(start))
