"""Column expressions shared by the jobs; all run inside Spark's generated code."""

from revcast.functions.dates import (
    calendar_columns,
    date_key,
    season,
    session_end,
    utc_date,
    watch_seconds,
)

__all__ = ["calendar_columns", "date_key", "season", "session_end", "utc_date", "watch_seconds"]
