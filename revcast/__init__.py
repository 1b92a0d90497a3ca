"""revcast: ad-revenue features, forecasts, backtests and scoring as Spark jobs.

The package turns served-impression, identity and playback-session tables
into a daily revenue feature table, builds regular revenue series from it,
forecasts every series at several quantiles, backtests and ranks models,
keeps fitted models in versioned tables reached through aliases, and scores
feature rows from DataFrames or SQL.

Layout:

- ``sources``: typed reads of the raw tables and atomic table writes.
- ``functions``: column expressions (UTC dates, calendar parts, seasons).
- ``operators``: DataFrame -> DataFrame building blocks (joins, aggregates,
  quality rules, series, forecast models, evaluation, scoring, sampling).
- ``plans``: end-to-end jobs that read a source location and return results.
- ``streaming``: Structured Streaming versions of the impression jobs.
"""

__all__ = ["session"]
