"""Projection, packing, de-duplication and ordered limits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_columns(
    df: DataFrame,
    keep: list[str] | None = None,
    drop: list[str] | tuple[str, ...] = (),
    rename: dict[str, str] | None = None,
) -> DataFrame:
    """Keep, drop and rename columns, matching names case-insensitively.

    ``keep`` (all columns when None) selects in stored order; dropping a
    column that is absent does nothing; ``rename`` maps old to new names.
    """
    wanted = None if keep is None else {k.lower() for k in keep}
    dropped = {d.lower() for d in drop}
    renames = {k.lower(): v for k, v in (rename or {}).items()}
    cols = []
    for name in df.columns:
        low = name.lower()
        if low in dropped or (wanted is not None and low not in wanted):
            continue
        cols.append(F.col(f"`{name}`").alias(renames.get(low, name)))
    return df.select(*cols)


def pack_row(df: DataFrame, name: str = "row") -> DataFrame:
    """All columns of each row packed into one never-NULL struct, in column order."""
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias(name))


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct row; NULLs compare equal, strings exactly."""
    return df.dropDuplicates()


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Each distinct value of one column once, NULL included."""
    return df.select(column).distinct()


def limit_rows(df: DataFrame, n: int = 100, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in ascending order of ``order_by`` with NULLs first.

    Spark plans this as a per-partition top-n followed by a merge of at most
    ``n`` rows per partition, so no full sort of the input is needed.
    """
    if not order_by:
        return df.limit(n)
    return df.orderBy(*[F.asc_nulls_first(c) for c in order_by]).limit(n)
