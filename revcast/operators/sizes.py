"""How large a table gets when every task holds a copy of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Largest table, in bytes, that is sent to every task; larger ones are joined by shuffle.
MAX_BROADCAST_BYTES = 256 * 1024 * 1024
#: Bytes of a row beyond its values: its header and its place in the hash table.
ROW_BYTES = 32


def _beyond_slot(field: T.StructField) -> Column:
    """Bytes of a value that do not fit the 8 bytes that every column takes."""
    column = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(column), F.lit(0)) + 4  # half of the padding to 8 bytes
    if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
        return F.coalesce(F.octet_length(F.to_json(F.struct(column))), F.lit(0))
    return F.lit(0)


def broadcast_bytes(df: DataFrame) -> int:
    """Estimated bytes of all rows of ``df`` as a broadcast side of a join, found in one pass."""
    fixed = ROW_BYTES + 8 * len(df.columns)
    total = df.agg(F.sum(sum((_beyond_slot(f) for f in df.schema.fields), F.lit(fixed)))).first()[0]
    return int(total or 0)


def broadcast_if_small(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast if it is no larger than ``max_bytes``, else as it is."""
    return F.broadcast(df) if broadcast_bytes(df) <= max_bytes else df
