"""Reading the raw tables with declared schemas, and stored tables by name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revcast.sources.schemas import LEGACY_COLUMN_NAMES, SOURCE_SCHEMAS

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
# Formats that keep values as text; their types are parsed by the reader.
TEXT_FORMATS = ("json", "csv")


class SourceSchemaError(ValueError):
    """A source lacks a declared column or stores it in an unreadable type."""


def source_path(location: str, name: str, fmt: str = "parquet") -> str:
    """Path of source ``name`` under ``location``: ``<location>/<name>.<fmt>``."""
    return f"{location.rstrip('/')}/{name}.{fmt}"


def is_schema(location: str) -> bool:
    """Whether a location names a catalog schema; every folder has a slash in its path."""
    return "/" not in location


def has_source(spark: SparkSession, location: str, name: str) -> bool:
    """Whether raw table ``name`` can be read: always for a folder, where reading a missing one is an error."""
    return not is_schema(location) or spark.catalog.tableExists(f"{location}.{name}")


def _readable_as(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    if isinstance(declared, T.LongType):
        return isinstance(stored, _INTEGRAL)
    if isinstance(declared, T.DoubleType):
        return isinstance(stored, (*_INTEGRAL, T.FloatType, T.DecimalType))
    if isinstance(declared, T.TimestampType):
        return isinstance(stored, (T.TimestampNTZType, T.DateType))
    if isinstance(declared, T.DateType):
        return isinstance(stored, T.DateType)
    return False


def _as_declared(column: str, stored: T.DataType, declared: T.DataType) -> Column:
    c = F.col(f"`{column}`")
    if isinstance(stored, T.TimestampNTZType) and isinstance(declared, T.TimestampType):
        # A zone-less wall clock is taken as UTC, whatever the session zone.
        return F.to_utc_timestamp(c.cast(T.TimestampType()), F.current_timezone())
    return c if stored == declared else c.cast(declared)


def conform(
    df: DataFrame, schema: T.StructType, legacy: dict[str, str] | None = None, text: bool = False
) -> DataFrame:
    """Select the declared columns of ``df`` in declared order and types.

    Undeclared columns are dropped.  A declared column that is missing, or
    stored in a type that cannot be read as declared, raises before any data
    is read.  ``legacy`` maps a declared name to an older stored name that is
    used only when the declared one is absent.  Names match case-insensitively.
    """
    stored = {f.name.lower(): f for f in df.schema.fields}
    legacy = {k.lower(): v for k, v in (legacy or {}).items()}
    columns = []
    for field in schema.fields:
        found = stored.get(field.name.lower())
        if found is None and field.name.lower() in legacy:
            found = stored.get(legacy[field.name.lower()].lower())
        if found is None:
            raise SourceSchemaError(f"column {field.name!r} is missing")
        if not text and not _readable_as(found.dataType, field.dataType):
            raise SourceSchemaError(
                f"column {field.name!r} is stored as {found.dataType.simpleString()},"
                f" not readable as {field.dataType.simpleString()}"
            )
        columns.append(_as_declared(found.name, found.dataType, field.dataType).alias(field.name))
    return df.select(*columns)


def read_source(
    spark: SparkSession,
    location: str,
    name: str,
    fmt: str = "parquet",
    path: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read raw table ``name`` (one of ``SOURCE_SCHEMAS``) with its declared schema.

    ``location`` is the folder that holds the tables' files, or the catalog schema
    that holds them as tables (``schema`` or ``catalog.schema``, without a slash).
    Any format Spark reads works; ``options`` go to the reader (for example
    ``{"header": "true", "inferSchema": "true"}`` for CSV, whose text columns
    are then checked and cast like any other).
    """
    schema = SOURCE_SCHEMAS[name]
    legacy = LEGACY_COLUMN_NAMES.get(name)
    if path is None and is_schema(location):
        return conform(spark.read.table(f"{location}.{name}"), schema, legacy)
    where = path or source_path(location, name, fmt)
    raw = spark.read.format(fmt).options(**(options or {})).load(where)
    if fmt in TEXT_FORMATS:
        # Text formats store every value as text: check the column names on
        # the inferred schema, then let the reader parse the declared types
        # and fail on any value that does not parse.
        conform(raw, T.StructType([T.StructField(f.name, T.StringType()) for f in schema]), legacy, text=True)
        stored = _stored_names(raw, schema, legacy)
        declared = T.StructType([T.StructField(stored[f.name], f.dataType) for f in schema])
        typed = (
            spark.read.format(fmt).options(**(options or {})).option("mode", "FAILFAST").schema(declared).load(where)
        )
        return typed.select(*[F.col(f"`{stored[f.name]}`").alias(f.name) for f in schema])
    return conform(raw, schema, legacy)


def _stored_names(df: DataFrame, schema: T.StructType, legacy: dict[str, str] | None) -> dict[str, str]:
    stored = {f.name.lower(): f.name for f in df.schema.fields}
    legacy = {k.lower(): v for k, v in (legacy or {}).items()}
    out = {}
    for field in schema.fields:
        low = field.name.lower()
        out[field.name] = stored.get(low) or stored[legacy[low].lower()]
    return out


def read_sources(
    spark: SparkSession,
    location: str,
    fmt: str = "parquet",
    names: tuple[str, ...] = ("ad_log", "ir_df", "qoe_df"),
    options: dict[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Read several raw tables; every schema is checked before any is used."""
    return {name: read_source(spark, location, name, fmt, options=options) for name in names}


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by ``schema.table`` or ``catalog.schema.table``, whole.

    Names are case-insensitive; an unknown name raises ``AnalysisException``.
    """
    return spark.read.table(name)
