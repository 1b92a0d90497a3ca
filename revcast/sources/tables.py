"""Writing derived tables so that readers never see a partial table.

``write_table`` writes each version of a table into a new folder next to the
earlier ones and then moves the catalog entry to it in one metadata step.
Readers of the table by name see the old rows until the switch and the new
rows after it; a failed write leaves the table as it was.  Earlier version
folders are left in place for readers still on them; removing them is a
retention decision for the table's owner.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from revcast.session import materialize


def _split(name: str) -> tuple[str, str]:
    parts = name.split(".")
    if len(parts) < 2:
        raise ValueError(f"table name {name!r} needs a schema: schema.table")
    return ".".join(parts[:-1]), parts[-1]


def _schema_location(spark: SparkSession, schema: str) -> str:
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    row = spark.sql(f"DESCRIBE SCHEMA EXTENDED {schema}").where("info_name = 'Location'").collect()
    return row[0]["info_value"].rstrip("/")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def write_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
    """Replace table ``name`` by exactly the rows and columns of ``df``.

    Creates the schema if absent.  Returns the folder of the new version.
    """
    spark = df.sparkSession
    schema, table = _split(name)
    root = _schema_location(spark, schema)
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    folder = f"{root}/{table.lower()}/_v{stamp}_{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(folder)
    publish_folder(spark, name, folder, partition_by)
    return folder


def publish_folder(spark: SparkSession, name: str, folder: str, partition_by: list[str] | None = None) -> None:
    """Point table ``name`` at a folder of Parquet files already written.

    An unpartitioned table with the same columns switches in one catalog step; a
    partitioned one, or one whose columns change, is registered afresh over the
    folder, which is brief but not a single step.
    """
    schema, _ = _split(name)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    fields = [(f.name, f.dataType) for f in spark.read.parquet(folder).schema]
    if table_exists(spark, name) and (partition_by or fields != [(f.name, f.dataType) for f in spark.table(name).schema]):
        # Partition entries point at their own folders, so a partitioned table
        # is registered afresh over the new folder.  The table is external
        # (it has a location), so dropping it removes catalog entries only.
        spark.sql(f"DROP TABLE {name}")
    if table_exists(spark, name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(name)
    elif partition_by:
        stored = spark.read.parquet(folder).schema
        data = [f for f in stored.fields if f.name not in partition_by]
        parts = [stored[c] for c in partition_by]
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data + parts)
        spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet "
            f"PARTITIONED BY ({', '.join(partition_by)}) LOCATION '{folder}'"
        )
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{folder}'")


def write_partition(df: DataFrame, name: str, column: str, value: str | int) -> None:
    """Replace the partition ``column = value`` of table ``name`` by ``df``, also if it has no rows."""
    spark = df.sparkSession
    df = materialize(df)
    write_partitions(df, name, [column])
    if df.isEmpty():
        escaped = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName(str(value))
        df.drop(column).write.mode("overwrite").parquet(f"{_table_location(spark, name)}/{column}={escaped}")
        spark.catalog.refreshTable(name)


def write_partitions(df: DataFrame, name: str, partition_by: list[str]) -> None:
    """Replace only the partitions of table ``name`` that ``df`` has rows for.

    Other partitions are kept, so rewriting one run or one version touches
    nothing else.  Each partition folder is swapped in by a rename.
    """
    spark = df.sparkSession
    schema, table = _split(name)
    root = _schema_location(spark, schema)
    exists = table_exists(spark, name)
    folder = _table_location(spark, name) if exists else f"{root}/{table.lower()}"
    if exists:
        stored = spark.table(name).columns
        df = df.select(*[c for c in stored if c not in partition_by], *partition_by)
    # Partitions already in the folder (earlier runs or sessions) are kept;
    # only the ones present in ``df`` are replaced.
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(folder)
    )
    if not exists:
        data = [f for f in df.schema.fields if f.name not in partition_by]
        parts = [df.schema[c] for c in partition_by]
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data + parts)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
            f"PARTITIONED BY ({', '.join(partition_by)}) LOCATION '{folder}'"
        )
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)


def claim_version(spark: SparkSession, name: str, first: int = 1) -> int:
    """The smallest version number from ``first`` on that no other run has claimed for table ``name``.

    A claim is a file that only one run can create, so runs at the same time get
    different numbers.  A number stays claimed even if its run stores nothing.
    """
    schema, table = _split(name)
    folder = f"{_schema_location(spark, schema)}/{table.lower()}_versions"
    path = spark._jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(path(folder))
    version = first
    while not _create_new(fs, path(f"{folder}/{version}")):
        version += 1
    return version


def _create_new(fs, path) -> bool:
    """Create an empty file unless there is one; only one caller gets True."""
    if path.toUri().getScheme() in (None, "file"):
        # Hadoop's local file system looks first and creates then, which two runs could do at once.
        try:
            os.close(os.open(path.toUri().getPath(), os.O_CREAT | os.O_EXCL))
        except FileExistsError:
            return False
        return True
    if fs.exists(path):
        return False
    try:
        fs.create(path, False).close()
    except Py4JJavaError:
        if fs.exists(path):
            return False
        raise
    return True


def _table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"]


def register_external_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> None:
    """Make existing files readable by ``name`` without copying them."""
    schema, _ = _split(name)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING {fmt} OPTIONS (path '{path}')")
