"""Tables that a job keeps in the shared folder between its passes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from revcast.session import new_checkpoint_path

#: Bytes of a file's row groups; readers and writers hold one in memory.
ROW_GROUP_BYTES = 16_000_000


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder, read again.

    Later passes read the files, so a lost executor repeats no earlier work and
    values such as row numbers stay what they were when written.
    """
    path = new_checkpoint_path(df.sparkSession, purpose)
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucketed(df: DataFrame, key: str, buckets: int, purpose: str) -> DataFrame:
    """``df`` written once to a new warehouse table in buckets of ``key``.

    Grouping by ``key`` then reads one bucket a task, without a shuffle, and hands
    on one group at a time, so rows may be large however many there are.
    """
    name = f"{purpose}_{uuid.uuid4().hex}"
    df.write.bucketBy(buckets, key).option("compression", "zstd").saveAsTable(name)
    return df.sparkSession.table(name)
