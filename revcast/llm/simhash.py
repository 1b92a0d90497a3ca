"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint is cut into ``max_bits + 2`` blocks, so two fingerprints within
``max_bits`` of each other have at least two blocks in common.  Fingerprints
are joined on such pairs of blocks and their distance is then checked.  Where
very many fingerprints share the same blocks, pairs would grow with the square
of their number; they are linked through common one-bit neighbours instead,
which finds the same groups from a fixed number of rows for each fingerprint.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from revcast.llm.components import connect
from revcast.llm.store import stored
from revcast.llm.text import bind, lower_ascii, split_words, whole_row
from revcast.operators.sizes import broadcast_if_small

SHINGLE = 3
MAX_BITS = 2
#: Fingerprints in a pair of blocks up to which they are compared pair by pair.
PAIRWISE = 16
#: Shingle hashes whose bits are counted at once in a task.
HASHES_AT_ONCE = 100_000


def majority_bits(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each run of ``hashes`` up to one of ``ends``, the bits set in over half of it."""
    sizes = np.diff(ends, prepend=0)
    out = np.zeros(len(ends), dtype=np.uint64)
    rows = np.flatnonzero(sizes)
    while len(rows):
        start = ends[rows[0]] - sizes[rows[0]]
        take = max(1, int(np.searchsorted(ends[rows], start + HASHES_AT_ONCE, side="right")))
        now, rows = rows[:take], rows[take:]
        part = np.ascontiguousarray(hashes[start : ends[now[-1]]]).view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(part, axis=1)
        counts = np.add.reduceat(bits, ends[now] - sizes[now] - start, axis=0, dtype=np.int32)
        out[now] = np.packbits(2 * counts > sizes[now][:, None], axis=1).view(np.uint64).ravel()
    return out


def shingle_hashes(text: Column, shingle: int = SHINGLE) -> Column:
    """64-bit hashes of a text's runs of ``shingle`` words; one of all words if there are fewer."""

    def hashes(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(w) - shingle, F.lit(0)))
        joined = F.transform(starts, lambda i: F.xxhash64(F.concat_ws(" ", *(F.get(w, i + k) for k in range(shingle)))))
        return F.when(F.size(w) > 0, joined).otherwise(F.array().cast("array<bigint>"))

    return bind(split_words(lower_ascii(text)), hashes)


def with_fingerprints(docs: DataFrame, keep: list[Column], text: Column, shingle: int = SHINGLE) -> DataFrame:
    """The columns ``keep`` of ``docs`` and ``fp``, the 64-bit SimHash of the word shingles of ``text``.

    Null and blank texts have no shingles and get 0.
    """

    def add(batches):
        for batch in batches:
            lists = batch.column(batch.num_columns - 1)
            ends = lists.offsets.to_numpy().astype(np.int64)
            values = lists.values.to_numpy(zero_copy_only=False).view(np.uint64)[ends[0] : ends[-1]]
            prints = majority_bits(values, ends[1:] - ends[0]).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(prints)], names=[*batch.schema.names[:-1], "fp"])

    hashed = docs.select(*keep, shingle_hashes(text, shingle).alias("fp"))
    return hashed.mapInArrow(add, StructType([*hashed.schema.fields[:-1], StructField("fp", LongType())]))


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``prints(fp)`` within ``max_bits`` of each other.

    Every link is between fingerprints that close; those of crowded blocks get
    enough links to connect them, not every pair.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits is 1 or 2")
    blocks = max_bits + 2
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in pair) for pair in combinations(range(blocks), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*(F.struct(F.lit(k).alias("part"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits")) for k, m in enumerate(signed)))
    keyed = prints.select("fp", F.explode(keys).alias("k")).select("fp", "k.part", "k.bits")
    shared = stored(keyed.groupBy("part", "bits").count().where("count > 1"), "simhash-blocks")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits

    few = keyed.join(shared.where(F.col("count") <= PAIRWISE), ["part", "bits"]).drop("count")
    pairs = few.withColumnRenamed("fp", "a").join(few.withColumnRenamed("fp", "b"), ["part", "bits"]).where("a < b").where(near)

    crowded = keyed.join(shared.where(F.col("count") > PAIRWISE), ["part", "bits"]).select("fp").distinct()
    flips = [0, *(1 << i for i in range(63)), -(1 << 63)]
    around = stored(
        crowded.select("fp", F.explode(F.transform(F.array(*map(F.lit, flips)), lambda m: F.col("fp").bitwiseXOR(m))).alias("via")), "simhash-neighbours"
    )
    if max_bits == 1:
        around = around.join(crowded.select(F.col("fp").alias("via")), "via", "left_semi")
    hubs = around.groupBy("via").agg(F.min("fp").alias("b"), F.count("*").alias("n")).where("n > 1")
    through = around.join(hubs, "via").select(F.col("fp").alias("a"), "b").where("a != b").where(near)
    return pairs.select("a", "b").union(through).distinct()


def groups_of_prints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(fp, root)`` for the distinct fingerprints that have a close one."""
    return connect(close_pairs(prints.select("fp").distinct(), max_bits)).toDF("fp", "root")


def drop_near_copies(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near copies, the one with the smallest ``key``.

    Of repeated rows one stays.  A null key counts as larger than any other.  All
    texts without words are copies of each other.  Columns stay as they came.
    """
    marked = stored(
        with_fingerprints(
            docs, [whole_row(docs).alias("doc"), F.monotonically_increasing_id().alias("row")], F.col(text), shingle
        ),
        "fingerprinted",
    )
    order = F.struct(F.col(f"doc.{key}").isNull().alias("none"), F.col(f"doc.{key}").alias("key"), "row")
    first = stored(marked.groupBy("fp").agg(F.min(order).alias("first")), "fingerprints")
    kept = (
        first.join(groups_of_prints(first, max_bits), "fp", "left")
        .groupBy(F.coalesce("root", "fp"))
        .agg(F.min("first").alias("first"))
        .select("first.row")
    )
    gone = stored(marked.select("row").join(kept, "row", "left_anti"), "near-copies")
    return marked.join(broadcast_if_small(gone), "row", "left_anti").select("doc.*")


def label_near_copies(spark: SparkSession, location: str) -> DataFrame:
    """Every document's fingerprint and the smallest document id of its group."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    prints = stored(with_fingerprints(docs, [F.col("doc_id")], F.col("text")), "fingerprints")
    first = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    found = first.join(groups_of_prints(prints), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    roots = found.groupBy("root").agg(F.min("first").alias("component_id"))
    named = found.join(roots, "root").select("fp", "component_id")
    return prints.join(named, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
